"""Size cohorts of entities: first valid size, global rank and quartile labels.

A bank's cohort is fixed for its whole history and depends on every other
bank's size, so cohorts are computed over the full panel and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpanel.operators.ordering import ordered_positions

EQUAL_COUNT_LABELS = ("Q1_small_ew", "Q2_ew", "Q3_ew", "Q4_large_ew")
VALUE_SHARE_LABELS = ("Q1_small_vw", "Q2_vw", "Q3_vw", "Q4_large_vw")

# Sizes add without rounding as a whole part and a rest below one.  A double has about
# 17 digits, so the larger the size, the fewer decimals it needs.
_FINE, _COARSE, _FINE_BELOW = T.DecimalType(38, 24), T.DecimalType(38, 4), 1e14
_WHOLE, _REST = T.DecimalType(38, 0), T.DecimalType(34, 24)


def first_observation(
    df: DataFrame,
    entity: str = "rssdid",
    time: str = "date",
    value: str = "assets",
    out: str = "initial_assets",
    first_time: str = "first_date",
) -> DataFrame:
    """Each entity's value at its earliest dated row.

    NULL dates count as latest; among rows on the first date the smallest value
    wins; an entity with only NULL dates takes its smallest value.  Entities
    that are NULL are left out.  Both steps are hash aggregations that combine
    map-side, so no entity's history is collected or sorted.
    """
    daily = df.where(F.col(entity).isNotNull()).groupBy(entity, time).agg(F.min(value).alias("_least"))
    undated = F.min(F.when(F.col(time).isNull(), F.col("_least")))
    return daily.groupBy(entity).agg(
        F.min(time).alias(first_time), F.coalesce(F.min_by("_least", time), undated).alias(out)
    )


def global_rank(
    df: DataFrame, size: str = "initial_assets", entity: str = "rssdid", out: str = "rank"
) -> DataFrame:
    """Ranks 1..n by ascending size, ties by entity as text; every rank is used once.

    ``_n`` carries n, the number of ranked entities.
    """
    ranked = ordered_positions(df, order_by=[size, entity], position=out, group_totals=True)
    return ranked.withColumn(out, F.col(out).cast("long")).withColumnRenamed(f"{out}_count", "_n")


def _with_count(df: DataFrame, name: str = "_n") -> DataFrame:
    """Adds the row count of ``df`` as a column (a scalar subquery, run once)."""
    return df.withColumn(name, df.select(F.count(F.lit(1))).scalar())


def equal_count_bucket(rank: str = "rank", n: str = "_n", buckets: int = 4) -> F.Column:
    """``max(1, ceil(q (r - 1) / (n - 1)))``; 1 when n = 1.

    This cuts the ranks at their interpolated quantiles with right-closed bins,
    which differs from ``ntile``: six ranks give 1,1,2,3,4,4.
    """
    r, cnt = F.col(rank), F.col(n)
    raw = F.floor((F.lit(buckets) * (r - 1) + cnt - 2) / (cnt - 1))
    return F.when(cnt <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def equal_count_label(
    rank: str = "rank", n: str = "_n", labels: Sequence[str] = EQUAL_COUNT_LABELS
) -> F.Column:
    """Label of the equal-count bucket of ``rank`` among ``n`` entities."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), equal_count_bucket(rank, n, len(labels)))


def equal_count_cohorts(
    ranked: DataFrame,
    entity: str = "rssdid",
    rank: str = "rank",
    labels: Sequence[str] = EQUAL_COUNT_LABELS,
    out: str = "quartile",
) -> DataFrame:
    """Labels each ranked entity by the equal-count bucket of its rank."""
    with_n = ranked if "_n" in ranked.columns else _with_count(ranked)
    return with_n.select(entity, equal_count_label(rank, "_n", labels).alias(out))


def cumulative_share(
    df: DataFrame, size: str = "initial_assets", entity: str = "rssdid", rank: str = "rank", within: Sequence[str] = ()
) -> DataFrame:
    """Running sum of sizes, smallest first and including the row, over the total.

    With ``within``, each group of those columns is ordered and summed by itself.

    Adds ``rank`` (the position in that order), ``_n`` (the number of
    entities), ``cum_assets`` and ``cum_share`` (doubles), and the exact sums
    that ``value_share_label`` compares.  Tied sizes are not merged.
    """
    amount = F.col(size)
    fine, coarse = F.when(amount < _FINE_BELOW, amount).cast(_FINE), amount.cast(_COARSE)
    # Both ways are cast alike before one is picked, or the pick would round them.
    exact = df.withColumn("_whole", F.coalesce(*(F.floor(d).cast(_WHOLE) for d in (fine, coarse)))).withColumn(
        "_rest", F.coalesce(*((d - F.floor(d)).cast(T.DecimalType(25, 24)) for d in (fine, coarse)))
    )
    running = ordered_positions(
        exact, order_by=[size, entity], partition_by=within, running_sums=["_whole", "_rest"], position=rank, group_totals=True
    )
    cum = F.col("_whole_running").cast("double") + F.col("_rest_running").cast("double")
    total = F.col("_whole_total").cast("double") + F.col("_rest_total").cast("double")
    return running.select(
        *df.columns,
        F.col(rank).cast("long").alias(rank),
        F.col(f"{rank}_count").cast("long").alias("_n"),
        cum.alias("cum_assets"),
        F.try_divide(cum, total).alias("cum_share"),
        *(F.col(f"_{part}_{kind}").cast(dtype).alias(f"_{part}_{kind}")
          for part, dtype in (("whole", _WHOLE), ("rest", _REST)) for kind in ("running", "total")),
    )


def value_share_label(labels: Sequence[str] = VALUE_SHARE_LABELS) -> F.Column:
    """Label by exact cumulative share, each label taking an equal part of the total.

    The first part ``k`` of ``n`` with ``n * cum <= k * total`` wins, so no bound is
    rounded.  Whole parts and rests are compared apart, as their sum may not fit a decimal.
    """
    parts = len(labels)
    expr = F.lit(labels[-1])
    for k in range(parts - 1, 0, -1):
        whole = F.col("_whole_running") * parts - F.col("_whole_total") * k
        rest = F.col("_rest_total") * k - F.col("_rest_running") * parts
        expr = F.when(whole <= F.floor(rest), F.lit(labels[k - 1])).otherwise(expr)
    return expr


def value_share_cohorts(
    shares: DataFrame, entity: str = "rssdid", labels: Sequence[str] = VALUE_SHARE_LABELS, out: str = "quartile"
) -> DataFrame:
    """Labels by cumulative share: up to 0.25 Q1, up to 0.50 Q2, up to 0.75 Q3, else Q4.

    Bounds are inclusive and compared exactly, so a bank that straddles a bound goes to
    the higher quartile.
    """
    return shares.select(entity, value_share_label(labels).alias(out))


def attach_cohort(panel: DataFrame, cohorts: DataFrame, entity: str = "rssdid") -> DataFrame:
    """Many-to-one inner join of observations to their entity's cohort.

    The cohort table has one row per entity; adaptive execution broadcasts it
    when its measured size is small and otherwise plans a sort-merge join with
    skew splitting.
    """
    return panel.join(cohorts, on=entity, how="inner")


def cohort_sizes(
    cohorts: DataFrame, cohort: str = "quartile", labels: Sequence[str] | None = None
) -> DataFrame:
    """Entities per cohort.  With ``labels``, every label is listed (0 when empty)."""
    counts = cohorts.groupBy(cohort).agg(F.count(F.lit(1)).alias("banks"))
    if labels is None:
        return counts
    listed = cohorts.sparkSession.createDataFrame(
        [(label, i + 1) for i, label in enumerate(labels)], f"{cohort} string, position int"
    )
    return (
        listed.join(counts, on=cohort, how="left")
        .select(cohort, "position", F.coalesce(F.col("banks"), F.lit(0)).cast("long").alias("banks"))
    )

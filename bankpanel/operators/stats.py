"""Distribution statistics over groups of values.

Exact quantiles are computed by ranking, not by buffering a group's values:
``F.percentile`` keeps every distinct value of a group in one task, and a
group here (one dataset, or one report date) grows with the number of banks.
Values are ranked with ``ordered_positions``, which also gives each group's
size n, and the rows at the two ranks around ``1 + p (n - 1)`` are kept by a
filter, so at most two rows per group and probability reach the final
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.operators.ordering import ordered_positions

QUARTILES = (0.25, 0.5, 0.75)


def _prob_name(p: float) -> str:
    return f"p{round(p * 100):d}"


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group: position ``1 + p (n - 1)``.

    NULL values are ignored.  One row per group with one column per
    probability (``p25``, ``p50``, ... unless ``names`` is given).
    """
    names = list(names or [_prob_name(p) for p in probs])
    group = list(group)
    # Equal values are counted first, so that ties never gather in one slice of the order.
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = ordered_positions(
        counts, order_by=["_v"], partition_by=group, running_sums=["_c"], position="_pos", group_totals=True
    )
    last, n = F.col("_c_running"), F.col("_c_total")
    first = last - F.col("_c") + 1
    heights = F.array(*[F.struct(F.lit(i).alias("_q"), (F.lit(1.0) + F.lit(p) * (n - 1)).alias("_h")) for i, p in enumerate(probs)])

    def near(h: F.Column) -> F.Column:
        return F.floor(h).between(first, last) | F.ceil(h).between(first, last)

    # Only the values at the two ranks around each target survive the filter.
    picked = ranked.select(*group, "_v", F.explode(F.filter(heights, lambda t: near(t["_h"]))).alias("_t"))
    per_q = picked.groupBy(*group, F.col("_t._q").alias("_q")).agg(
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        F.first(F.col("_t._h") - F.floor("_t._h")).alias("_frac"),
    )
    per_q = per_q.withColumn("_val", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    wide = per_q.groupBy(*group).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(name) for i, name in enumerate(names)]
    )
    return wide


def _attach(stats: DataFrame, extra: DataFrame, group: Sequence[str]) -> DataFrame:
    if not group:
        return stats.join(extra, how="inner")
    cond = [stats[g].eqNullSafe(extra[g]) for g in group]
    return stats.join(extra, on=cond, how="left").select(stats["*"], *[extra[c] for c in extra.columns if c not in group])


def _grouped(df: DataFrame, group: Sequence[str]):
    return df.groupBy(*group) if group else df.groupBy()


def describe_values(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """count, mean, sample std, min, 25/50/75th percentiles (exact), max per group."""
    group = list(group)
    keyed = df if group else df.withColumn("_all", F.lit(0))
    g = group or ["_all"]
    moments = _grouped(keyed.where(F.col(value).isNotNull()), g).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    q = exact_quantiles(keyed, g, value)
    out = _attach(moments, q, g)
    cols = [*group, "count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    return out.select(*cols)


def cross_section(df: DataFrame, group: Sequence[str], value: str, with_count: bool = True) -> DataFrame:
    """Per group: exact median, mean, sample std and (optionally) count of values."""
    group = list(group)
    vals = df.where(F.col(value).isNotNull())
    moments = vals.groupBy(*group).agg(
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.count(value).alias("count")
    )
    med = exact_quantiles(vals, group, value, probs=(0.5,), names=("median",))
    out = _attach(moments, med, group)
    cols = [*group, "median", "mean", "std"] + (["count"] if with_count else [])
    return out.select(*cols)


def dispersion_band(stats: DataFrame) -> DataFrame:
    """Adds ``lower`` and ``upper``: median minus and plus one std, not floored."""
    return stats.withColumn("lower", F.col("median") - F.col("std")).withColumn(
        "upper", F.col("median") + F.col("std")
    )


def histogram(df: DataFrame, group: Sequence[str], value: str, bins: int = 100) -> DataFrame:
    """Equal-width bins over the observed range of each group; every bin is listed.

    A zero-width range widens by 0.5 each way; the last bin includes the
    maximum.  Groups are the few published datasets: their ranges, one row
    each, are broadcast, so that values are counted where they are read.
    """
    group = list(group)
    keyed = df if group else df.withColumn("_all", F.lit(0))
    g = group or ["_all"]
    vals = keyed.where(F.col(value).isNotNull()).select(*g, F.col(value).alias("_v"))
    rng = vals.groupBy(*g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    rng = rng.select(
        *g,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    raw_bin = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    binned = vals.join(F.broadcast(rng), on=g, how="inner").select(
        *g, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*g, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, on=[*g, "bin"], how="left").select(
        *g,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out.select(*group, "bin", "lower", "upper", "count")


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float] = QUARTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most ``n / accuracy``."""
    est = F.percentile_approx(value, list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group).agg(est.alias("_q"), F.count(value).alias("count"))
    return agg.select(
        *group, *[F.col("_q")[i].alias(_prob_name(p)) for i, p in enumerate(probs)], "count"
    )


def coverage(df: DataFrame, entity: str, time: str) -> DataFrame:
    """One row: rows, columns, distinct non-NULL entities, first and last time."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.count_distinct(entity).alias("banks"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
    )

"""Holding-company consolidation and constant-series detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.functions import nan_to_null


def consolidate(
    df: DataFrame,
    parent: str = "bhcid",
    time: str = "date",
    measures: Sequence[str] = ("assets", "equity", "cash"),
    entity: str | None = None,
) -> DataFrame:
    """Sums measures per parent and date over unfiltered rows.

    Rows with a NULL parent or date are left out.  A missing value (NULL or
    NaN) counts as 0, so a group with no reported value sums to 0, and one
    bank's negative equity nets against its siblings.  Sums are partial
    aggregates, so the hot placeholder parent is combined map-side before the
    shuffle.  With ``entity`` set, ``filings`` (rows) and ``banks`` (distinct
    non-NULL entities) are added.
    """
    keyed = df.where(F.col(parent).isNotNull() & F.col(time).isNotNull())
    aggs = [F.coalesce(F.sum(nan_to_null(m)), F.lit(0.0)).alias(m) for m in measures]
    if entity is not None:
        aggs += [F.count(F.lit(1)).alias("filings"), F.count_distinct(entity).alias("banks")]
    return keyed.groupBy(parent, time).agg(*aggs)


def constant_series(df: DataFrame, entity: str, value: str) -> DataFrame:
    """Entities whose series has at least two rows that all hold the same value.

    One row per such entity: ``observations`` and the common value.  Uses
    count, min and max, which combine map-side, rather than a floating-point
    variance.
    """
    stats = df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    return stats.where((F.col("observations") > 1) & (F.col("_lo") == F.col("_hi"))).select(
        entity, "observations", F.col("_lo").alias(value)
    )


def drop_constant_series(df: DataFrame, constant: DataFrame, entity: str) -> DataFrame:
    """Removes every row of the entities listed in ``constant`` (an anti-join)."""
    return df.join(constant.select(entity), on=entity, how="left_anti")

"""Guards, ratios and projections applied before any series is published.

Thresholds are the published datasets' defaults; every function takes column
names so that it works on any entity-by-date panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.functions import is_finite, passes_above, passes_at_least, ratio

# Smallest equity (and, for liquidity, assets) that still counts as positive.
POSITIVE_FLOOR = 1e-10


def leverage_guard(assets: str = "assets", equity: str = "equity") -> F.Column:
    """Equity above 1e-10 and assets above 0; missing values fail."""
    return passes_above(equity, POSITIVE_FLOOR) & passes_above(assets, 0.0)


def liquidity_guard(assets: str = "assets", cash: str = "cash") -> F.Column:
    """Assets above 1e-10 and cash at least 0 (zero cash is valid)."""
    return passes_above(assets, POSITIVE_FLOOR) & passes_at_least(cash, 0.0)


def filter_leverage_inputs(df: DataFrame, assets: str = "assets", equity: str = "equity") -> DataFrame:
    """Keeps rows with positive equity and assets."""
    return df.where(leverage_guard(assets, equity))


def filter_liquidity_inputs(df: DataFrame, assets: str = "assets", cash: str = "cash") -> DataFrame:
    """Keeps rows with positive assets and non-negative cash; equity is ignored."""
    return df.where(liquidity_guard(assets, cash))


def with_ratio(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    """Adds ``out = numerator / denominator``, NULL for a zero divisor."""
    return df.withColumn(out, ratio(numerator, denominator))


def drop_non_finite(df: DataFrame, value: str, required: Sequence[str] = ()) -> DataFrame:
    """Drops rows whose ``value`` is missing or infinite, or whose ``required`` keys are NULL."""
    cond = is_finite(value)
    for key in required:
        cond = cond & F.col(key).isNotNull()
    return df.where(cond)


def drop_placeholder(df: DataFrame, key: str, placeholder: str = "0") -> DataFrame:
    """Removes the pseudo entity that stands for "none" (holding company "0")."""
    return df.where(F.col(key) != F.lit(placeholder))


def to_series(df: DataFrame, entity: str, time: str, value: str) -> DataFrame:
    """Projects to the long series layout ``unique_id, ds, y``."""
    return df.select(
        F.col(entity).alias("unique_id"),
        F.col(time).alias("ds"),
        F.col(value).cast("double").alias("y"),
    )


def sort_series(df: DataFrame) -> DataFrame:
    """Published order: identifier as text ("10" before "2"), then date."""
    return df.orderBy("unique_id", "ds")

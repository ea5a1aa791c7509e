"""Scalar column functions.

Spark treats NaN as a value larger than every number, so ``NaN > 0`` is true,
whereas a missing balance-sheet item must fail every guard.  The helpers here
make the missing-value rules explicit while keeping plain comparisons that the
Parquet reader can push down.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def passes_above(c: str | Column, threshold: float) -> Column:
    """``c > threshold`` where NULL and NaN fail.

    The plain comparison is kept so that it reaches the Parquet scan as a
    pushed filter; the NaN test runs after the scan.
    """
    c = _col(c)
    return (c > F.lit(threshold)) & ~F.isnan(c)


def passes_at_least(c: str | Column, threshold: float) -> Column:
    """``c >= threshold`` where NULL and NaN fail."""
    c = _col(c)
    return (c >= F.lit(threshold)) & ~F.isnan(c)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator), _col(denominator))


def is_finite(c: str | Column) -> Column:
    """True for finite numbers; NULL, NaN and infinities fail.

    NaN compares above infinity in Spark, so ``abs(c) < inf`` rejects it too.
    """
    return F.abs(_col(c)) < F.lit(INFINITY)


def normalize_code(c: str | Column, sentinel: int | None = 99999, integral: bool = False) -> Column:
    """A numeric code as decimal digits, truncated toward zero.

    NULL and NaN give NULL, and so does the sentinel that marks a missing code
    in the source files, which means a genuine 99999 is lost too.  An infinite
    code fails the job, as the cast does under ANSI mode.  ``integral`` marks
    an integer column, which is formatted without passing through double.
    """
    if integral:
        whole = _col(c).cast("long")
    else:
        c = _col(c).cast("double")
        whole = F.when(F.isnan(c), F.lit(None).cast("long")).otherwise(c.cast("long"))
    if sentinel is not None:
        whole = F.nullif(whole, F.lit(sentinel).cast("long"))
    return whole.cast("string")


def parse_report_date(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Digit string to date; NULL stays NULL and malformed text fails the job."""
    return F.to_date(_col(c), fmt)


def calendar_day(c: str | Column) -> Column:
    """The calendar day of a timestamp without time zone (or of a date)."""
    return _col(c).cast("date")


def clip_upper(c: str | Column, upper: float) -> Column:
    """Caps values above ``upper``; NULL stays NULL (unlike ``least``)."""
    c = _col(c)
    return F.when(c > F.lit(upper), F.lit(upper)).otherwise(c)


def display_label(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Maps codes to display names; an unknown code gives NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))

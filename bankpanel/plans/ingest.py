"""From raw filings to the staged panel.

Normalisation is narrow (no shuffle): nine numeric code columns become digit
strings, the report date is parsed from its ``yyyyMMdd`` digits and NaN
measures become NULL.  Everything else passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpanel.functions import nan_to_null, normalize_code, parse_report_date
from bankpanel.sources.parquet import CODE_COLUMNS, MEASURE_COLUMNS


def normalize_codes(filings: DataFrame, sentinel: int | None = 99999) -> DataFrame:
    """The nine code columns as digit strings; the date stays a digit string."""
    return filings.select(*[_code(filings, c, sentinel).alias(c) for c in CODE_COLUMNS])


def _code(filings: DataFrame, c: str, sentinel: int | None) -> F.Column:
    integral = isinstance(filings.schema[c].dataType, (T.LongType, T.IntegerType, T.ShortType))
    return normalize_code(c, sentinel, integral=integral)


def stage_filings(filings: DataFrame, sentinel: int | None = 99999) -> DataFrame:
    """The staged panel: codes normalised, date parsed, NaN measures as NULL.

    One row per filing; repeats and restatements stay.  Columns other than the
    codes and measures pass through with their exact values.
    """
    out = []
    for c in filings.columns:
        if c == "date":
            out.append(parse_report_date(_code(filings, c, sentinel)).alias(c))
        elif c in CODE_COLUMNS:
            out.append(_code(filings, c, sentinel).alias(c))
        elif c in MEASURE_COLUMNS:
            out.append(nan_to_null(F.col(c).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return filings.select(*out)


def parse_report_dates(filings: DataFrame, sentinel: int = 99999) -> DataFrame:
    """Filings per truncated date code, with the code read as a calendar date.

    Codes are counted first (a partial aggregate) and each distinct code is
    parsed once; a code that is not a calendar date fails the job.
    """
    c = F.col("date").cast("double")
    code = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("long").cast("double"))
    counts = filings.groupBy(code.alias("date_code")).agg(F.count(F.lit(1)).alias("filings"))
    digits = F.nullif(F.col("date_code").cast("long"), F.lit(sentinel).cast("long")).cast("string")
    return counts.select("date_code", parse_report_date(digits).alias("report_date"), "filings")

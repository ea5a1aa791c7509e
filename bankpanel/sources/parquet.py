"""Parquet scans of the four tables the jobs work on.

Each reader declares the types the operators rely on: identifiers are text,
report dates are calendar days and measures are doubles.  Reads are lazy, so
later projections and filters still reach the scan (column pruning and pushed
filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE_COLUMNS = ("rssdid", "chartertype", "cert", "bhcid", "date", "year", "month", "quarter", "day")
MEASURE_COLUMNS = ("assets", "equity", "cash", "deposits", "loans")

# Raw filings as decoded from the source files: ids as integers, every other
# number as double, NaN or NULL for missing values.
FILING_SCHEMA = T.StructType(
    [
        T.StructField("rssdid", T.LongType()),
        T.StructField("chartertype", T.DoubleType()),
        T.StructField("cert", T.DoubleType()),
        T.StructField("bhcid", T.LongType()),
        T.StructField("date", T.DoubleType()),
        T.StructField("year", T.DoubleType()),
        T.StructField("month", T.DoubleType()),
        T.StructField("quarter", T.DoubleType()),
        T.StructField("day", T.DoubleType()),
        T.StructField("assets", T.DoubleType()),
        T.StructField("equity", T.DoubleType()),
        T.StructField("cash", T.DoubleType()),
        T.StructField("deposits", T.DoubleType()),
        T.StructField("loans", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)

# The staged panel as the operators see it.
PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("rssdid", "chartertype", "cert", "bhcid")]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("year", "month", "quarter", "day")]
    + [T.StructField(c, T.DoubleType()) for c in MEASURE_COLUMNS]
    + [T.StructField("name", T.StringType())]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _to_calendar_day(df: DataFrame, column: str) -> DataFrame:
    """Casts a report-date column to DateType without any time-zone shift.

    Timestamps without time zone and dates convert directly.  An integer column
    holds nanoseconds since the epoch (see ``sources.nanos``) and is converted
    with integer arithmetic.  A zoned timestamp is read in UTC.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return df
    if isinstance(dtype, T.TimestampNTZType):
        return df.withColumn(column, c.cast("date"))
    if isinstance(dtype, T.TimestampType):
        days = F.floor(F.unix_micros(c) / F.lit(86_400 * 1_000_000)).cast("int")
        return df.withColumn(column, F.date_from_unix_date(days))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        days = F.floor(c / F.lit(86_400 * 1_000_000_000)).cast("int")
        return df.withColumn(column, F.date_from_unix_date(days))
    raise TypeError(f"column {column!r} has type {dtype.simpleString()}, not a date")


def read_bank_filings(spark: SparkSession, path: str) -> DataFrame:
    """Raw filings with the declared filing schema; further columns pass through."""
    raw = spark.read.parquet(path)
    extra = [c for c in raw.columns if c not in FILING_SCHEMA.fieldNames()]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FILING_SCHEMA.fields]
    return raw.select(*cols, *extra)


def read_staged_panel(spark: SparkSession, path: str, reader=None) -> DataFrame:
    """The normalised panel, with ``date`` as a calendar day.

    ``reader`` may be a ``DataFrameReader`` with a declared schema; by default
    the file's own schema is used.
    """
    raw = (reader or spark.read).parquet(path)
    df = _to_calendar_day(raw, "date")
    extra = [c for c in raw.columns if c not in PANEL_SCHEMA.fieldNames()]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields]
    return df.select(*cols, *extra)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Published series in long format: dataset, unique_id, ds (date), y."""
    df = _to_calendar_day(spark.read.parquet(path), "ds")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERIES_SCHEMA.fields])


def read_cohort_series(spark: SparkSession, path: str) -> DataFrame:
    """Published quartile series; same layout as ``read_series``."""
    return read_series(spark, path)

"""Staged panels whose report dates were written as nanosecond timestamps.

Some dataframe writers store timestamps with nanosecond precision, which
Spark's Parquet reader rejects as a timestamp.  Declaring the column as a
64-bit integer reads the raw nanoseconds; the calendar day then follows from
integer arithmetic, so the session time zone cannot shift it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bankpanel.sources.parquet import PANEL_SCHEMA, read_staged_panel


def nanosecond_panel_schema() -> T.StructType:
    """The staged-panel schema with ``date`` as raw nanoseconds (long)."""
    return T.StructType(
        [T.StructField("date", T.LongType()) if f.name == "date" else f for f in PANEL_SCHEMA.fields]
    )


def read_nanosecond_panel(spark: SparkSession, path: str) -> DataFrame:
    """Reads the panel with ``date`` as nanoseconds and converts it to a calendar day."""
    reader = spark.read.schema(nanosecond_panel_schema())
    return read_staged_panel(spark, path, reader=reader)

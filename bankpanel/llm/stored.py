"""Intermediate tables, written once to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankpanel.session import checkpoint_dir, new_run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder beside the session's checkpoints.

    Unlike a checkpoint it is compressed and read column by column.  The folder stays, as
    the caller's result may be read at any later time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

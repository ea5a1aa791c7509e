"""Committed outputs: each run writes a new folder and then records a commit.

A job never deletes the output of earlier ones.  It writes its result to
``<root>/<name>/runs/<run_id>`` and, once that write has succeeded, adds
``<root>/<name>/commits/<run_id>``.  Readers take the newest commit, so a run
that stops part way leaves nothing visible, and a rerun replaces the published
result with a new, complete copy.  A write that fails removes its own files;
``stale_runs`` lists what killed and replaced runs have left, for whoever owns
the storage to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpanel.session import new_run_id


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the running job has itself created, if it is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def write_committed(
    df: DataFrame,
    root: str,
    name: str,
    run_id: str | None = None,
    partition_by: list[str] | None = None,
    data_path: str | None = None,
) -> str:
    """Writes ``df`` as the next version of output ``name`` and commits it.

    ``data_path`` places the data elsewhere than ``<root>/<name>/runs/<run_id>``
    (for example as one partition of a shared table); it must be new.
    """
    run_id = run_id or new_run_id()
    base = f"{root.rstrip('/')}/{name}"
    data_path = data_path or f"{base}/runs/{run_id}"
    spark = df.sparkSession
    if _exists(spark, data_path):
        raise FileExistsError(data_path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(data_path)
    except BaseException:
        remove_own(spark, data_path)
        raise
    commit = spark.createDataFrame([(run_id, data_path)], "run_id string, path string")
    commit.coalesce(1).write.mode("errorifexists").json(f"{base}/commits/{run_id}")
    return data_path


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what a folder holds; none if it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in files.listStatus(place)] if files.exists(place) else []


def stale_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run folders of output ``name`` other than that of its newest commit: killed or replaced runs."""
    current = latest_commit(spark, root, name)
    kept = current.rstrip("/").rsplit("/", 1)[-1] if current else None
    return sorted(run for run in list_folder(spark, f"{root.rstrip('/')}/{name}/runs") if run.rsplit("/", 1)[-1] != kept)


def latest_commit(spark: SparkSession, root: str, name: str) -> str | None:
    """Data folder of the newest commit of output ``name``, or None."""
    base = f"{root.rstrip('/')}/{name}"
    try:
        commits = spark.read.schema("run_id string, path string").json(f"{base}/commits/*")
        newest = commits.agg(F.max_by("path", "run_id").alias("path")).first()
    except Exception as err:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return newest["path"] if newest else None


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of output ``name``."""
    path = latest_commit(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed output {name!r} under {root}")
    return spark.read.parquet(path)

"""Series kept up to date by merging: each micro-batch adds partial results and rereads nothing.

A micro-batch is reduced to partial results (sums per company and date, or clean rows),
which are written beside the earlier ones.  A manifest then lists all folders that make up
the state, so a batch counts wholly or not at all, and one that is replayed after a restart
is recognised by its number.  Readers merge what the newest manifest lists.  After every
``COMPACT_AFTER`` batches the partial results are merged into one folder, so neither the
manifest nor a reader's work grows with the number of batches.

No late filing is dropped: it changes the sums of its date like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bankpanel.operators.consolidate import consolidate
from bankpanel.plans import datasets as ds
from bankpanel.session import new_run_id
from bankpanel.sources.parquet import _to_calendar_day
from bankpanel.sources.store import list_folder, remove_own
from bankpanel.streaming.incremental import STAGED_FILE_SCHEMA, StreamPaths, _run, arriving

COMPACT_AFTER = 16
_MANIFEST = "batch long, paths array<string>"


@dataclass(frozen=True)
class MergedSeries:
    """``partial`` reduces filings, ``merge`` joins partial results, ``finish`` makes the series of them.

    Merging merged results again must change nothing.
    """

    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _company_sums(rows: DataFrame) -> DataFrame:
    return consolidate(rows, "bhcid", "date", ("assets", "equity", "cash"))


HOLDING_LEVERAGE = MergedSeries(_company_sums, _company_sums, ds.holding_leverage_of)
HOLDING_LIQUIDITY = MergedSeries(_company_sums, _company_sums, ds.holding_liquidity_of)
# Clean rows of banks stand for themselves; which series are constant is known only from all of them.
BANK_LIQUIDITY = MergedSeries(ds.bank_liquidity_candidates, lambda rows: rows, ds.bank_liquidity_of)


def _newest(spark: SparkSession, paths: StreamPaths) -> tuple[int, list[str]]:
    """The last batch that counts and the folders of the state; -1 and none before the first."""
    for manifest in sorted(list_folder(spark, f"{paths.state}/manifests"), reverse=True):
        # A manifest whose write was cut off has no row.
        found = spark.read.schema(_MANIFEST).json(manifest).first()
        if found:
            return found["batch"], list(found["paths"])
    return -1, []


def _write(rows: DataFrame, paths: StreamPaths, batch_id: int, kind: str) -> str:
    folder = f"{paths.state}/{kind}/{batch_id:012d}-{new_run_id()}"
    try:
        rows.write.mode("errorifexists").parquet(folder)
    except BaseException:
        remove_own(rows.sparkSession, folder)
        raise
    return folder


def stream_merged(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    series: MergedSeries,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
):
    """Keeps the state of ``series`` current as staged filings arrive; ``read_merged`` gives its rows."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last, folders = _newest(session, paths)
        if batch_id <= last:
            return
        folders.append(_write(series.partial(_to_calendar_day(batch, "date")), paths, batch_id, "partial"))
        if len(folders) > compact_after:
            folders = [_write(series.merge(session.read.parquet(*folders)), paths, batch_id, "merged")]
        manifest = session.createDataFrame([(batch_id, folders)], _MANIFEST).coalesce(1)
        manifest.write.mode("errorifexists").json(f"{paths.state}/manifests/{batch_id:012d}-{new_run_id()}")

    stream = arriving(spark, source, STAGED_FILE_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", paths.checkpoint), available_now)


def read_merged(spark: SparkSession, paths: StreamPaths, series: MergedSeries) -> DataFrame:
    """The series over all filings that have arrived, equal to the batch result over them."""
    _, folders = _newest(spark, paths)
    if not folders:
        raise FileNotFoundError(f"no filings have arrived in {paths.state}")
    return series.finish(series.merge(spark.read.parquet(*folders)))

"""Incremental jobs over arriving filing files.

Stateless jobs (normalising raw filings, emitting bank leverage rows) are plain
streaming projections written to Spark's file sink, which is exactly-once
through its own commit log.

Jobs whose rows depend on other filings and cannot be merged from partial results
(distinct banks, medians, cohorts) use ``foreachBatch``; ``streaming.merged`` has those
that can:

1. The micro-batch is committed once to an *arrived* store
   (``<state>/arrived``), keyed by the batch id, so a replayed batch after a
   restart is recognised and not added twice.  The store is one table
   partitioned by batch, run and report day, so jobs keyed by date reread only
   the days a batch touches.  It keeps the columns that the job reads.
2. The keys the batch touches (a holding company and date, a date, or
   everything for cohorts) are recomputed from all arrived rows with the same
   batch operators the published datasets use, so the result always equals
   the batch result over what has arrived.  No late filing is dropped: there
   is no watermark.
3. A new version of the output is committed: the previous version without
   the touched keys, plus the recomputed rows.  Readers see the newest
   complete version only.

Progress (source offsets) is kept in the stream's checkpoint folder, and the
arrived store with its commits makes every step idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpanel.plans import datasets as ds
from bankpanel.plans import ingest
from bankpanel.plans.profile import panel_cross_section
from bankpanel.sources.parquet import FILING_SCHEMA, PANEL_SCHEMA, _to_calendar_day
from bankpanel.session import new_run_id
from bankpanel.sources.store import latest_commit, read_committed, write_committed

# Staged panel files as stored: the report date is a timestamp without time zone.
STAGED_FILE_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampNTZType()) if f.name == "date" else f for f in PANEL_SCHEMA.fields]
)


@dataclass
class StreamPaths:
    """Folders of one streaming job: output, stream checkpoint and arrived state."""

    root: str
    name: str

    @property
    def output(self) -> str:
        return f"{self.root}/{self.name}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/{self.name}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/{self.name}/state"


def arriving(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of Parquet files as they arrive, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- stateless jobs


def stream_ingest(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
):
    """Normalises raw filings as files arrive and appends them to the staged panel."""
    staged = ingest.stage_filings(arriving(spark, source, FILING_SCHEMA, files_per_batch))
    writer = staged.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).outputMode("append")
    return _run(writer.option("path", paths.output), available_now)


def stream_bank_leverage(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = None, available_now: bool = True
):
    """Emits bank leverage rows as staged filings arrive (append, exactly once)."""
    panel = _to_calendar_day(arriving(spark, source, STAGED_FILE_SCHEMA, files_per_batch), "date")
    rows = ds.bank_leverage_series(panel)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).outputMode("append")
    return _run(writer.option("path", paths.output), available_now)


def read_appended(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rows committed so far by a file-sink job."""
    return spark.read.parquet(paths.output)


# ------------------------------------------------------------ recomputing jobs


@dataclass
class KeyedRefresh:
    """How one job recomputes the rows a batch touches.

    ``input_keys`` are the panel columns that pick the arrived rows to reread
    (empty for a full recompute); ``output_keys`` are the matching output
    columns; ``compute`` builds output rows from the panel ``columns`` it names.
    """

    compute: Callable[[DataFrame], DataFrame]
    input_keys: Sequence[str]
    output_keys: Sequence[str]
    columns: Sequence[str]
    by_date: bool = False


# The arrived store is one table partitioned by batch, run and report day:
# readers keep committed runs only, and a job keyed by date rereads only the
# days a batch touches.  Other jobs reread every day, so theirs lie together.
_BATCH, _RUN, _DAY = "_batch", "_run", "_day"
_ALL_DAYS = "all"
_PLACE_FIELDS = [T.StructField(_BATCH, T.LongType()), T.StructField(_RUN, T.StringType()), T.StructField(_DAY, T.StringType())]


def _day_of(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyyMMdd")


def _commit_arrival(batch: DataFrame, paths: StreamPaths, batch_id: int, spec: KeyedRefresh) -> None:
    name = f"arrived-{batch_id:012d}"
    if latest_commit(batch.sparkSession, paths.state, name) is None:
        run = new_run_id()
        data = f"{paths.state}/arrived/{_BATCH}={batch_id}/{_RUN}={run}"
        rows = batch.select(*spec.columns, (_day_of("date") if spec.by_date else F.lit(_ALL_DAYS)).alias(_DAY))
        if spec.by_date:
            # A few files for each day, however many tasks read the batch.
            rows = rows.hint("rebalance", _DAY)
        write_committed(rows, paths.state, name, run_id=run, partition_by=[_DAY], data_path=data)


def _committed_runs(spark: SparkSession, paths: StreamPaths, upto: int) -> list[str]:
    """The committed run of every batch up to ``upto`` (one entry per micro-batch).

    A batch has one commit; should it ever have two, the newest is taken, as
    ``latest_commit`` does.
    """
    commits = (
        spark.read.schema("run_id string, path string")
        .json(f"{paths.state}/arrived-*/commits/*")
        .withColumn(_BATCH, F.regexp_extract(F.col("path"), rf"{_BATCH}=(\d+)/", 1).cast("long"))
        .where(F.col(_BATCH) <= upto)
    )
    return [r["run"] for r in commits.groupBy(_BATCH).agg(F.max("run_id").alias("run")).collect()]


def _arrived(
    spark: SparkSession, paths: StreamPaths, spec: KeyedRefresh, runs: list[str], days: list[str] | None = None
) -> DataFrame:
    """Committed arrived rows of ``runs`` (and ``days``), read with partition pruning."""
    schema = T.StructType([STAGED_FILE_SCHEMA[c] for c in spec.columns] + _PLACE_FIELDS)
    rows = spark.read.schema(schema).parquet(f"{paths.state}/arrived").where(F.col(_RUN).isin(runs))
    if days is not None:
        rows = rows.where(F.col(_DAY).isin(days))
    return rows


def _panel_rows(rows: DataFrame) -> DataFrame:
    return _to_calendar_day(rows.drop(_BATCH, _RUN, _DAY), "date")


def _refresh(spark: SparkSession, paths: StreamPaths, batch_id: int, spec: KeyedRefresh) -> None:
    previous_path = latest_commit(spark, paths.root, f"{paths.name}/output")
    runs = _committed_runs(spark, paths, batch_id)
    if not spec.input_keys or previous_path is None:
        fresh = spec.compute(_panel_rows(_arrived(spark, paths, spec, runs)))
    else:
        this_run = latest_commit(spark, paths.state, f"arrived-{batch_id:012d}").rstrip("/").rsplit("=", 1)[1]
        raw_batch = _arrived(spark, paths, spec, [this_run])
        days = None
        if spec.by_date:
            # One entry per report day in the batch: bounded by the calendar.
            days = [r[0] for r in raw_batch.where(F.col(_DAY).isNotNull()).select(_DAY).distinct().collect()]
        arrived = _panel_rows(_arrived(spark, paths, spec, runs, days))
        batch_rows = _panel_rows(raw_batch)
        touched = batch_rows.where(
            F.lit(True) if not spec.input_keys else F.expr(" AND ".join(f"{k} IS NOT NULL" for k in spec.input_keys))
        ).select(*spec.input_keys).distinct()
        recomputed = spec.compute(arrived.join(touched, on=list(spec.input_keys), how="left_semi"))
        renamed = touched.select(*[F.col(i).alias(o) for i, o in zip(spec.input_keys, spec.output_keys)])
        kept = spark.read.parquet(previous_path).join(renamed, on=list(spec.output_keys), how="left_anti")
        fresh = kept.unionByName(recomputed)
    write_committed(fresh, paths.root, f"{paths.name}/output", run_id=f"{batch_id:012d}-{_token()}")


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


def stream_refresh(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    spec: KeyedRefresh,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keeps ``spec``'s output equal to its batch result over all arrived filings."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _commit_arrival(batch, paths, batch_id, spec)
        _refresh(batch.sparkSession, paths, batch_id, spec)

    stream = arriving(spark, source, STAGED_FILE_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def read_current(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest complete output of a recomputing job."""
    return read_committed(spark, paths.root, f"{paths.name}/output")


# The recomputing jobs: what each output is, and which keys a filing touches.


def _holding_totals(panel: DataFrame) -> DataFrame:
    from bankpanel.operators.consolidate import consolidate

    return consolidate(panel, "bhcid", "date", ("assets", "equity", "cash"), entity="rssdid")


_LEVERAGE = ("rssdid", "date", "assets", "equity")
HOLDING_TOTALS = KeyedRefresh(
    _holding_totals, ("bhcid", "date"), ("bhcid", "date"), ("bhcid", "date", "rssdid", "assets", "equity", "cash"), by_date=True
)
CROSS_SECTION = KeyedRefresh(
    lambda p: panel_cross_section(ds.bank_leverage_series(p)), ("date",), ("ds",), _LEVERAGE, by_date=True
)
COUNT_QUARTILE = KeyedRefresh(ds.leverage_by_count_quartile, (), (), _LEVERAGE)
VALUE_QUARTILE = KeyedRefresh(ds.leverage_by_value_quartile, (), (), _LEVERAGE)

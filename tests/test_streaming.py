"""Streaming jobs end equal to the batch result, also across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bankpanel.plans import datasets as ds
from bankpanel.sources import read_staged_panel, table_path
from bankpanel.streaming import incremental as inc
from bankpanel.streaming import merged
from tests.compare import assert_same_collected
from tests.conftest import data_dir

CHUNKS = 4


def _write_chunk(panel_files, folder, i):
    part = panel_files.where(F.col("_chunk") == i).drop("_chunk")
    part.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


@pytest.fixture(scope="module")
def arrivals(spark):
    """The odd staged panel cut into chunks: late repeats and restatements arrive last."""
    raw = spark.read.parquet(table_path(data_dir("odd"), "staged_panel"))
    return raw.withColumn("_chunk", F.pmod(F.xxhash64(*raw.columns), F.lit(CHUNKS)))


def _same(a, b):
    assert assert_same_collected(a, b) > 0


@pytest.mark.parametrize(
    "spec,batch",
    [
        (inc.HOLDING_TOTALS, lambda p: inc._holding_totals(p)),
        (inc.VALUE_QUARTILE, ds.leverage_by_value_quartile),
    ],
    ids=["holding_totals", "value_quartile"],
)
def test_keyed_stream_survives_restart(spark, arrivals, spec, batch):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "incoming")
    paths = inc.StreamPaths(root, "job")
    for i in range(2):
        _write_chunk(arrivals, incoming, i)
    inc.stream_refresh(spark, f"{incoming}/arrival-*", paths, spec, files_per_batch=1)
    for i in range(2, CHUNKS):
        _write_chunk(arrivals, incoming, i)
    inc.stream_refresh(spark, f"{incoming}/arrival-*", paths, spec, files_per_batch=1)
    panel = read_staged_panel(spark, table_path(data_dir("odd"), "staged_panel"))
    got = inc.read_current(spark, paths)
    _same(got.select(*batch(panel).columns), batch(panel))


@pytest.mark.parametrize(
    "series,batch",
    [(merged.HOLDING_LEVERAGE, ds.holding_leverage), (merged.BANK_LIQUIDITY, ds.bank_liquidity), (merged.HOLDING_LIQUIDITY, ds.holding_liquidity)],
    ids=["holding_leverage", "bank_liquidity", "holding_liquidity"],
)
def test_merged_stream_equals_batch_after_each_arrival(spark, arrivals, series, batch):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "incoming")
    paths = merged.StreamPaths(root, "job")
    for i in range(CHUNKS):
        _write_chunk(arrivals, incoming, i)
        merged.stream_merged(spark, f"{incoming}/arrival-*", paths, series, compact_after=2)
        arrived = read_staged_panel(spark, f"{incoming}/arrival-*")
        _same(merged.read_merged(spark, paths, series).select(*batch(arrived).columns), batch(arrived))
    # Three partial results have become one, and the last batch has added another.
    assert len(merged._newest(spark, paths)[1]) == 2


def test_merged_stream_counts_a_replayed_batch_once(spark, arrivals):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "incoming")
    _write_chunk(arrivals, incoming, 0)
    first = merged.StreamPaths(root, "job")
    merged.stream_merged(spark, f"{incoming}/arrival-*", first, merged.HOLDING_LEVERAGE)
    before = merged._newest(spark, first)
    # Without its own progress folder the stream sends the same batch again, as after a crash.
    class Replayed(merged.StreamPaths):
        checkpoint = f"{root}/fresh"

    again = Replayed(root, "job")
    merged.stream_merged(spark, f"{incoming}/arrival-*", again, merged.HOLDING_LEVERAGE)
    assert merged._newest(spark, again) == before


def test_leverage_stream_appends_each_filing_once(spark, arrivals):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "incoming")
    paths = inc.StreamPaths(root, "lev")
    _write_chunk(arrivals, incoming, 0)
    inc.stream_bank_leverage(spark, f"{incoming}/arrival-*", paths)
    for i in range(1, CHUNKS):
        _write_chunk(arrivals, incoming, i)
    inc.stream_bank_leverage(spark, f"{incoming}/arrival-*", paths)
    inc.stream_bank_leverage(spark, f"{incoming}/arrival-*", paths)
    panel = read_staged_panel(spark, table_path(data_dir("odd"), "staged_panel"))
    _same(inc.read_appended(spark, paths), ds.bank_leverage(panel))

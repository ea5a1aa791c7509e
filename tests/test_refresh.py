"""The refresh stages write every output, return the union, and rerun to the same content."""

from __future__ import annotations

import glob
import logging
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankpanel.plans import datasets as ds
from bankpanel.plans import refresh
from bankpanel.sources import read_bank_filings, read_committed, read_staged_panel, table_path
from tests.compare import assert_same_collected
from tests.conftest import data_dir

RATIOS = {
    "bank_leverage": ds.bank_leverage,
    "holding_leverage": ds.holding_leverage,
    "bank_liquidity": ds.bank_liquidity,
    "holding_liquidity": ds.holding_liquidity,
}


def _series(df):
    return df.select("unique_id", "ds", "y")


def test_full_refresh_writes_and_returns_all_six(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    filings = read_bank_filings(spark, table_path(data_dir("odd"), "bank_filings"))
    result = refresh.full_refresh(filings, out)
    panel = read_committed(spark, out, refresh.STAGED_PANEL)
    staged = read_staged_panel(spark, os.path.join(out, refresh.STAGED_PANEL, "runs", "*"))
    assert panel.count() == filings.count() == staged.count()
    expected = {
        **{name: build(staged) for name, build in RATIOS.items()},
        "leverage_ew_quartile": ds.leverage_by_count_quartile(staged),
        "leverage_vw_quartile": ds.leverage_by_value_quartile(staged),
    }
    for name, want in expected.items():
        got = result.where(F.col("dataset") == name).select("unique_id", "ds", "y")
        assert_same_collected(got, _series(want))
        assert_same_collected(_series(read_committed(spark, out, name)), _series(want))


def test_rerun_replaces_outputs_with_identical_content(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    panel = read_staged_panel(spark, table_path(data_dir("odd"), "staged_panel"))
    refresh.publish_ratio_datasets(panel, out)
    first = {n: read_committed(spark, out, n).collect() for n in RATIOS}
    refresh.publish_ratio_datasets(panel, out)
    for name in RATIOS:
        assert read_committed(spark, out, name).collect() == first[name]
    audit = read_committed(spark, out, "ratio_audit")
    assert audit.where(F.col("rows") < 0).count() == 0
    assert set(r["dataset"] for r in audit.collect()) >= set(RATIOS)


@pytest.mark.parametrize("name", [*RATIOS, "leverage_ew_quartile", "leverage_vw_quartile"])
def test_written_dataset_is_in_order_and_its_counts_are_reported(spark, name, caplog):
    out = tempfile.mkdtemp(prefix="refresh-")
    panel = read_staged_panel(spark, table_path(data_dir("odd"), "staged_panel"))
    publish = refresh.publish_ratio_dataset if name in RATIOS else refresh.publish_quartile_dataset
    with caplog.at_level(logging.INFO, logger=refresh.__name__):
        result = publish(panel, out, name)
    files = sorted(glob.glob(os.path.join(out, name, "runs", "*", "part-*")))
    stored = [(r["unique_id"], r["ds"]) for f in files for r in pq.ParquetFile(f).read().to_pylist()]
    assert stored and stored == sorted(stored)
    assert [(r["unique_id"], r["ds"]) for r in result.collect()] == stored
    if name.endswith("liquidity"):
        constant = {"bank_liquidity": ds.constant_bank_liquidity, "holding_liquidity": ds.constant_holding_liquidity}
        assert f"{name}: {constant[name](panel).count()} constant series removed" in caplog.messages
    elif name.endswith("quartile"):
        counted = [int(m.split()[-2]) for m in caplog.messages if m.endswith(" banks")]
        assert sum(counted) == ds.initial_bank_assets(panel).count()

"""Row ranges of Stata files, and what failed runs leave in the output store; all rows are made up."""

from __future__ import annotations

import glob
import os
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bankpanel.plans import refresh
from bankpanel.sources import read_bank_filings, read_committed, table_path
from bankpanel.sources.stata import list_stata_files, scan_stata
from bankpanel.sources.store import latest_commit, stale_runs, write_committed
from tests.compare import assert_same_collected
from tests.conftest import data_dir


def filings(rows: int) -> pd.DataFrame:
    return pd.DataFrame({
        "rssdid": [float(i) for i in range(rows)], "date": [20200331.0] * rows, "assets": [i / 3 if i % 7 else float("nan") for i in range(rows)],
        "name": [f"Bänk {i}" * (i % 4) for i in range(rows)],
    })


@pytest.mark.parametrize("options", [{"version": 118}, {"version": 117}, {"version": 114}, {"version": 118, "convert_strl": ["name"]}, {"version": 118, "byteorder": "big"}])
def test_ranges_of_one_file_give_all_its_rows(spark, options):
    folder, frame = tempfile.mkdtemp(prefix="stata-"), filings(1000)
    frame["name"] = frame["name"].str.replace("ä", "a") if options["version"] < 118 else frame["name"]
    frame.to_stata(os.path.join(folder, "one.dta"), write_index=False, **options)
    parts = list_stata_files(folder, range_bytes=4000)
    assert len(parts) == 1 if options["version"] == 114 else len(parts) > 5
    found = scan_stata(spark, folder, range_bytes=4000).orderBy("rssdid").toPandas()
    pd.testing.assert_frame_equal(found[list(frame)], frame, check_dtype=False)


def test_zipped_archive_becomes_the_staged_panel(spark):
    folder, out = tempfile.mkdtemp(prefix="stata-"), tempfile.mkdtemp(prefix="staged-")
    filings(300).to_stata(os.path.join(folder, "one.dta"), write_index=False, version=118)
    with zipfile.ZipFile(os.path.join(folder, "one.zip"), "w") as archive:
        archive.write(os.path.join(folder, "one.dta"), "one.dta")
    os.remove(os.path.join(folder, "one.dta"))
    panel = refresh.stage_archives(spark, folder, out)
    assert panel.count() == 300 and panel.where("name = 'Bänk 5'").first()["rssdid"] == "5"
    assert not glob.glob(os.path.join(out, "unpacked-*"))


def test_refresh_after_a_stop_leaves_seven_outputs_and_nothing_else(spark, monkeypatch):
    out, raw = tempfile.mkdtemp(prefix="refresh-"), read_bank_filings(spark, table_path(data_dir("odd"), "bank_filings"))
    built = refresh._RATIOS["holding_leverage"]

    def stops(panel):
        # Fails in the middle of its write, when the first rows have been handed over.
        return built(panel).withColumn("y", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped"))).cast("double"))

    monkeypatch.setitem(refresh._RATIOS, "holding_leverage", stops)
    with pytest.raises(Exception, match="stopped"):
        refresh.full_refresh(raw, out)
    assert latest_commit(spark, out, "holding_leverage") is None and stale_runs(spark, out, "holding_leverage") == []
    monkeypatch.setitem(refresh._RATIOS, "holding_leverage", built)
    refresh.full_refresh(raw, out)
    for name in (refresh.STAGED_PANEL, *refresh._RATIOS, *refresh._QUARTILES):
        assert read_committed(spark, out, name).count() > 0
    assert not glob.glob(os.path.join(out, "**", "_temporary"), recursive=True)


def test_replaced_and_killed_runs_are_listed(spark):
    out = tempfile.mkdtemp(prefix="store-")
    first = write_committed(spark.range(3), out, "x")
    os.makedirs(os.path.join(out, "x", "runs", "killed"))
    second = write_committed(spark.range(4), out, "x")
    assert latest_commit(spark, out, "x") == second
    assert [os.path.basename(p) for p in stale_runs(spark, out, "x")] == sorted([os.path.basename(first), "killed"])
    with pytest.raises(FileExistsError):
        write_committed(spark.range(5), out, "x", data_path=second)
    assert read_committed(spark, out, "x").count() == 4

"""Stata and nanosecond-timestamp inputs written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from bankpanel.sources.nanos import read_nanosecond_panel
from bankpanel.sources.parquet import FILING_SCHEMA
from bankpanel.sources.stata import list_stata_files, read_chunks, scan_stata

NAN = float("nan")


def _filings(rows: int, start: int) -> pd.DataFrame:
    # Made-up filings; names include non-ASCII letters, white space and a long one.
    names = ["Caisse Populaire Élan", "  First  Bank ", "Øresund Savings", "x" * 600]
    frame = pd.DataFrame(
        {
            "rssdid": [float(10_000_000 + start + i) for i in range(rows)],
            "chartertype": [200.0, 300.0, NAN, 400.0] * (rows // 4),
            "cert": [99999.0, 12.0, 13.0, NAN] * (rows // 4),
            "bhcid": [0.0, 2_000_000_001.0, NAN, 0.0] * (rows // 4),
            "date": [19760331.0, 19760630.0, NAN, 20201231.0] * (rows // 4),
            "year": [1976.0] * rows,
            "month": [3.0] * rows,
            "quarter": [1.0] * rows,
            "day": [31.0] * rows,
            "assets": [100.0, NAN, -5.0, 1e12] * (rows // 4),
            "equity": [10.0] * rows,
            "cash": [NAN] * rows,
            "deposits": [1.0] * rows,
            "loans": [2.0] * rows,
            "name": names * (rows // 4),
        }
    )
    return frame


def test_stata_plain_and_zipped_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="stata-")
    parts = [_filings(8, 0), _filings(12, 100), _filings(4, 200)]
    parts[0].to_stata(os.path.join(folder, "a.dta"), write_index=False, version=118, convert_strl=["name"])
    for i, part in enumerate(parts[1:], start=1):
        path = os.path.join(folder, f"b{i}.dta.tmp")
        part.to_stata(path, write_index=False, version=118, convert_strl=["name"])
        with zipfile.ZipFile(os.path.join(folder, f"b{i}.zip"), "w") as zf:
            zf.write(path, arcname=f"b{i}.dta")
    got = scan_stata(spark, folder)
    assert got.schema == FILING_SCHEMA
    rows = got.collect()
    want = pd.concat(parts, ignore_index=True)
    assert len(rows) == len(want)
    by_id = {r["rssdid"]: r for r in rows}
    for rec in want.to_dict("records"):
        r = by_id[int(rec["rssdid"])]
        assert r["name"] == rec["name"]
        for c in ("chartertype", "cert", "date", "assets", "cash"):
            if math.isnan(rec[c]):
                assert r[c] is None
            else:
                assert r[c] == rec[c]
        assert r["bhcid"] == (None if math.isnan(rec["bhcid"]) else int(rec["bhcid"]))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_nanosecond_dates_in_any_time_zone(spark, zone):
    folder = tempfile.mkdtemp(prefix="nanos-")
    dates = [dt.datetime(1976, 3, 31), None, dt.datetime(2020, 12, 31)]
    table = pa.table(
        {
            "rssdid": ["1", "2", "3"],
            "date": pa.array(dates, type=pa.timestamp("ns")),
            "assets": [1.0, 2.0, 3.0],
        }
    )
    pq.write_table(table, os.path.join(folder, "p.parquet"), version="2.6", coerce_timestamps=None)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r["rssdid"]: r["date"] for r in read_nanosecond_panel(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {"1": dt.date(1976, 3, 31), "2": None, "3": dt.date(2020, 12, 31)}


def test_stata_scan_decodes_only_the_columns_of_its_schema(spark, tmp_path):
    rows = pd.DataFrame({"rssdid": [1.0, 2.0, 3.0], "assets": [5.0, 6.0, 7.0], "cash": [1.0, 1.0, 2.0], "name": ["a", "b", "c"]})
    rows.to_stata(tmp_path / "filings.dta", write_index=False)
    (file,) = list_stata_files(str(tmp_path))
    chunks = list(read_chunks(file, 2, ["cash", "rssdid", "absent"]))
    assert [list(c.columns) for c in chunks] == [["rssdid", "cash"]] * 2
    assert [len(c) for c in chunks] == [2, 1]
    found = scan_stata(spark, str(tmp_path), StructType.fromDDL("cash double, absent string, rssdid long"))
    assert sorted(map(tuple, found.collect())) == [(1.0, None, 1), (1.0, None, 2), (2.0, None, 3)]

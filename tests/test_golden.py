"""Hand-computed results on the 13-row golden panel."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bankpanel.operators.stats import cross_section, describe_values
from bankpanel.plans import datasets as ds
from tests.panels import T1, T2, golden


def _series(df):
    return {(r["unique_id"], r["ds"]): r["y"] for r in df.collect()}


def _close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert math.isclose(got[k], v, rel_tol=1e-12), (k, got[k], v)


def test_bank_leverage(spark):
    out = ds.bank_leverage(golden(spark))
    assert out.count() == 9
    _close(
        _series(out),
        {
            ("1", T1): 10, ("1", T2): 20, ("2", T1): 5, ("3", T1): 20, ("3", T2): 15,
            ("4", T2): 20, ("5", T1): 100, ("5", T2): 20, ("6", T1): 20,
        },
    )


def test_holding_leverage_nets_negative_equity(spark):
    _close(
        _series(ds.holding_leverage(golden(spark))),
        {("10", T1): 200 / 30, ("10", T2): 60, ("20", T1): 100, ("20", T2): 20, ("30", T1): 20},
    )


def test_bank_liquidity_drops_constant_keeps_single(spark):
    _close(
        _series(ds.bank_liquidity(golden(spark))),
        {
            ("2", T1): 0.05, ("2", T2): 0.1, ("3", T1): 0.2, ("3", T2): 0.1,
            ("4", T1): 0.1, ("4", T2): 0.05, ("6", T1): 0.25,
        },
    )


def test_holding_liquidity_counts_missing_cash_as_zero(spark):
    # Company 20 reports no cash: liquidity 0 on both dates, a constant series.
    _close(_series(ds.holding_liquidity(golden(spark))), {("10", T1): 0.075, ("10", T2): 0.1, ("30", T1): 0.25})


def test_cohorts(spark):
    cohorts = {r["rssdid"]: (r["ew_quartile"], r["vw_quartile"]) for r in ds.bank_cohorts(golden(spark)).collect()}
    assert cohorts == {
        "1": ("Q1_small_ew", "Q1_small_vw"),
        "2": ("Q1_small_ew", "Q1_small_vw"),
        "3": ("Q2_ew", "Q1_small_vw"),
        "4": ("Q3_ew", "Q1_small_vw"),
        "5": ("Q4_large_ew", "Q2_vw"),
        "6": ("Q4_large_ew", "Q4_large_vw"),
    }
    shares = {r["rssdid"]: r["cum_share"] for r in ds.asset_shares(golden(spark)).collect()}
    assert shares == {"1": 0.025, "2": 0.05, "3": 0.1, "4": 0.25, "5": 0.5, "6": 1.0}


def test_initial_assets_skip_invalid_first_row(spark):
    initial = {r["rssdid"]: (r["first_date"], r["initial_assets"]) for r in ds.initial_bank_assets(golden(spark)).collect()}
    assert initial["4"] == (T2, 600.0)
    assert "7" not in initial


def test_count_quartile_is_dense(spark):
    _close(
        _series(ds.leverage_by_count_quartile(golden(spark))),
        {
            ("Q1_small_ew", T1): 7.5, ("Q1_small_ew", T2): 20, ("Q2_ew", T1): 20, ("Q2_ew", T2): 15,
            ("Q3_ew", T1): None, ("Q3_ew", T2): 20, ("Q4_large_ew", T1): 60, ("Q4_large_ew", T2): 20,
        },
    )


def test_value_quartile_is_sparse_and_weighted_by_current_assets(spark):
    _close(
        _series(ds.leverage_by_value_quartile(golden(spark))),
        {
            ("Q1_small_vw", T1): 13.75, ("Q1_small_vw", T2): 20500 / 1100,
            ("Q2_vw", T1): 100, ("Q2_vw", T2): 20, ("Q4_large_vw", T1): 20,
        },
    )


def test_describe_on_bank_leverage(spark):
    lev = ds.bank_leverage(golden(spark)).withColumn("dataset", F.lit("d"))
    row = describe_values(lev, ["dataset"], "y").collect()[0]
    assert row["count"] == 9
    assert row["mean"] == pytest.approx(25.555556, abs=1e-6)
    assert row["std"] == pytest.approx(28.443414, abs=1e-6)
    assert (row["min"], row["p25"], row["p50"], row["p75"], row["max"]) == (5, 15, 20, 20, 100)


def test_cross_section_on_bank_leverage(spark):
    rows = {r["ds"]: r for r in cross_section(ds.bank_leverage(golden(spark)), ["ds"], "y").collect()}
    assert (rows[T1]["median"], rows[T1]["mean"], rows[T1]["count"]) == (20, 31, 5)
    assert rows[T1]["std"] == pytest.approx(39.115214, abs=1e-6)
    assert (rows[T2]["median"], rows[T2]["mean"], rows[T2]["std"], rows[T2]["count"]) == (20, 18.75, 2.5, 4)

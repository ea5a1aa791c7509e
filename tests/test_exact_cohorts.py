"""Size cohorts and statistics at the edges: tiny and huge sizes, ties and constant series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpanel.operators.cohorts import cumulative_share, first_observation, value_share_cohorts
from bankpanel.operators.global_model import global_forecast
from bankpanel.operators.stats import exact_quantiles
from bankpanel.plans import jobs


@pytest.mark.parametrize(
    ("sizes", "quartiles"),
    [
        ((1e-7, 2e-7, 3e-7), (1, 2, 4)),
        ((0.000001, 0.000002), (2, 4)),
        ((1.0, 1e33), (1, 4)),
        ((0.1, 0.1, 0.1, 0.1), (1, 2, 3, 4)),
    ],
)
def test_share_bounds_are_exact_for_any_size(spark, sizes, quartiles):
    banks = spark.createDataFrame([(str(i), s) for i, s in enumerate(sizes)], "rssdid string, initial_assets double")
    found = {r["rssdid"]: r["quartile"] for r in value_share_cohorts(cumulative_share(banks)).collect()}
    assert [found[str(i)][:2] for i in range(len(sizes))] == [f"Q{q}" for q in quartiles]


def test_first_observation_aggregates_by_hash(spark):
    rows = [("a", None, 1.0), ("a", dt.date(2001, 3, 31), 5.0), ("a", dt.date(2001, 3, 31), 4.0), ("b", None, 3.0), ("b", None, 2.0), (None, None, 9.0)]
    found = first_observation(spark.createDataFrame(rows, "rssdid string, date date, assets double"))
    assert {r["rssdid"]: r["initial_assets"] for r in found.collect()} == {"a": 4.0, "b": 2.0}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_quantiles_with_mostly_equal_values(spark):
    values = [7.0] * 60 + [float(i) for i in range(40)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    row = exact_quantiles(df, ["g"], "v").first()
    assert (row["p25"], row["p50"], row["p75"]) == (7.0, 7.0, 14.25)


def test_constant_series_keeps_its_last_value(spark):
    rows = [("bank_leverage", "c", dt.date(2000 + i, 12, 31), 3.0) for i in range(8)]
    df = spark.createDataFrame(rows, "dataset string, unique_id string, ds date, y double")
    assert {r["y_hat"] for r in global_forecast(df, ["bank_leverage"]).collect()} == {3.0}


def test_malformed_date_on_a_rejected_filing_fails(spark, scratch_dir):
    row = spark.createDataFrame([(1, 19991399.0, 10.0, -1.0)], "rssdid long, date double, assets double, equity double")
    others = {c: F.lit(None).cast("double") for c in ("chartertype", "cert", "year", "month", "quarter", "day", "cash", "deposits", "loans")}
    row.withColumns(others | {"bhcid": F.lit(0), "name": F.lit("x")}).write.parquet(f"{scratch_dir}/bad-date/bank_filings.parquet")
    with pytest.raises(Exception, match="(?i)date|parse"):
        jobs.raw_bank_leverage(spark, f"{scratch_dir}/bad-date").collect()

"""Single rules on tiny inputs built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpanel.functions import clip_upper, normalize_code, parse_report_date
from bankpanel.operators.clean import drop_non_finite, filter_leverage_inputs, filter_liquidity_inputs
from bankpanel.operators.cohorts import equal_count_cohorts, global_rank
from bankpanel.operators.stats import describe_values, histogram
from bankpanel.plans import datasets as ds
from tests.panels import T1, panel

NAN = float("nan")
INF = float("inf")


def test_normalize_codes(spark):
    df = spark.createDataFrame([(v,) for v in (37.0, 1.9, 0.0, NAN, None, 99999.0, -3.7)], "c double")
    got = [r[0] for r in df.select(normalize_code("c")).collect()]
    assert got == ["37", "1", "0", None, None, None, "-3"]


def test_normalize_codes_without_sentinel(spark):
    df = spark.createDataFrame([(99999.0,)], "c double")
    assert df.select(normalize_code("c", sentinel=None)).first()[0] == "99999"


def test_infinite_code_fails(spark):
    df = spark.createDataFrame([(INF,)], "c double")
    with pytest.raises(Exception):
        df.select(normalize_code("c")).collect()


def test_parse_report_date(spark):
    df = spark.createDataFrame([("19760331",), (None,)], "c string")
    assert [r[0] for r in df.select(parse_report_date("c")).collect()] == [dt.date(1976, 3, 31), None]
    bad = spark.createDataFrame([("19761399",)], "c string")
    with pytest.raises(Exception):
        bad.select(parse_report_date("c")).collect()


def test_leverage_guard_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, 1e-10), (1.0, 2e-10), (1.0, NAN), (NAN, 1.0)], "assets double, equity double")
    assert [r["equity"] for r in filter_leverage_inputs(df).collect()] == [2e-10]


def test_liquidity_guard_keeps_zero_cash(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, -1.0), (1.0, NAN)], "assets double, cash double")
    assert [r["cash"] for r in filter_liquidity_inputs(df).collect()] == [0.0]


def test_drop_non_finite(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, INF, -INF, NAN, None)], "y double")
    assert [r[0] for r in drop_non_finite(df, "y").collect()] == [1.0]


def test_null_keys_dropped_from_bank_leverage(spark):
    rows = [("1", "10", T1, 10.0, 1.0, 1.0), (None, "10", T1, 10.0, 1.0, 1.0), ("2", "10", None, 10.0, 1.0, 1.0)]
    assert ds.bank_leverage(panel(spark, rows)).count() == 1


@pytest.mark.parametrize(
    "n,expected",
    [
        (1, [1]),
        (2, [1, 4]),
        (3, [1, 2, 4]),
        (5, [1, 1, 2, 3, 4]),
        (6, [1, 1, 2, 3, 4, 4]),
        (7, [1, 1, 2, 2, 3, 4, 4]),
    ],
)
def test_equal_count_buckets(spark, n, expected):
    banks = spark.createDataFrame([(str(i), float(i * 10)) for i in range(1, n + 1)], "rssdid string, initial_assets double")
    labels = ("1", "2", "3", "4")
    out = equal_count_cohorts(global_rank(banks), labels=labels).collect()
    got = [int(r["quartile"]) for r in sorted(out, key=lambda r: int(r["rssdid"]))]
    assert got == expected


def test_equal_count_matches_pandas_qcut(spark):
    pd = pytest.importorskip("pandas")
    for n in (4, 9, 10, 11, 37, 38):
        sizes = [float((i * 7919) % 1000) for i in range(n)]
        banks = spark.createDataFrame([(f"{i:03d}", s) for i, s in enumerate(sizes)], "rssdid string, initial_assets double")
        got = {r["rssdid"]: r["quartile"] for r in equal_count_cohorts(global_rank(banks), labels=("1", "2", "3", "4")).collect()}
        frame = pd.DataFrame({"id": [f"{i:03d}" for i in range(n)], "s": sizes}).sort_values(["s", "id"])
        frame["rank"] = range(1, n + 1)
        frame["q"] = pd.qcut(frame["rank"], 4, labels=["1", "2", "3", "4"]).astype(str)
        assert got == dict(zip(frame["id"], frame["q"])), n


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)], "dataset string, y double")
    row = describe_values(df, ["dataset"], "y").first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 4.75)


def test_std_of_one_value_is_null(spark):
    df = spark.createDataFrame([("a", 3.0)], "dataset string, y double")
    assert describe_values(df, ["dataset"], "y").first()["std"] is None


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 4)], "y double")
    counts = [r["count"] for r in histogram(df, [], "y", bins=4).orderBy("bin").collect()]
    assert counts == [1, 1, 1, 1]


def test_histogram_zero_width_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "y double")
    rows = histogram(df, [], "y", bins=100).orderBy("bin").collect()
    assert len(rows) == 100
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == pytest.approx(3.5)
    assert [r["bin"] for r in rows if r["count"]] == [51]
    assert sum(r["count"] for r in rows) == 2


def test_histogram_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    values = np.random.default_rng(7).lognormal(2.0, 0.6, 500)
    df = spark.createDataFrame([(float(v),) for v in values], "y double")
    got = [r["count"] for r in histogram(df, [], "y", bins=20).orderBy("bin").collect()]
    want, _ = np.histogram(values, bins=20)
    assert got == list(want)


def test_clip_upper_keeps_null(spark):
    df = spark.createDataFrame([(49.0,), (51.0,), (None,)], "y double")
    assert [r[0] for r in df.select(clip_upper("y", 50.0)).collect()] == [49.0, 50.0, None]


def test_series_order_is_text_order(spark):
    df = spark.createDataFrame([("2", T1, 1.0), ("10", T1, 1.0)], "unique_id string, ds date, y double")
    assert [r[0] for r in df.orderBy("unique_id", "ds").collect()] == ["10", "2"]


def test_unknown_chart_id_fails(spark):
    df = spark.createDataFrame([("leverage_ew_quartile", "Q5", T1, 1.0)], "dataset string, unique_id string, ds date, y double")
    with pytest.raises(Exception):
        ds.quartile_chart_data(df).collect()


def test_chart_labels(spark):
    df = spark.createDataFrame(
        [("leverage_vw_quartile", "Q4_large_vw", T1, 1.0), ("other", "x", T1, 2.0)],
        "dataset string, unique_id string, ds date, y double",
    )
    rows = ds.quartile_chart_data(df).collect()
    assert [(r["quartile"], r["sort_order"]) for r in rows] == [("Q4 (Largest Banks)", 3)]
    assert df.select(ds.chart_label(F.lit("Q2_ew"))).first()[0] == "Q2"


def test_ordered_positions_number_null_groups_and_give_totals(spark):
    from bankpanel.operators.ordering import ordered_positions

    # Made-up values: group "a", a NULL group, and a tie on the value within "a".
    rows = [("a", 3.0, "x"), ("a", 1.0, "y"), ("a", 1.0, "z"), (None, 5.0, "u"), (None, 2.0, "v")]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    out = ordered_positions(
        df, order_by=["v", "k"], partition_by=["g"], running_sums=["v"], position="pos", slices=3, group_totals=True
    ).collect()
    got = {(r["g"], r["k"]): (r["pos"], r["v_running"], r["pos_count"], r["v_total"]) for r in out}
    assert got == {
        ("a", "y"): (1, 1.0, 3, 5.0),
        ("a", "z"): (2, 2.0, 3, 5.0),
        ("a", "x"): (3, 5.0, 3, 5.0),
        (None, "v"): (1, 2.0, 2, 7.0),
        (None, "u"): (2, 7.0, 2, 7.0),
    }

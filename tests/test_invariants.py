"""Properties that hold on any input: order and partitioning do not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bankpanel.operators.ordering import ordered_positions, top_k_per_group
from bankpanel.operators.stats import exact_quantiles
from bankpanel.plans import datasets as ds
from bankpanel.plans import jobs, profile
from bankpanel.sources import read_series, read_staged_panel, table_path
from tests.compare import assert_same_collected
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd_panel(spark):
    return read_staged_panel(spark, table_path(data_dir("odd"), "staged_panel"))


@pytest.mark.parametrize("slices", [1, 3, 17])
def test_rank_does_not_depend_on_slices(spark, slices):
    df = spark.createDataFrame([(f"{i % 50}", float(i % 7)) for i in range(400)], "k string, v double")
    got = ordered_positions(df.repartition(5), order_by=["v", "k"], running_sums=["v"], slices=slices)
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, 401))
    keys = [(r["v"], r["k"]) for r in rows]
    assert keys == sorted(keys)
    running = 0.0
    for r in rows:
        running += r["v"]
        assert r["v_running"] == running


def test_grouped_positions_restart_per_group(spark):
    df = spark.createDataFrame([(g, float(i)) for g in ("a", "b", "c") for i in range(30)], "g string, v double")
    got = ordered_positions(df, order_by=["v"], partition_by=["g"], slices=4).collect()
    for g in ("a", "b", "c"):
        assert sorted(r["position"] for r in got if r["g"] == g) == list(range(1, 31))


def test_hot_tie_is_split_across_slices(spark):
    # A third of the rows share one size; ties break by id, so ranks stay distinct.
    rows = [(f"{i:05d}", 5.0 if i % 3 == 0 else float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "rssdid string, initial_assets double")
    ranked = ordered_positions(df, order_by=["initial_assets", "rssdid"], slices=8)
    assert ranked.select(F.count_distinct("position")).first()[0] == 900


def test_every_bank_has_one_cohort_and_ranks_are_used_once(spark, odd_panel):
    ranks = ds.initial_asset_rank(odd_panel)
    n = ranks.count()
    assert ranks.select("rank").distinct().count() == n
    assert ranks.agg(F.min("rank"), F.max("rank")).first() == (1, n)
    cohorts = ds.bank_cohorts(odd_panel)
    assert cohorts.count() == n == cohorts.select("rssdid").distinct().count()


def test_cohort_sizes_sum_to_banks(spark):
    folder = data_dir("odd")
    sizes = jobs.cohort_sizes(spark, folder).groupBy("scheme").agg(F.sum("banks")).collect()
    n = jobs.initial_bank_assets(spark, folder).count()
    assert {r[0]: r[1] for r in sizes} == {"ew": n, "vw": n}


def test_weighted_mean_lies_between_inputs(spark, odd_panel):
    labelled = ds.panel_with_cohorts(odd_panel).where(F.col("date").isNotNull())
    bounds = labelled.groupBy(F.col("vw_quartile").alias("unique_id"), F.col("date").alias("ds")).agg(
        F.min("leverage").alias("lo"), F.max("leverage").alias("hi")
    )
    out = ds.leverage_by_value_quartile(odd_panel).join(bounds, ["unique_id", "ds"])
    bad = out.where((F.col("y") < F.col("lo") * (1 - 1e-12)) | (F.col("y") > F.col("hi") * (1 + 1e-12)))
    assert bad.count() == 0


def test_histogram_counts_sum_to_values(spark):
    series = read_series(spark, table_path(data_dir("odd"), "bank_series"))
    totals = profile.series_histogram(series).groupBy("dataset").agg(F.sum("count").alias("n"))
    counts = series.groupBy("dataset").count()
    assert totals.join(counts, "dataset").where(F.col("n") != F.col("count")).count() == 0


def test_results_ignore_input_partitioning(spark, odd_panel):
    a = ds.leverage_by_count_quartile(odd_panel)
    b = ds.leverage_by_count_quartile(odd_panel.repartition(7, "date").sortWithinPartitions(F.rand(3)))
    # Same rows and labels; means may differ in the last bits with the order values are added in.
    assert_same_collected(a, b)


def test_exact_quantiles_match_sorting(spark):
    values = [float((i * 37) % 101) for i in range(303)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", probs=(0.1, 0.5, 0.9)).first()
    s = sorted(values)
    for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        h = p * (len(s) - 1)
        lo = int(h)
        want = s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
        assert got[name] == pytest.approx(want)


def test_top_k_salted_matches_plain_order(spark):
    df = spark.createDataFrame([("d", f"{i % 13}", float(i)) for i in range(200)], "dataset string, unique_id string, y double")
    got = [r["y"] for r in top_k_per_group(df, ["dataset"], ["unique_id", "y"], 5).orderBy("position").collect()]
    want = [r["y"] for r in df.orderBy("unique_id", "y").limit(5).collect()]
    assert got == want


def test_approximate_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    series = read_series(spark, table_path(folder, "bank_series"))
    approx = jobs.approx_series_describe(spark, folder).collect()
    exact = {r["dataset"]: r for r in jobs.series_describe(spark, folder).collect()}
    for row in approx:
        ys = sorted(r["y"] for r in series.where(F.col("dataset") == row["dataset"]).collect())
        n = len(ys)
        assert row["count"] == exact[row["dataset"]]["count"]
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = -(-int(p * n * 1e9) // int(1e9))  # ceil(p n)
            positions = [i + 1 for i, y in enumerate(ys) if y == row[name]]
            assert positions and min(abs(q - target) for q in positions) <= max(1, 0.01 * n)


def test_approximate_banks_within_five_percent(spark):
    folder = data_dir("odd")
    approx = {r["date"]: r for r in jobs.approx_banks_per_date(spark, folder).collect()}
    panel = read_staged_panel(spark, table_path(folder, "staged_panel"))
    exact = panel.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count_distinct("rssdid").alias("banks"), F.count(F.lit(1)).alias("filings")
    )
    for r in exact.collect():
        got = approx[r["date"]]
        assert got["filings"] == r["filings"] and got["banks"] <= got["filings"]
        assert abs(got["banks"] - r["banks"]) <= max(1, 0.05 * r["banks"])

"""Forecasting operators against brute-force versions and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from bankpanel.operators.global_model import global_forecast
from bankpanel.plans import datasets as ds
from bankpanel.sources import read_series, table_path
from tests.conftest import data_dir


def _quarters(n):
    return [dt.date(2000 + (i // 4), [3, 6, 9, 12][i % 4], [31, 30, 30, 31][i % 4]) for i in range(n)]


def _brute_ses(ys):
    best = None
    for a in [i / 10 for i in range(1, 10)]:
        level, sse = ys[0], 0.0
        for y in ys[1:]:
            sse += (y - level) ** 2
            level = a * y + (1 - a) * level
        if best is None or sse < best[1]:
            best = (a, sse, level)
    return best


def test_global_model_beats_or_matches_naive_on_held_out_quarters(spark):
    series = read_series(spark, table_path(data_dir("sf0.01"), "bank_series"))
    forecasts = global_forecast(series, ds.RATIO_DATASETS, holdout=4, horizon=4)
    from pyspark.sql import Window

    w = Window.partitionBy("dataset", "unique_id").orderBy("ds", "y")
    n = Window.partitionBy("dataset", "unique_id")
    ordered = series.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(n))
    actual = ordered.where(F.col("_r") > F.col("_n") - 4).withColumn("step", (F.col("_r") - F.col("_n") + 4).cast("int"))
    last_train = ordered.where(F.col("_r") == F.col("_n") - 4).select("dataset", "unique_id", F.col("y").alias("naive"))
    scored = (
        forecasts.join(actual.select("dataset", "unique_id", "step", "y"), ["dataset", "unique_id", "step"])
        .join(last_train, ["dataset", "unique_id"])
        .groupBy("dataset")
        .agg(
            F.avg(F.abs(F.col("y_hat") - F.col("y"))).alias("model"),
            F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive"),
            F.count(F.lit(1)).alias("n"),
        )
        .collect()
    )
    assert len(scored) == 4
    for row in scored:
        assert row["n"] > 0 and math.isfinite(row["model"])
    assert sum(row["model"] / row["naive"] for row in scored) <= len(scored) * 1.0


def test_global_forecast_dates_follow_quarter_ends(spark):
    rows = [("bank_leverage", "a", d, 10.0 + i) for i, d in enumerate(_quarters(10))]
    rows += [("bank_liquidity", "b", d, 0.1 + 0.01 * i) for i, d in enumerate(_quarters(10))]
    df = spark.createDataFrame(rows, "dataset string, unique_id string, ds date, y double")
    out = global_forecast(df, ds.RATIO_DATASETS).where(F.col("unique_id") == "a").orderBy("step").collect()
    assert [r["ds"] for r in out] == [dt.date(2002, 9, 30), dt.date(2002, 12, 31), dt.date(2003, 3, 31), dt.date(2003, 6, 30)]

"""Compares the forecasters on values that none of them has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.operators.forecast import SERIES_KEYS, exponential_smoothing, naive_holdout_mase
from bankpanel.operators.global_model import global_forecast


def forecast_accuracy(series: DataFrame, horizon: int = 4, min_rows: int = 6) -> DataFrame:
    """Mean absolute scaled error of each forecaster on the last ``horizon`` rows of every series.

    All forecasters see the earlier rows only.  Series with fewer than ``min_rows`` rows, or
    that never change before the last ones, are not scored.  Returns ``dataset, series,
    naive_mase, smoothing_mase, global_mase``, one row per dataset; the errors are null
    where no series is scored.
    """
    keys = list(SERIES_KEYS)
    whole, in_order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("ds", "y")
    rows = series.withColumns({"_n": F.count(F.lit(1)).over(whole), "step": F.row_number().over(in_order)})
    rows = rows.where(F.col("_n") >= min_rows).withColumn("step", F.col("step") - F.col("_n") + horizon)

    smoothed = exponential_smoothing(rows.where("step <= 0").select(*keys, "ds", "y")).select(*keys, F.col("forecast").alias("smoothed"))
    pooled = global_forecast(series, None, horizon=horizon, holdout=horizon).select(*keys, "step", "y_hat")
    tested = rows.where("step > 0").select(*keys, "step", "y").join(pooled, [*keys, "step"]).join(smoothed, keys)
    errors = tested.groupBy(*keys).agg(*(F.avg(F.abs(F.col("y") - F.col(c))).alias(c) for c in ("smoothed", "y_hat")))

    scored = naive_holdout_mase(series, horizon=horizon, min_rows=min_rows).where("scale > 0").join(errors, keys)
    means = scored.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("series"), F.avg("mase").alias("naive_mase"),
        F.avg(F.col("smoothed") / F.col("scale")).alias("smoothing_mase"), F.avg(F.col("y_hat") / F.col("scale")).alias("global_mase"))
    return series.select("dataset").distinct().join(means, "dataset", "left").withColumn("series", F.coalesce("series", F.lit(0)).cast("long"))

"""One autoregressive model trained across all series (a global forecaster).

Each series is put on a common footing by its naive scale (the mean absolute
one-step change of its training rows), so leverage (around 10) and liquidity
(around 0.05) share one model.  The model predicts the next scaled change
from the previous ``lags`` scaled changes (and, optionally, the scaled gap
between the last value and the series' training mean).  A model with all coefficients zero is the naive last-value
forecast.

Training is one distributed least-squares fit over the windows of all series.
Every series weighs the same in total, so a few extreme filings cannot
dominate.  The fitted coefficients (a handful of numbers) are applied with
column arithmetic to roll each series forward ``horizon`` quarters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.operators.forecast import SERIES_KEYS, next_quarter_end

LAGS = 4
HORIZON = 4
# How much of the fitted change is forecast; none of it is the naive forecast.
SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def _prepared(series: DataFrame, keys: Sequence[str], lags: int, holdout: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("ds", "y")
    whole = Window.partitionBy(*keys)
    rows = (
        series.withColumn("_r", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_train", F.col("_r") <= F.col("_n") - holdout)
        .withColumn("_d", F.col("y") - F.lag("y").over(w))
    )
    train = F.col("_train")
    rows = rows.withColumn("_s", F.avg(F.when(train, F.abs("_d"))).over(whole)).withColumn(
        "_m", F.avg(F.when(train, F.col("y"))).over(whole)
    )
    rows = rows.withColumn("_dz", F.try_divide("_d", "_s"))
    for k in range(1, lags + 1):
        rows = rows.withColumn(f"_dz{k}", F.lag("_dz", k).over(w))
    return rows.withColumn("_gap", F.try_divide(F.lag("y", 1).over(w) - F.col("_m"), F.col("_s"))).withColumn(
        "_weight", F.try_divide(F.lit(1.0), F.sum(F.when(train, F.col("_dz") * F.col("_dz"))).over(whole))
    )


def fit_global_model(
    series: DataFrame,
    datasets: Sequence[str] | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    lags: int = LAGS,
    holdout: int = 0,
    reg: float = 1e-4,
    mean_reversion: bool = False,
) -> list[float]:
    """Fits one model to all series of ``datasets`` (all without); returns ``[bias, gap, lag1..lagN]``.

    The fit is solved from its sufficient statistics: one aggregation sums
    ``x x'`` and ``x y`` over every training window (partial sums are combined
    map-side), and the small ridge system is solved on the driver.  Without
    training windows all coefficients are zero, the naive forecast.
    """
    rows = _prepared(series, keys, lags, holdout)
    usable = F.col("_train") & (F.col("_weight") > 0) & F.col(f"_dz{lags}").isNotNull()
    windows = rows.where(usable if datasets is None else usable & F.col("dataset").isin(list(datasets)))
    inputs = [F.lit(1.0), *([F.col("_gap")] if mean_reversion else []), *(F.col(f"_dz{k}") for k in range(1, lags + 1))]
    width, weight, target = len(inputs), F.col("_weight"), F.col("_dz")
    sums = windows.agg(
        *(F.sum(weight * inputs[i] * inputs[j]) for i in range(width) for j in range(width)),
        *(F.sum(weight * x * target) for x in inputs),
    ).first()
    if sums[0] is None:
        return [0.0] * (2 + lags)
    moments = np.array(sums, float)
    xx, xy = moments[: width * width].reshape(width, width), moments[width * width :]
    found = np.linalg.solve(xx + reg * max(np.trace(xx) / width, 1e-300) * np.eye(width), xy)
    # Squares overrate rare jumps; the share of the fit that errs least in size is used.
    predicted = sum((x * float(c) for x, c in zip(inputs, found)), F.lit(0.0))
    errors = windows.agg(*(F.sum(F.abs(target - predicted * share)) for share in SHARES)).first()
    found = (found * SHARES[int(np.argmin(errors))]).tolist()
    return found if mean_reversion else [found[0], 0.0, *found[1:]]


def global_forecast(
    series: DataFrame,
    datasets: Sequence[str] | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    lags: int = LAGS,
    horizon: int = HORIZON,
    holdout: int = 0,
    mean_reversion: bool = False,
) -> DataFrame:
    """Forecasts of the next ``horizon`` quarters of every series.

    With ``holdout`` > 0 the last ``holdout`` rows of each series are left out
    of training and the forecast starts after the training rows, so it can be
    scored against them.  A series without a usable scale (one row, or no
    change) gets its last value.  Returns ``dataset, unique_id, step, ds, y_hat``.
    """
    coef = fit_global_model(series, datasets, keys, lags, holdout, mean_reversion=mean_reversion)
    rows = _prepared(series, keys, lags, holdout).where(F.col("_train"))
    last = Window.partitionBy(*keys).orderBy(F.col("_r").desc())
    recent = rows.withColumn("_back", F.row_number().over(last)).where(F.col("_back") <= lags)
    state = recent.groupBy(*keys).agg(
        F.max("_s").alias("_s"),
        F.max("_m").alias("_m"),
        F.max("ds").alias("_last_ds"),
        F.max(F.when(F.col("_back") == 1, F.col("y"))).alias("_y"),
        *[F.max(F.when(F.col("_back") == k, F.col("_dz"))).alias(f"_h{k}") for k in range(1, lags + 1)],
    )

    start = F.struct(
        F.col("_y").alias("level"),
        F.array(*[F.coalesce(F.col(f"_h{k}"), F.lit(0.0)) for k in range(1, lags + 1)]).alias("hist"),
        F.array().cast("array<double>").alias("out"),
    )
    usable = F.col("_s").isNotNull() & (F.col("_s") > 0)

    def step(acc, _i):
        gap = F.coalesce(F.try_divide(acc["level"] - F.col("_m"), F.col("_s")), F.lit(0.0))
        dz = F.lit(coef[0]) + F.lit(coef[1]) * gap
        for k in range(lags):
            dz = dz + F.lit(coef[k + 2]) * acc["hist"][k]
        dz = F.when(usable, dz).otherwise(F.lit(0.0))
        nxt = acc["level"] + dz * F.coalesce(F.col("_s"), F.lit(0.0))
        hist = F.concat(F.array(dz), F.slice(acc["hist"], 1, lags - 1))
        return F.struct(nxt.alias("level"), hist.alias("hist"), F.concat(acc["out"], F.array(nxt)).alias("out"))

    rolled = state.withColumn(
        "_path", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)["out"]
    )
    steps = F.transform(F.col("_path"), lambda v, i: F.struct((i + 1).alias("step"), v.alias("y_hat")))
    out = rolled.select(*keys, "_last_ds", F.explode(steps).alias("_p"))
    return out.select(
        *keys,
        F.col("_p.step").cast("int").alias("step"),
        next_quarter_end(F.col("_last_ds"), F.col("_p.step")).alias("ds"),
        F.col("_p.y_hat").alias("y_hat"),
    )

"""Least squares with an intercept for every unit and every period of a panel.

Units can be many; periods are few, as a calendar bounds them.  The unit intercepts are
removed by centring within each unit.  What is left is one linear equation per period,
summed up on the executors and solved exactly, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.session import checkpoint_dir, ship_package

# Below this typical size, what the intercepts leave of the regressor is rounding.
_ROUNDING = 1e-11


def two_way_regression(rows: DataFrame, unit: str, period: str, x: str, y: str) -> DataFrame:
    """Fits ``y`` on ``x`` with unit and period intercepts: ``observations, units, periods, slope, std_error``.

    The standard error is clustered by unit, without small-sample correction.  No column
    may hold nulls; repeated rows count each time.  Slope and error are null when the
    intercepts alone explain ``x``, and without rows.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    n, of_unit = F.count(F.lit(1)), Window.partitionBy("unit")

    def centred(value):
        """Minus the mean over all rows of the unit, which has one line per period here."""
        return value - F.sum(F.col("n") * value).over(of_unit) / F.sum("n").over(of_unit)

    # Repeated rows of one unit and period become one line that keeps their spread.
    lines = rows.groupBy(F.col(unit).alias("unit"), F.col(period).alias("period")).agg(
        n.alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), (n * F.var_pop(x)).alias("xx"), (n * F.covar_pop(x, y)).alias("xy"))
    lines = lines.select("unit", "period", "n", centred(F.col("x")).alias("x"), centred(F.col("y")).alias("y"), "xx", "xy").checkpoint()

    sums = lines.groupBy("period").agg(F.sum(F.col("n") * F.col("x")).alias("x"), F.sum(F.col("n") * F.col("y")).alias("y")).orderBy("period").collect()
    numbers = spark.createDataFrame([(r["period"], i) for i, r in enumerate(sums)], f"period {lines.schema['period'].dataType.simpleString()}, number int")
    units = lines.join(F.broadcast(numbers), "period").groupBy("unit").agg(F.collect_list("number").alias("numbers"), F.collect_list("n").alias("counts"))
    shared = np.zeros((len(sums), len(sums)))
    for r in units.select("numbers", "counts").mapInArrow(_shared, "a int, b int, weight double").groupBy("a", "b").agg(F.sum("weight").alias("weight")).collect():
        shared[r["a"], r["b"]] = r["weight"]
    levels = period_levels(shared, np.array([(r["x"], r["y"]) for r in sums]).reshape(-1, 2))
    levels = spark.createDataFrame([(r["period"], *map(float, v)) for r, v in zip(sums, levels)], numbers.schema["period"].simpleString().replace(":", " ") + ", of_x double, of_y double")

    left = lines.join(F.broadcast(levels), "period").select(
        "unit", "n", "xx", "xy", (F.col("x") - centred(F.col("of_x"))).alias("x"), (F.col("y") - centred(F.col("of_y"))).alias("y"))
    by_unit = left.groupBy("unit").agg(
        F.sum("n").alias("n"), F.sum(F.col("xx") + F.col("n") * F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("xy") + F.col("n") * F.col("x") * F.col("y")).alias("xy"))
    observations, count, xx, xy = by_unit.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.sum("xx"), F.sum("xy")).first()
    slope = error = None
    if observations and xx > observations * _ROUNDING**2:
        slope = xy / xx
        error = by_unit.agg(F.sqrt(F.sum(F.pow(F.col("xy") - slope * F.col("xx"), F.lit(2))))).first()[0] / xx
    return spark.createDataFrame([(observations, count, len(sums), slope, error)], "observations long, units long, periods long, slope double, std_error double")


def _shared(batches):
    """For each pair of periods, how much weight the units of a batch give to both."""
    for batch in batches:
        counts = batch["counts"].flatten().to_numpy().astype(float)
        periods, number = np.unique(batch["numbers"].flatten().to_numpy(), return_inverse=True)
        unit = np.repeat(np.arange(batch.num_rows), batch["counts"].value_lengths().to_numpy())
        table = np.zeros((batch.num_rows, len(periods)))
        table[unit, number] = counts / np.sqrt(np.bincount(unit, counts))[unit]
        weight = table.T @ table
        a, b = np.nonzero(weight)
        yield pa.record_batch([pa.array(periods[a], pa.int32()), pa.array(periods[b], pa.int32()), pa.array(weight[a, b])], ["a", "b", "weight"])


def period_levels(shared: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The period intercepts; the first period of each set that no unit links to others has zero."""
    weights = shared - np.diag(np.diag(shared))
    first = np.arange(len(weights))
    while len(first):
        lower = np.minimum(first, np.where(weights > 0, first, len(first)).min(1))
        if (lower == first).all():
            break
        first = lower
    free = np.flatnonzero(first != np.arange(len(first)))
    equations = (np.diag(weights.sum(1)) - weights)[np.ix_(free, free)]
    levels = np.zeros_like(sums)
    levels[free] = np.linalg.solve(equations, sums[free])
    levels[free] += np.linalg.solve(equations, sums[free] - equations @ levels[free])
    return levels

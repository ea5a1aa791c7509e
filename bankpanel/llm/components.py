"""Connected components of a link table by alternating large and small stars.

Every step is an aggregation and a join, so neither the links nor the components of all
rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another; the root is the smallest node reachable.

    ``links`` has two columns of one orderable type; direction, repeats, loops and rows
    with a null do not matter.  The root itself has a row.  No links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    stars = links.toDF("a", "b").dropna().where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = _small_star(_large_star(stars).distinct()).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())

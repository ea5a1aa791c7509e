"""Distributed ordering: global positions, running sums and bounded top-k.

``Window.orderBy`` without a partition sends every row to one task, so a
global rank over a table that grows with the data is built in two levels:

1. Range-partition on the full sort key (group columns first, then the order
   columns with their tie-breakers).  Spark samples composite keys, so a hot
   size value is split across slices by its tie-breaker.  Each slice is sorted
   and every row gets its slice number and its index within the slice.
2. The slices are checkpointed to the shared checkpoint folder.  This fixes
   the slice boundaries, which a recomputation could otherwise sample
   differently, and it survives the loss of an executor.
3. A small table of per-slice counts (and sums) gives, through a window over
   at most one row per slice and group, the number of rows before each slice.
   Adding it to the in-slice index gives the exact position.

Running sums need an ordered frame within a slice; that window is partitioned
by slice, so no task holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.session import checkpoint_dir

_SLICE = "_slice"
_SEQ = "_seq"
_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    running_sums: Sequence[str] = (),
    position: str = "position",
    slices: int | None = None,
    group_totals: bool = False,
) -> DataFrame:
    """Adds ``position`` (1..n within each ``partition_by`` group in ``order_by`` order).

    For each column in ``running_sums`` a column ``<name>_running`` holds the
    sum of that column over the row and all rows before it in the group (a ROWS
    frame: ties are not merged).  ``order_by`` should be a total order; rows
    that tie in it are interchangeable and get distinct positions.

    With ``group_totals`` the group's row count is added as
    ``<position>_count`` and each running-sum column's group total as
    ``<name>_total``; both come from the per-slice table, so callers need no
    second pass over the input.
    """
    checkpoint_dir(df.sparkSession)
    keys = [*partition_by, *order_by]
    # The range partitioner samples its input before the shuffle reads it;
    # keeping the input until the checkpoint is written computes it once.
    owned = not df.storageLevel.useMemory and not df.storageLevel.useDisk
    if owned:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keyed = (
            df.repartitionByRange(_slices(df, slices), *keys)
            .sortWithinPartitions(*keys)
            .withColumn(_SLICE, F.spark_partition_id())
            .withColumn(_SEQ, F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        if owned:
            df.unpersist()
    group = list(partition_by)
    stats = keyed.groupBy(_SLICE, *group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_SEQ).alias("_first"),
        *[F.sum(c).alias(f"_s_{c}") for c in running_sums],
    )
    before = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = []
    if group_totals:
        totals = [F.sum("_n").over(whole).alias(f"{position}_count")] + [
            F.sum(f"_s_{c}").over(whole).alias(f"{c}_total") for c in running_sums
        ]
    offsets = stats.select(
        _SLICE,
        *group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.sum(f"_s_{c}").over(before).alias(f"_b_{c}") for c in running_sums],
        *totals,
    )
    if not group:
        # One row per slice: the size is bounded by the slice count.
        offsets = F.broadcast(offsets)
    # Group keys match null-safely, so a NULL group is ordered like any other.
    renamed = offsets.select(*[F.col(c).alias(f"_o_{c}") if c in group else F.col(c) for c in offsets.columns])
    cond = [keyed[_SLICE] == renamed[_SLICE]] + [keyed[g].eqNullSafe(renamed[f"_o_{g}"]) for g in group]
    out = (
        keyed.join(renamed, on=cond, how="inner")
        .drop(renamed[_SLICE], *[f"_o_{g}" for g in group])
        .withColumn(position, F.col("_before") + (F.col(_SEQ) - F.col("_first")) + F.lit(1))
    )
    if running_sums:
        within = Window.partitionBy(_SLICE, *group).orderBy(_SEQ).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for c in running_sums:
            prior = F.col(f"_b_{c}")
            local = F.sum(c).over(within)
            out = out.withColumn(
                f"{c}_running", F.when(prior.isNull(), local).otherwise(prior + local)
            )
    drop = [_SLICE, _SEQ, "_first", "_before", *[f"_b_{c}" for c in running_sums]]
    return out.drop(*drop)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    position: str = "position",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    A first pass keeps the top ``k`` of each (group, salt) cell, where the salt
    is a hash of the row, so a hot group is spread over ``salt_buckets`` tasks.
    The second pass ranks at most ``k * salt_buckets`` rows per group.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order_by)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order_by)
    return (
        kept.withColumn(position, F.row_number().over(final))
        .where(F.col(position) <= k)
        .drop("_salt", "_r")
    )

"""Sums of large arrays over all partitions, added up over several levels of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Partial sums that one task adds up.
_ADDED = 32
_SCHEMA = "key int, sums binary"


def _total(parts: Iterable[tuple[int, np.ndarray]], kind: type) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for key, values in parts:
        if key in total:
            total[key] += values
        else:
            total[key] = values.astype(kind)
    if total:
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["key", "sums"])


def array_sums(df: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]], kind: type) -> dict[int, np.ndarray]:
    """The sum, per key, of the arrays that ``parts`` makes of each partition of ``df``.

    No task or the driver ever holds more than a few arrays per key.
    """
    sums, tasks = df.mapInArrow(lambda batches: _total(parts(batches), kind), _SCHEMA), df.rdd.getNumPartitions()

    def add(batches):
        yield from _total(((r["key"], np.frombuffer(r["sums"], kind)) for b in batches for s in range(b.num_rows) for r in b.slice(s, 1).to_pylist()), kind)

    while tasks > 1:
        tasks = -(-tasks // _ADDED)
        sums = sums.repartition(tasks).mapInArrow(add, _SCHEMA)
    return {r["key"]: np.frombuffer(r["sums"], kind) for r in sums.collect()}

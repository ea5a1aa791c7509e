"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and stored by bit: one bitmap per component and binary
digit, with a bit per vector.  A query adds the bitmaps that its own digits select, which
gives every vector's score as a column of bits.  The best rows are then read off from the
most significant bit downward, and rows that tie at the boundary are taken by id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.session import checkpoint_dir

# Vectors per part of the index, and queries that are answered together.
INDEX_ROWS = 16_384
QUERY_ROWS = 256
_LIMIT = 1 << 62


class BitSlices:
    """The bitmaps of a block of equally long integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low = int(vectors.min()) if vectors.size else 0
        offset = (vectors - self.low).astype(np.uint64).T
        self.digits = int(offset.max()).bit_length() if vectors.size else 0
        words = -(-len(ids) // 64)
        self.slices = np.zeros((len(offset), self.digits, words), np.uint64)
        for digit in range(self.digits):
            bits = np.packbits(offset >> np.uint64(digit) & np.uint64(1) != 0, axis=1, bitorder="little")
            self.slices[:, digit].view(np.uint8)[:, : bits.shape[1]] = bits
        self.present = _bitmap(np.ones(len(ids), bool), words)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the score's binary digits, lowest first, and what to add to the score."""
        planes, rest = defaultdict(list), self.low * int(query.sum(dtype=object))
        for sign, digit, components in _signed_digits(query):
            # A negative digit adds the complement, which is less by a constant.
            for k in range(self.digits):
                part = self.slices[components, k]
                planes[digit + k].append(part if sign > 0 else ~part)
            if sign < 0:
                rest -= len(components) * ((1 << self.digits) - 1) << digit
        total, carry, place = [], np.zeros(len(self.present), np.uint64), 0
        while planes or carry.any():
            stack = planes.pop(place, [])
            rows = np.concatenate([*stack, carry[None]]) if stack else carry[None]
            carried = []
            while len(rows) > 2:
                thirds = len(rows) // 3
                a, b, c = rows[:thirds], rows[thirds : 2 * thirds], rows[2 * thirds : 3 * thirds]
                either = a ^ b
                carried.append(a & b | c & either)
                rows = np.concatenate([either ^ c, rows[3 * thirds :]])
            carry = rows[0] & rows[1] if len(rows) == 2 else np.zeros_like(carry)
            total.append(rows[0] ^ rows[1] if len(rows) == 2 else rows[0])
            if carried:
                planes[place + 1] += carried
            place += 1
        return total, rest

    def best(self, query_id: int, query: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """(id, score) of the ``k`` best vectors other than the query's own, in no order."""
        total, rest = self.scores(query)
        chosen = np.zeros_like(self.present)
        open_rows = self.present & ~_bitmap(self.ids == query_id, len(self.present))
        for bits in reversed(total):
            high = open_rows & bits
            count = int(np.bitwise_count(chosen | high).sum())
            if count > k:
                open_rows = high
            else:
                chosen |= high
                open_rows = open_rows & ~bits
                if count == k:
                    break
        rows = _rows(chosen)
        rows = np.concatenate([rows, _rows(open_rows)[: k - len(rows)]])
        for row in rows.tolist():
            score = sum(int(bits[row >> 6] >> np.uint64(row & 63) & np.uint64(1)) << p for p, bits in enumerate(total)) + rest
            yield int(self.ids[row]), max(-(1 << 63), min(score, (1 << 63) - 1))


def _bitmap(flags: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(words, np.uint64)
    bits = np.packbits(flags, bitorder="little")
    out.view(np.uint8)[: len(bits)] = bits
    return out


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _signed_digits(query: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(sign, place, components) of the query's digits -1, 0 and 1, no two in a row non-zero."""
    left, place = query.astype(object), 0
    while left.any():
        odd = left % 2 == 1
        digit = np.where(odd, 2 - left % 4, 0)
        for sign in (1, -1):
            components = np.flatnonzero(digit == sign)
            if len(components):
                yield sign, place, components
        left, place = (left - digit) // 2, place + 1


def _blocks(rows: int):
    """Packs quantised vectors of one length into rows of at most ``rows`` vectors."""

    def pack(size, ids, vectors):
        return pa.record_batch([pa.array([size], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                                pa.array([np.concatenate(vectors).tobytes()], pa.binary())], ["size", "ids", "vectors"])

    def run(batches):
        held = defaultdict(lambda: ([], []))
        for batch in batches:
            lists = batch["vector"]
            lengths, ids = np.diff(lists.offsets.to_numpy()), batch["id"].to_numpy()
            values = lists.flatten().to_numpy()
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for size in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == size)
                for part in np.array_split(at, -(-len(at) // rows)):
                    scaled = np.floor(256 * values[starts[part][:, None] + np.arange(size)])
                    held[size][0].append(ids[part])
                    held[size][1].append(np.clip(scaled, -_LIMIT, _LIMIT).astype(np.int64).reshape(-1, size))
                    if sum(map(len, held[size][0])) >= rows:
                        yield pack(size, *held.pop(size))
        for size, (ids, vectors) in held.items():
            yield pack(size, ids, vectors)

    return run


def _search(k: int):
    def unpack(size, ids, vectors):
        return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, size)

    def run(batches):
        index, key = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] != row["q_size"]:
                    continue
                if row["ids"] != key:
                    key, index = row["ids"], BitSlices(*unpack(row["size"], row["ids"], row["vectors"]))
                found = [(q, i, s) for q, v in zip(*unpack(row["size"], row["q_ids"], row["q_vectors"])) for i, s in index.best(int(q), v, k)]
                yield pa.record_batch([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    return run


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to smaller ids.

    Components count as ``floor(256 * x)``.  A query meets every vector of its length but
    those with its own id.  Rows with a null id, a null vector, or a null or non-finite
    component take no part; empty vectors score zero with each other.  Scores beyond 64
    bits are held at the largest ones.  A query id that is repeated is asked once, with the
    smallest of its vectors; a repeated vector is found as often as it has rows.  Returns
    query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def packed(df: DataFrame, rows: int) -> DataFrame:
        parts = max(1, -(-df.count() // rows))
        return df.repartition(parts).mapInArrow(_blocks(rows), "size int, ids binary, vectors binary").checkpoint()

    once = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    index, asked = packed(usable(vectors), INDEX_ROWS), packed(once, QUERY_ROWS)
    # Blocks of the given queries against blocks of the index, not rows against rows.  Sizes
    # are compared in the search: as a condition here they would be a join key that all share.
    pairs = index.crossJoin(asked.select(F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

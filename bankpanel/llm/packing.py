"""Packs documents into fixed-length training sequences with a grouping genetic algorithm.

A solution is a set of filled sequences.  Crossover injects another solution's
best-filled sequences whole, removes the sequences that now hold a document twice, and
puts their other documents back by best fit: first in the pairs that fill a sequence best,
then one by one.  Documents are dealt into blocks; several islands evolve solutions of each
block in parallel and pass their best one on.  A block is done once it needs no more
sequences than a lower bound says.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpanel.llm.tokens import WordTokenizer, tokenizer_definition
from bankpanel.llm.worker_memory import keep
from bankpanel.session import checkpoint_dir

# Documents that are packed together; each block leaves at most one sequence badly filled.
BLOCK_ITEMS = 16_384
ISLANDS = 2
POPULATION = 4
EPOCHS = 2
GENERATIONS = 16
# The share of sequences that a child takes apart, besides those with room.
REOPENED = 0.1


class Packing:
    """Sequences of item numbers, each within the capacity."""

    def __init__(self, sizes: np.ndarray, capacity: int, bins: list[list[int]], loose: np.ndarray):
        """``loose`` items join the sequence with the least room that takes them, largest first."""
        self.bins = bins
        room = [capacity - int(sizes[b].sum()) for b in bins]
        free = sorted((r, i) for i, r in enumerate(room) if r)
        for item in loose[np.argsort(-sizes[loose], kind="stable")].tolist():
            size = int(sizes[item])
            at = bisect_left(free, (size, -1))
            if at < len(free):
                left, place = free.pop(at)
                bins[place].append(item)
            else:
                left, place = capacity, len(bins)
                bins.append([item])
                room.append(capacity)
            room[place] = left - size
            if left > size:
                insort(free, (left - size, place))
        self.fill = 1 - np.array(room, float) / capacity
        # Fewer sequences first, then fuller ones beside emptier ones.
        self.fitness = (len(bins), -float((self.fill**2).sum()))

    def numbers(self, items: int) -> np.ndarray:
        """The sequence number of each item."""
        out = np.empty(items, np.int32)
        for number, members in enumerate(self.bins):
            out[members] = number
        return out


def _from_numbers(sizes: np.ndarray, capacity: int, numbers: np.ndarray) -> Packing:
    order = np.argsort(numbers, kind="stable")
    bins = np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1) if len(order) else []
    return Packing(sizes, capacity, [b.tolist() for b in bins], np.empty(0, int))


def fewest_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences that documents of these sizes need.

    Those over half a sequence need one each.  For every limit, smaller documents down to
    it can only use the room of those that leave at least that much.
    """
    ordered = np.sort(sizes)
    total = np.concatenate([[0], np.cumsum(ordered)])
    half = np.searchsorted(ordered, capacity // 2, "right")
    limits = np.concatenate([[0], np.unique(ordered[:half])])
    joined = np.searchsorted(ordered, capacity - limits, "right")
    small = total[half] - total[np.searchsorted(ordered, limits)]
    room = (joined - half) * capacity - (total[joined] - total[half])
    return int((len(sizes) - half + np.maximum(0, -((room - small) // capacity))).max())


def fill_sequences(
    sizes: np.ndarray, capacity: int, items: np.ndarray, spare: int, random: np.random.Generator
) -> tuple[list[list[int]], np.ndarray]:
    """New sequences of ``items`` that leave at most ``spare`` room, and the items in none of them.

    Each starts with the largest item left and takes the one or two that fill it best, again
    and again; equally good pairs are drawn at random.
    """
    ordered = items[np.argsort(sizes[items], kind="stable")]
    values, starts = np.unique(sizes[ordered], return_index=True)
    stacks = {size: same.tolist() for size, same in zip(values.tolist(), np.split(ordered, starts[1:]))}
    filled, rest = [], []
    while len(values):
        chosen, members, room = [int(values[-1])], [], capacity
        while chosen:
            for size in chosen:
                members.append(stacks[size].pop())
                room -= size
                if not stacks[size]:
                    values = np.delete(values, np.searchsorted(values, size))
            fitting = values[: np.searchsorted(values, room, "right")]
            chosen = fitting[-1:].tolist()
            smaller = fitting[: np.searchsorted(fitting, room // 2, "right")]
            if len(smaller) and chosen[0] < room:
                larger = fitting[np.searchsorted(fitting, room - smaller, "right") - 1]
                sums = smaller + larger
                for same in np.flatnonzero(smaller == larger).tolist():
                    if len(stacks[int(smaller[same])]) < 2:
                        sums[same] = 0
                if sums.max() > chosen[0]:
                    pair = random.choice(np.flatnonzero(sums == sums.max()))
                    chosen = [int(smaller[pair]), int(larger[pair])]
        if room <= spare:
            filled.append(members)
        else:
            rest += members
    return filled, np.array(rest, int)


def cross(a: Packing, b: Packing, sizes: np.ndarray, capacity: int, random: np.random.Generator) -> Packing:
    """A child of ``a`` that holds some of the best-filled sequences of ``b``."""
    best = np.argsort(-b.fill, kind="stable")[: max(1, len(b.bins) // 2)]
    injected = [b.bins[i] for i in best[random.random(len(best)) < REOPENED].tolist()]
    taken = np.zeros(len(sizes), bool)
    for members in injected:
        taken[members] = True
    kept, loose = [list(m) for m in injected], []
    # Sequences with room and some others give their documents up too, or nothing could improve.
    opened = (a.fill < 1) | (random.random(len(a.bins)) < REOPENED)
    for i, members in enumerate(a.bins):
        inside = taken[members]
        if opened[i] or inside.any():
            loose += [m for m, t in zip(members, inside) if not t]
        else:
            kept.append(list(members))
    filled, rest = fill_sequences(sizes, capacity, np.array(loose, int), 0, random)
    return Packing(sizes, capacity, kept + filled, rest)


def evolve(sizes: np.ndarray, capacity: int, population: list[np.ndarray], seed: int, generations: int = GENERATIONS) -> list[np.ndarray]:
    """The population after some generations, best first; an empty one is founded first."""
    random, every = np.random.default_rng(seed), np.arange(len(sizes))
    members = [_from_numbers(sizes, capacity, p) for p in population]
    fewest = fewest_sequences(sizes, capacity)
    if not members:
        members.append(Packing(sizes, capacity, [], every))
        while len(members) < POPULATION and min(m.fitness[0] for m in members) > fewest:
            # Full sequences only, or all that can be filled.
            filled, rest = fill_sequences(sizes, capacity, every, 0 if len(members) % 2 else capacity, random)
            members.append(Packing(sizes, capacity, filled, rest))
    members.sort(key=lambda m: m.fitness)
    for _ in range(generations):
        if members[0].fitness[0] <= fewest or len(members) < 2:
            break
        one, two = random.choice(len(members), 2, replace=False)
        members.append(cross(members[one], members[two], sizes, capacity, random))
        members = sorted(members, key=lambda m: m.fitness)[:POPULATION]
    return [m.numbers(len(sizes)) for m in members]


def _evolve_blocks(capacity: int, epoch: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                found = evolve(sizes, capacity, [np.frombuffer(p, np.int32) for p in row["population"]], 1000 * epoch + row["island"])
                count = int(found[0].max()) + 1 if len(sizes) else 0
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "island": row["island"], "sizes": row["sizes"], "count": count, "population": [p.tobytes() for p in found]}],
                    schema=_STATE)

    return run


_STATE = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("sizes", pa.list_(pa.int32())), ("count", pa.int32()), ("population", pa.list_(pa.binary()))])
_STATE_DDL = "block long, island int, sizes array<int>, count int, population array<binary>"


def pack(items: DataFrame, capacity: int, size_col: str = "length") -> DataFrame:
    """``items`` with sequence_id and offset, in as few sequences as the search finds.

    Sizes are whole numbers from 1 to ``capacity``; a null or other one is an error.
    Offsets leave no gaps.  Equal rows are packed like others; no rows give none.  Columns
    of ``items`` named sequence_id or offset are replaced.
    """
    checkpoint_dir(items.sparkSession)
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    valid = F.when(F.col(size_col).between(1, capacity), F.col(size_col).cast("int"))
    size = F.coalesce(valid, F.raise_error(F.lit(f"a size is not within 1 and {capacity}")).cast("int"))
    rows = items.select(F.struct(*kept).alias("item"), size.alias("size")).checkpoint()
    blocks = max(1, -(-rows.count() // BLOCK_ITEMS))
    # The block follows from the row's place, so that equal rows spread like others.
    members = rows.groupBy(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block")).agg(
        F.collect_list("size").alias("sizes"), F.collect_list("item").alias("items")).checkpoint()

    islands = F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)]))
    state = members.select("block", islands.alias("island"), "sizes", F.lit(0).alias("count"), F.array().cast("array<binary>").alias("population"))
    for epoch in range(EPOCHS):
        if epoch:
            guests = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("population", 1, 1).alias("guest"))
            state = state.join(guests, ["block", "island"]).select("block", "island", "sizes", "count", F.concat("guest", "population").alias("population"))
        state = state.repartition("block", "island").mapInArrow(_evolve_blocks(capacity, epoch), _STATE_DDL).checkpoint()
    best = state.groupBy("block").agg(F.min_by(F.col("population")[0], F.struct("count", "island")).alias("numbers"))
    schema = T.StructType([rows.schema["item"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = members.join(best, "block").select("block", "sizes", "items", "numbers").mapInArrow(_place, schema)
    return placed.select("item.*", "sequence_id", "offset")


def _place(batches):
    """One row per item of a block, with its sequence and its place there."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            sizes = row["sizes"].flatten().to_numpy().astype(np.int64)
            numbers = np.frombuffer(row["numbers"][0].as_py(), np.int32)
            order = np.argsort(numbers, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.concatenate([[True], np.diff(numbers[order]) != 0])
            offsets = np.empty(len(sizes), np.int64)
            offsets[order] = before - before[first][np.cumsum(first) - 1]
            yield pa.record_batch([
                row["items"].flatten(), pa.array((row["block"][0].as_py() << 32) + numbers.astype(np.int64)), pa.array(offsets),
            ], ["item", "sequence_id", "offset"])


def cut_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token pieces of each document, which end with ``end_id``; only longer ones than ``capacity`` are cut.

    Null texts count as empty and have one piece with the end alone.  Returns ``id_col``,
    piece (from 0), start (tokens of the document before it), length and ids_crc32 (of the
    ids as little-endian 32-bit numbers).  ``tokenizer`` is the path of a tokenizer file.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def run(batches):
        # The memory of words serves all tasks of the process.
        encoder = keep(definition.value, lambda: WordTokenizer(definition.value))
        for batch in batches:
            rows, found = [], []
            for row, ids in enumerate(encoder.encode(batch["text"].to_pylist())):
                ids += end_id.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append(row)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*found) if found else [[]] * 4
            yield pa.record_batch([
                batch["id"].take(pa.array(rows, pa.int32())),
                *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))),
            ], ["id", "piece", "start", "length", "ids_crc32"])

    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of ``cut_documents`` with the sequence and offset that ``pack`` gives them."""
    return pack(cut_documents(documents, tokenizer, capacity, end_id, id_col, text_col), capacity)

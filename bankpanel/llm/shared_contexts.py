"""Brings together the places where documents may share a long span, with their surroundings.

Winnowing picks anchors in every document so that each span of the wanted length holds
one, and equal spans hold it at the same place.  Anchors that occur once are sifted out
by packed arrays of hashes; for the others each distinct surrounding travels once per
batch with the places where it stands.  Everything about one anchor then meets in one
group, unless the anchor is so common that the group could outgrow a task.  Around common
anchors every passage of the wanted length is compared as a whole instead: each batch
names a passage once, so no task sees all the places of one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.worker_memory import forget

# Documents per range of hashes: what falls into a range is compared in one go.
_DOCUMENTS_PER_RANGE = 4000
_FEWEST_RANGES = 32
# Documents that a task holds the anchors of at once.
_SLICE = 3000
_REPEAT, _SHARED = 1 << 31, 1 << 30
# Anchors that occur more often are common.
LARGEST_GROUP = 2000
_PACKED = "key long, chunk long, data binary"

# (texts) -> anchors per text, positions, hashes; the same for a text in any company.
Anchors = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _sift_out(anchors: Anchors, ranges: int):
    """Rows (key, chunk, data): per hash range the chunk's distinct hashes, and one row to undo the packing."""

    def run(batches):
        forget()
        for number, batch in enumerate(_slices(batches)):
            chunk = TaskContext.get().partitionId() << 32 | number
            counts, _, hashes = anchors(batch["text"].to_pylist())
            _, first, inverse, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            codes = (hashes % np.uint64(ranges)).astype(np.uint32)
            sent = np.zeros(len(hashes), bool)
            sent[first] = True
            rows = _by_range(codes[sent])
            # Half the hash will do beside the range: this only sifts.
            kept, often = (hashes[sent] >> np.uint64(32)).astype(np.uint32), times[inverse][sent].clip(max=0xFFFF).astype(np.uint16)
            keys, data = [int(r) for r, _ in rows], [kept[at].tobytes() + often[at].tobytes() for _, at in rows]
            # A repeated hash names its first place instead of its range.
            codes = np.where(sent, codes, first[inverse] | _REPEAT).astype(np.uint32) | np.where(times[inverse] > 1, _SHARED, 0).astype(np.uint32)
            keys.append(-1 - chunk)
            data.append(np.int64(batch.num_rows).tobytes() + batch["id"].to_numpy().tobytes() + counts.astype("<i4").tobytes() + codes.view(np.uint8).reshape(-1, 4).T.tobytes())
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array([chunk] * len(keys), pa.int64()), pa.array(data, pa.binary())], ["key", "chunk", "data"])

    return run


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            yield batch.slice(start, _SLICE)


def _by_range(codes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    if not len(codes):
        return []
    order = np.argsort(codes, kind="stable")
    return [(codes[at[0]], at) for at in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _mark_repeated(largest_group: int):
    """Replaces the hashes of a range by bits: does another chunk have the hash too, and is it common?"""

    def run(batches):
        for key, rows in groupby(_rows(batches), key=lambda r: r[0]):
            rows = list(rows)
            if key >= 0:
                sizes = [len(r[2]) // 6 for r in rows]
                hashes = np.concatenate([np.frombuffer(r[2], np.uint32, n) for r, n in zip(rows, sizes)])
                often = np.concatenate([np.frombuffer(r[2], np.uint16, n, 4 * n) for r, n in zip(rows, sizes)])
                _, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
                ends = np.cumsum(sizes)[:-1]
                shared, common = (np.split(b[inverse], ends) for b in (times > 1, np.bincount(inverse, often) > largest_group))
                rows = [(key, r[1], np.packbits(s).tobytes() + np.packbits(c).tobytes()) for r, s, c in zip(rows, shared, common)]
            yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["key", "chunk", "data"])


def _bits(data: bytes, count: int) -> np.ndarray:
    """Two rows of ``count`` bits."""
    return np.unpackbits(np.frombuffer(data, np.uint8).reshape(2, -1), axis=1, count=count) != 0


def _by_document(batches):
    """(id, bits): which of each document's anchors are shared, and which are common."""
    for _, rows in groupby(_rows(batches), key=lambda r: r[1]):
        rows = {r[0]: r[2] for r in rows}
        data = rows.pop(min(rows))
        n = int(np.frombuffer(data, np.int64, 1)[0])
        ids, counts = np.frombuffer(data, np.int64, n, 8), np.frombuffer(data, "<i4", n, 8 + 8 * n)
        codes = np.frombuffer(data, np.uint8, -1, 8 + 12 * n).reshape(4, -1).T.copy().view(np.uint32).ravel()
        marks, repeat = np.stack([codes & _SHARED != 0, np.zeros(len(codes), bool)]), codes & _REPEAT != 0
        sent = np.flatnonzero(~repeat)
        for key, at in _by_range(codes[sent] & (_SHARED - 1)):
            marks[:, sent[at]] |= _bits(rows[int(key)], len(at))
        marks[1, repeat] = marks[1, codes[repeat] & (_SHARED - 1)]
        ends = np.cumsum(counts)
        bits = [np.packbits(marks[:, e - c : e], axis=1).tobytes() for c, e in zip(counts.tolist(), ends.tolist())]
        some = [i for i, b in enumerate(bits) if b.strip(b"\0")]
        yield pa.record_batch([pa.array(ids[some]), pa.array([bits[i] for i in some], pa.binary())], ["id", "bits"])


def starts_around(places: np.ndarray, reach: int, last: int) -> np.ndarray:
    """Where the passages begin that hold an anchor, at most ``reach`` before it and none after ``last``."""
    starts = np.unique(places[:, None] - np.arange(reach + 1))
    return starts[(starts >= 0) & (starts <= last)]


def _common_passages(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray, chunk: int, ranges: int, earlier: bool) -> list[tuple]:
    """Rows (key, chunk, data): per range the hashes that the chunk cannot decide alone, and one row with the places."""
    _, first, inverse, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    if earlier:
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, ids)
        shared = ids > least[inverse]
        sent = ~shared
    else:
        shared, sent = times[inverse] > 1, np.zeros(len(hashes), bool)
        sent[first] = True
    codes = (hashes % np.uint64(ranges)).astype(np.uint32)
    kept, named = hashes[sent], ids[sent] if earlier else ids[:0]
    rows = [(ranges + int(r), chunk, kept[at].tobytes() + (named[at].tobytes() if earlier else b"")) for r, at in _by_range(codes[sent])]
    codes |= np.where(sent, 0, _REPEAT).astype(np.uint32) | np.where(shared, _SHARED, 0).astype(np.uint32)
    places = pa.table({"id": ids, "step": np.diff(starts, prepend=0), "code": codes})
    return [*rows, (-1 - chunk, chunk, _packed(places))]


def _mark_passages(rows: list[tuple], earlier: bool) -> list[tuple]:
    """Replaces the hashes of a range by bits: does another chunk, or a smaller document, have the passage too?"""
    width = 16 if earlier else 8
    sizes = [len(r[2]) // width for r in rows]
    _, inverse, times = np.unique(np.concatenate([np.frombuffer(r[2], np.uint64, n) for r, n in zip(rows, sizes)]), return_inverse=True, return_counts=True)
    if earlier:
        ids = np.concatenate([np.frombuffer(r[2], np.int64, n, 8 * n) for r, n in zip(rows, sizes)])
        least = np.full(len(times), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, ids)
        shared = ids > least[inverse]
    else:
        shared = times[inverse] > 1
    return [(r[0], r[1], np.packbits(b).tobytes()) for r, b in zip(rows, np.split(shared, np.cumsum(sizes)[:-1]))]


def _passage_spans(rows: dict[int, bytes], ranges: int, passage: int) -> pa.RecordBatch:
    """The spans of a chunk's shared passages; those that touch are joined."""
    places = _unpacked(rows[min(rows)])
    ids, starts, codes = places["id"].to_numpy(), np.cumsum(places["step"].to_numpy()), places["code"].to_numpy()
    shared, sent = codes & _SHARED != 0, np.flatnonzero(codes & _REPEAT == 0)
    for key, at in _by_range(codes[sent] & (_SHARED - 1)):
        shared[sent[at]] |= np.unpackbits(np.frombuffer(rows[ranges + int(key)], np.uint8), count=len(at)) != 0
    ids, starts = ids[shared], starts[shared]
    gap = np.diff(starts)
    new = np.flatnonzero((np.diff(ids) != 0) | (gap < 0) | (gap > passage)) + 1
    first, last = np.append(0, new), np.append(new, len(ids)) - 1
    return packed_spans(ids[first], starts[first], starts[last] + passage) if len(ids) else packed_spans(ids, starts, starts)


def shared_spans(
    documents: DataFrame,
    anchors: Anchors,
    surroundings: Callable[[bytes, np.ndarray], Iterable[tuple[int, bytes]]],
    passages: Callable[[bytes, np.ndarray], tuple[np.ndarray, Iterable[bytes]]],
    compare: Callable[[Surroundings], Iterable[pa.RecordBatch]],
    passage: int,
    earlier: bool,
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """(id, spans): what each document shares, a span packed as first * 2^32 + end.

    ``documents`` has a long id and a binary text without nulls, and maybe more.  For a text
    and anchor positions, ``surroundings`` gives how much of each surrounding lies before the
    anchor, and the surrounding itself; ``passages`` gives the starts of all passages that
    hold one of the anchors, and the passages.  ``compare`` turns the surroundings of a range
    into rows (id, span).  With ``earlier``, only what a smaller id holds too is shared.
    """
    ranges = max(_FEWEST_RANGES, documents.count() // _DOCUMENTS_PER_RANGE)
    packed = documents.mapInArrow(_sift_out(anchors, ranges), _PACKED)
    marked = packed.repartition("key").sortWithinPartitions("key").mapInArrow(_mark_repeated(largest_group), _PACKED)
    bits = marked.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_by_document, "id long, bits binary").groupBy("id").agg(F.max("bits").alias("bits"))

    def gather(batches):
        forget()
        for number, batch in enumerate(_slices(batches)):
            at = np.flatnonzero(batch["bits"].is_valid().to_numpy(zero_copy_only=False))
            if not len(at):
                continue
            batch = batch.take(pa.array(at))
            texts = batch["text"].to_pylist()
            counts, positions, hashes = anchors(texts)
            found: dict[tuple, list] = {}
            common: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            end = 0
            for name, text, mask, count in zip(batch["id"].to_pylist(), texts, batch["bits"].to_pylist(), counts.tolist()):
                start, end = end, end + count
                # Rows that share an id may differ in text; their anchors all count, in both ways.
                fits = len(mask) == 2 * -(-count // 8)
                shared, often = _bits(mask, count) if fits else np.ones((2, count), bool)
                chosen = np.flatnonzero(shared & ~often if fits else shared)
                places = positions[start:end][chosen]
                for h, p, context in zip(hashes[start:end][chosen].tolist(), places.tolist(), surroundings(text, places)):
                    found.setdefault((h, *context), []).append((name, p))
                if often.any():
                    starts, whole = passages(text, positions[start:end][often])
                    common.append((np.full(len(starts), name), starts, np.fromiter(map(xxhash.xxh3_64_intdigest, whole), np.uint64, len(starts))))
            if found:
                keys, values = list(found), list(found.values())
                table = pa.table({
                    "anchor": pa.array([k[0] for k in keys], pa.uint64()), "before": pa.array([k[1] for k in keys], pa.int32()),
                    "context": pa.array([k[2] for k in keys], pa.binary()),
                    "ids": pa.array([[p[0] for p in v] for v in values], pa.list_(pa.int64())),
                    "ats": pa.array([[p[1] for p in v] for v in values], pa.list_(pa.int32())),
                })
                parts = _by_range((table["anchor"].to_numpy() % np.uint64(ranges)).astype(np.uint32))
                yield _batch([(int(r), -1 - int(r), _packed(table.take(pa.array(at)))) for r, at in parts])
            if common:
                yield _batch(_common_passages(*map(np.concatenate, zip(*common)), TaskContext.get().partitionId() << 32 | number, ranges, earlier))

    def decide(batches):
        for key, rows in groupby(_rows(batches), key=lambda r: r[0]):
            if 0 <= key < ranges:
                for spans in compare(Surroundings(pa.concat_tables([_unpacked(r[2]) for r in rows]))):
                    yield _batch([(key, -1 - key, _packed(pa.Table.from_batches([spans])))])
            else:
                yield _batch(list(rows) if key < 0 else _mark_passages(list(rows), earlier))

    def spans(batches):
        for chunk, rows in groupby(_rows(batches), key=lambda r: r[1]):
            if chunk < 0:
                for r in rows:
                    yield from _unpacked(r[2]).to_batches()
            else:
                yield _passage_spans({r[0]: r[2] for r in rows}, ranges, passage)

    # All columns pass, so that a later join of the same documents can use their shuffle again.
    gathered = documents.join(bits, "id", "left").mapInArrow(gather, _PACKED).repartition("key").sortWithinPartitions("key")
    decided = gathered.mapInArrow(decide, _PACKED).repartition("chunk").sortWithinPartitions("chunk")
    return decided.mapInArrow(spans, "id long, span long").groupBy("id").agg(F.collect_list("span").alias("spans"))


def _packed(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


class Surroundings:
    """The distinct surroundings of a range's anchors, and the places where they stand.

    Surroundings are numbered so that those of one anchor follow each other.
    """

    def __init__(self, table: pa.Table):
        before, self._contexts = table["before"].to_numpy(), table["context"].combine_chunks()
        anchor = table["anchor"].to_numpy()
        marks = np.fromiter(map(xxhash.xxh3_64_intdigest, self._contexts.to_pylist()), np.uint64, len(table)) + before.astype(np.uint64)
        order = np.lexsort((marks, anchor))
        new_anchor = np.concatenate([[True], np.diff(anchor[order]) != 0])
        new = new_anchor | np.concatenate([[True], np.diff(marks[order]) != 0])
        self._row = order[new]
        self.before = before[self._row]
        self.length = pc.binary_length(self._contexts).to_numpy()[self._row]
        # Where the surroundings of each anchor begin, and the end.
        self.anchors = np.append(np.flatnonzero(new_anchor[new]), len(self._row))
        number = np.empty(len(table), np.int64)
        number[order] = np.cumsum(new) - 1
        ids = table["ids"].combine_chunks()
        self.kind = np.repeat(number, np.diff(ids.offsets.to_numpy()))
        by_kind = np.argsort(self.kind, kind="stable")
        self.kind = self.kind[by_kind]
        self.ids, self.ats = ids.values.to_numpy()[by_kind], table["ats"].combine_chunks().values.to_numpy()[by_kind]
        self.places = np.searchsorted(self.kind, np.arange(len(self._row)))

    def context(self, kind: int) -> bytes:
        return self._contexts[int(self._row[kind])].as_py()


def packed_spans(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows (id, span); a span is packed as first * 2^32 + end."""
    return pa.record_batch([pa.array(ids.astype(np.int64)), pa.array(first.astype(np.int64) << 32 | end)], ["id", "span"])


def covered(spans: np.ndarray | None, length: int) -> np.ndarray:
    """Which of ``length`` places the packed spans cover."""
    if spans is None or not len(spans):
        return np.zeros(length, bool)
    first, end = np.minimum(spans >> 32, length), np.minimum(spans & 0xFFFFFFFF, length)
    change = np.bincount(first, minlength=length + 1) - np.bincount(end, minlength=length + 1)
    return np.cumsum(change[:length]) > 0

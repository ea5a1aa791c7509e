"""Removes byte passages that documents share with earlier ones, by suffix order.

A passage is removed from a document when a document with a smaller id holds it too.  The
places that may share one meet in groups (see ``shared_contexts``); there a suffix array
over the group's surroundings gives every place its longest matches with earlier documents.
Groups too large for that are split by the passages themselves.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpanel.llm.shared_contexts import LARGEST_GROUP, Surroundings, covered, packed_spans, shared_spans, starts_around
from bankpanel.llm.suffix_order import suffix_order
from bankpanel.llm.winnowing import mixed, slide

_BATCH_BYTES = 1 << 19
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on; ``data`` reaches 8 bytes further."""
    count = len(data) - length - 7
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    out = eight[:count] * _MIX[0]
    for i, start in enumerate(range(8, length, 8), 1):
        out ^= out >> np.uint64(29)
        out += eight[min(start, length - 8) :][:count] * _MIX[i % 3]
    return mixed(out)


def byte_anchors(passage: int, gram: int):
    """Anchors of byte texts: every ``passage`` bytes hold one, chosen by their content alone."""
    width = passage - gram + 1

    def run(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, positions, hashes, at = [], [], [], 0
        while at < len(texts):
            group, size = [], 0
            while at < len(texts) and size < _BATCH_BYTES:
                group.append(texts[at])
                size += len(texts[at])
                at += 1
            lengths = np.array([len(t) for t in group])
            ends = np.cumsum(lengths)
            found = _byte_hashes(np.frombuffer(b"".join([*group, bytes(passage + 8)]), np.uint8), gram)
            least = slide(found, width, np.minimum)[:size]
            # Windows that run into the next text do not count.
            least[np.arange(size) + passage > np.repeat(ends, lengths)] = 0
            edge = np.zeros(width - 1, np.uint64)
            chosen = np.flatnonzero(slide(np.concatenate([edge, least]), width, np.maximum) == found[:size]) if size else np.empty(0, int)
            owner = np.searchsorted(ends, chosen, "right")
            counts.append(np.bincount(owner, minlength=len(group)))
            positions.append(chosen - (ends - lengths)[owner])
            hashes.append(found[chosen])
        if not texts:
            return np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64)
        return np.concatenate(counts), np.concatenate(positions), np.concatenate(hashes)

    return run


def reach_shared(rows: list[tuple[int, bytes, int]], passage: int) -> list[tuple[int, int] | None]:
    """How far around the anchor each row's text occurs in a row of a smaller document.

    A row is (bytes before the anchor, text, document).  The result is (bytes before the
    anchor, bytes from it on), or None where no ``passage`` with the anchor is shared.
    """
    # Rows are laid over each other at the anchor.  Outward from it, only those columns
    # tell rows apart that split some who agreed so far; what lies between is one symbol.
    low, high = max(b for b, _, _ in rows), max(len(t) - b for b, t, _ in rows)
    if all(b == low and len(t) == low + high for b, t, _ in rows):
        columns = list(zip(*(t for _, t, _ in rows)))
    else:
        # Beyond the end of a document, a row differs from all others.
        columns = list(zip(*([-1 - k] * (low - b) + [*t] + [-1 - k] * (high + b - len(t)) for k, (b, t, _) in enumerate(rows))))
    left, first = _telling(columns, range(low - 1, -1, -1), len(rows))
    right, end = _telling(columns, range(low, len(columns)), len(rows))
    symbols, starts, codes, at = [], [], 0, first
    for column in [*reversed(left), *right, end]:
        if column > at:
            symbols.append([codes] * len(rows))
            starts.append(at)
            codes += 1
        if column < end:
            values = {v: codes + i for i, v in enumerate(dict.fromkeys(columns[column]))}
            codes += len(values)
            symbols.append([values[v] for v in columns[column]])
            starts.append(column)
        at = column + 1
    starts.append(end)
    wide, text = len(symbols) + 1, []
    for k, row in enumerate(zip(*symbols)):
        text += row
        text.append(codes + k)
    order = suffix_order(text)

    # Symbols shared with the suffix before in the order.
    rank = [0] * len(text)
    for r, i in enumerate(order):
        rank[i] = r
    common, h = [0] * (len(text) + 1), 0
    for i in range(len(text)):
        if r := rank[i]:
            j = order[r - 1]
            while i + h < len(text) and j + h < len(text) and text[i + h] == text[j + h]:
                h += 1
            common[r] = h
            h = max(h - 1, 0)
        else:
            h = 0
    found: list[tuple[int, int] | None] = [None] * len(rows)
    for ranks, shift in ((range(len(order)), 0), (range(len(order) - 1, -1, -1), 1)):
        # The nearest suffix of a smaller document on either side shares the most.
        stack: list[tuple[int, int]] = []
        for r in ranks:
            row, column = divmod(order[r], wide)
            document, shared = rows[row][2], common[r + shift]
            while stack and stack[-1][0] >= document:
                shared = min(shared, stack.pop()[1])
            if stack and shared and starts[column] <= low:
                a, b = low - starts[column], starts[column + shared] - low
                if a + b >= passage and b > 0:
                    before, after = found[row] or (0, 0)
                    found[row] = max(a, before), max(b, after)
            stack.append((document, shared))
    return found


def _telling(columns: list[tuple], outward: range, rows: int) -> tuple[list[int], int]:
    """Columns that split rows which agree up to them, and the edge of what can be shared."""
    found, classes, count = [], [0] * rows, 1
    for c in outward:
        if len(set(columns[c])) > 1:
            split = list(zip(classes, columns[c]))
            kinds = {k: i for i, k in enumerate(dict.fromkeys(split))}
            if len(kinds) > count:
                found.append(c)
                classes, count = [kinds[k] for k in split], len(kinds)
                if count == rows:
                    return found, c if outward.step < 0 else c + 1
    return found, 0 if outward.step < 0 else len(columns)


def _spans(passage: int):
    """What each range's places share with smaller documents."""

    def run(found: Surroundings):
        smallest = np.minimum.reduceat(found.ids, found.places)
        # All of a surrounding is in its smallest document already.
        before, after = found.before.copy(), found.length - found.before
        later = found.ids > smallest[found.kind]
        yield packed_spans(found.ids[later], (found.ats - before[found.kind])[later], (found.ats + after[found.kind])[later])
        # There, it may share a part with smaller documents yet.
        before[:], after[:] = 0, 0
        for start, end in zip(found.anchors[:-1].tolist(), found.anchors[1:].tolist()):
            documents = smallest[start:end].tolist()
            if end - start > 1 and len(set(documents)) > 1:
                rows = [(int(found.before[k]), found.context(k), d) for k, d in enumerate(documents, start)]
                for k, reach in enumerate(reach_shared(rows, passage), start):
                    if reach:
                        before[k], after[k] = reach
        some = ~later & (after[found.kind] > 0)
        yield packed_spans(found.ids[some], (found.ats - before[found.kind])[some], (found.ats + after[found.kind])[some])

    return run


def remove_shared_passages(
    documents: DataFrame, passage: int = 50, gram: int = 24, id_col: str = "doc_id", text_col: str = "text",
    whole_characters: bool = False, carried: tuple[str, ...] = (), largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """Each document without the bytes that any ``passage`` bytes shared with a smaller id cover.

    Texts are UTF-8 bytes; null counts as empty.  Passages are judged on the texts as given
    and may overlap.  Ids are whole numbers; a null one counts as larger than all others.
    Rows that share an id do not remove from each other, and should share their text: what
    is found in one version is removed from all.  With ``whole_characters`` the rest of a
    character that a passage cuts goes too.  Returns ``id_col``, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept (the other bytes, joined) and the ``carried`` columns.
    At most ``largest_group`` places are compared by one suffix array.
    """
    largest = (1 << 63) - 1
    read = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(largest)).alias("id"),
        F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"),
        F.struct(F.lit(0).alias("_"), *carried).alias("rest"),
    )
    around = passage - gram

    def surroundings(text, places):
        for p in places.tolist():
            start = max(0, p - around)
            yield p - start, text[start : p + gram + around]

    def passages(text, places):
        starts = starts_around(places, around, len(text) - passage)
        return starts, (text[s : s + passage] for s in starts.tolist())

    spans = shared_spans(read, byte_anchors(passage, gram), surroundings, passages, _spans(passage), passage, True, largest_group)

    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                gone = covered(spans.values.to_numpy() if spans.is_valid else None, len(text))
                if whole_characters and gone.any():
                    character = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80) - 1
                    gone = np.bincount(character, gone)[character] > 0
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
                rows.append((len(text), len(text) - len(kept), runs, kept))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch["id"], batch["rest"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                  ["id", "rest", "n_bytes", "n_removed", "n_spans", "kept"])

    # The same join side as when the surroundings were read, so the texts move once.
    joined = read.join(spans, "id", "left")
    sizes = T.StructType([T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")])
    schema = T.StructType([*read.select("id", "rest").schema, *sizes, T.StructField("kept", T.BinaryType())])
    return joined.mapInArrow(run, schema).select(
        F.when(F.col("id") != largest, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept", *(F.col("rest")[c].alias(c) for c in carried))

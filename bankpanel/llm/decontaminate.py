"""Finds benchmark passages in documents by winnowed word fingerprints.

A benchmark is cut into windows of consecutive words.  Of its word grams and of those of
the documents, winnowing keeps the smallest hash of each stretch, chosen so that a shared
window always leaves a fingerprint common to both.  The fingerprints are joined, and each
match is extended word by word in both directions, so hashes only propose and the words
decide.  A bitmap of fixed size tells the documents beforehand which of their fingerprints
the benchmark cannot have; if a large benchmark fills it, the join has more rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.stored import stored
from bankpanel.llm.winnowing import gram_hashes, winnow

# Letters, digits and everything outside ASCII; applied to lower-cased UTF-8 bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bits of the map of benchmark fingerprints, which every task holds (8 MB).
MAP_BITS = 1 << 26
_BATCH_WORDS = 1 << 18
_MARK = "struct<mark:bigint,size:int,first:int,before:int,words:binary>"


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _marks(words: list[bytes], starts: np.ndarray, window: int, shorter: list[int], known=None) -> Iterator[tuple[int, dict]]:
    """The text and the surroundings of each fingerprint in a row of texts.

    ``starts`` has the first word of each text and, last, the number of words.  Surroundings
    hold every window with the fingerprint in it.  Runs of each length in ``shorter`` are
    fingerprints too.  ``known`` says which hashes matter.
    """
    hashes, gram = _hashes(words), max(1, window // 2)
    for size in (window, *shorter):
        length = gram if size == window else size
        grams = gram_hashes(hashes, length)
        kept = winnow(grams, window - gram + 1) if size == window else np.arange(len(grams))
        if known is not None:
            kept = kept[known(grams[kept])]
        text = np.searchsorted(starts, kept, "right") - 1
        low, high = starts[text], starts[text + 1]
        inside = kept + length <= high
        first, last = np.maximum(low, kept - size + length), np.minimum(high, kept + size)
        for k in np.flatnonzero(inside & (last - first >= size)).tolist():
            p, a, b = int(kept[k]), int(first[k]), int(last[k])
            yield int(text[k]), {
                "mark": int(grams[p].view(np.int64)), "size": size, "first": p - int(low[k]), "before": p - a, "words": b" ".join(words[a:b])}


def _item_marks(window: int):
    def run(batches):
        for batch in batches:
            found = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                size = min(len(words), window)
                # A short item is one window, and its only run of its own length.
                marks = _marks(words, np.array([0, len(words)]), window, [size] if size < window else []) if words else ()
                found += [(item, m["mark"], m["size"], m["before"], m["words"]) for _, m in marks]
            columns = zip(*found) if found else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["item", "mark", "size", "item_before", "item_words"])

    return run


def _document_marks(sent, window: int, shorter: list[int]):
    kind = pa.list_(pa.struct([("mark", pa.int64()), ("size", pa.int32()), ("first", pa.int32()), ("before", pa.int32()), ("words", pa.binary())]))

    def run(batches):
        bits = sent.value

        def known(hashes):
            slots = hashes & np.uint64(MAP_BITS - 1)
            return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

        for batch in batches:
            texts, done = batch["text"], 0
            while done < batch.num_rows:
                begun, words, starts = done, [], [0]
                while done < batch.num_rows and len(words) < _BATCH_WORDS:
                    words += words_of(texts[done].as_py())
                    starts.append(len(words))
                    done += 1
                marks = [[] for _ in starts[1:]]
                for k, mark in _marks(words, np.array(starts), window, shorter, known):
                    marks[k].append(mark)
                rows = batch.slice(begun, done - begun)
                yield pa.record_batch([rows["id"], rows["row"], pa.array(np.diff(starts), pa.int64()), pa.array(marks, kind)], ["id", "row", "n_words", "marks"])

    return run


def _extended(batches):
    """The run of equal words around each match, where it is as long as a window."""
    for batch in batches:
        found = []
        for row, item, size, first, before, words, item_before, item_words in zip(*(c.to_pylist() for c in batch.columns)):
            ours, theirs = words.split(b" "), item_words.split(b" ")
            a, b = 0, 0
            while before + b < len(ours) and item_before + b < len(theirs) and ours[before + b] == theirs[item_before + b]:
                b += 1
            while a < min(before, item_before) and ours[before - a - 1] == theirs[item_before - a - 1]:
                a += 1
            if b and a + b >= size:
                found.append((row, first - a, first + b, item))
        columns = zip(*found) if found else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.string()))], ["row", "first", "end", "item"])


def _bitmap(marks: DataFrame) -> np.ndarray:
    """One bit for each fingerprint, by its lowest bits."""
    slot = F.col("mark").bitwiseAND(F.lit(MAP_BITS - 1))
    rows = marks.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """How many words of each document lie in a window of the benchmark, and of which items.

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    Null texts, and texts without words, hit nothing; items without words have no window.
    Items that share an id count once, and those with a null id count as hit words only.
    Each row of ``documents`` keeps its row.  Returns ``id_col``, n_words, n_hit, items
    (ids as sorted strings) and contaminated.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").cast("binary").alias("text"))
    benchmark_marks = stored(items.mapInArrow(_item_marks(window), "item string, mark long, size int, item_before int, item_words binary").distinct(), "benchmark")
    shorter = [r["size"] for r in benchmark_marks.where(F.col("size") < window).select("size").distinct().collect()]
    sent = spark.sparkContext.broadcast(_bitmap(benchmark_marks))

    read = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    marked = stored(read.mapInArrow(_document_marks(sent, window, shorter), f"id {kind}, row long, n_words long, marks array<{_MARK}>"), "marked")
    pairs = marked.select("row", F.explode("marks").alias("m")).select("row", "m.*").join(benchmark_marks, ["mark", "size"])
    runs = pairs.select("row", "item", "size", "first", "before", "words", "item_before", "item_words").mapInArrow(_extended, "row long, first int, end int, item string")
    hits = runs.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("runs"), F.array_sort(F.collect_set("item")).alias("items"))
    # Runs are in order, so each adds the words beyond the furthest end before it.
    covered = F.expr("""aggregate(runs, struct(0L as n, 0 as reach),
        (s, r) -> struct(s.n + greatest(0, r.end - greatest(r.first, s.reach)) as n, greatest(s.reach, r.end) as reach), s -> s.n)""")
    found = marked.select("id", "row", "n_words").join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )

"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Fingerprints that differ in few bits are linked.  The 64 bits are cut into a ring of
segments; two fingerprints within the distance have a place on the ring from which every
run of consecutive segments stays within its proportional share of the differing bits.
The runs whose share is below one bit must be equal, which gives keys to join on; the
longer runs prune the candidates before the full distance is counted.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.components import connected_components
from bankpanel.session import checkpoint_dir

BITS = 64
# Candidates with one key are compared in pairs up to this many; larger groups are
# linked through shared neighbours, which is exact too and grows with their size only.
PAIRED_GROUP = 32
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; zero when it has no word."""
    words = (text or b"").lower().split()
    if len(words) < words_per_shingle:
        shingles, total = iter([b" ".join(words)] if words else []), min(len(words), 1)
    else:
        total = len(words) - words_per_shingle + 1
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle))))
    hashes, ones = map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.zeros(BITS, np.int64)
    for start in range(0, total, _CHUNK):
        part = np.fromiter(hashes, "<u8", min(_CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(words_per_shingle: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words_per_shingle) for x in batch["text"]], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def ring(max_distance: int) -> tuple[list[int], int]:
    """Masks of the ring's segments, and how many in a row must be equal."""
    segments = 2 * max_distance + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])], max(1, (segments - 1) // max(max_distance, 1))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_prints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column, print, of distinct fingerprints.  A pair within the distance
    is linked directly or through fingerprints that are themselves within it of each other.
    """
    masks, equal = ring(max_distance)
    n = len(masks)

    def span(start: int, length: int) -> int:
        return _signed(sum(masks[(start + j) % n] for j in range(length)))

    keys = F.array(*[F.struct(F.lit(i).alias("place"), F.col("print").bitwiseAND(F.lit(span(i, equal))).alias("bits")) for i in range(n)])
    keyed = prints.select("print", F.explode(keys).alias("k")).select("print", "k.place", "k.bits")
    sizes = keyed.groupBy("place", "bits").agg(F.count("print").alias("size")).where("size > 1")
    grouped = keyed.join(sizes, ["place", "bits"])
    few = grouped.where(F.col("size") <= PAIRED_GROUP).drop("size")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    in_budget = reduce(lambda x, y: x | y, [
        (F.col("place") == i) & reduce(lambda x, y: x & y, [
            F.bit_count(differ.bitwiseAND(F.lit(span(i, length)))) <= length * max_distance // n
            for length in range(equal + 1, n + 1)
        ], F.lit(True))
        for i in range(n)
    ])
    pairs = (
        few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["place", "bits"])
        .where(F.col("a") < F.col("b")).where(in_budget).where(F.bit_count(differ) <= max_distance)
        .select("a", "b")
    )
    return pairs.union(_through_neighbours(grouped.where(F.col("size") > PAIRED_GROUP).select("print").distinct(), max_distance))


def _through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links of the members of large groups, found without comparing pairs.

    Each fingerprint is listed under every value within half the distance.  Two that
    share a value are within the distance, and every two within it share one (for an odd
    distance one side reaches a bit further).  A value has few members, as only so many
    fingerprints lie around it, and each is linked to the smallest of them.
    """
    flips = [0]
    for _ in range(max_distance // 2):
        flips = sorted({f ^ (1 << b) for f in flips for b in range(BITS)} | set(flips))
    near = F.explode(F.array(*[F.lit(_signed(f)) for f in flips]))
    listed = prints.select("print", near.alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    least = listed.groupBy("value").agg(F.min("print").alias("a"), F.count("print").alias("n")).where("n > 1").drop("n")
    found = listed.join(least, "value").where("a <> print").select("a", F.col("print").alias("b")).distinct()
    if max_distance % 2 == 0:
        return found
    one = F.explode(F.array(*[F.lit(_signed(1 << b)) for b in range(BITS)]))
    wider = listed.select("print", F.col("value").alias("from"), one.alias("flip")).select(
        F.col("print").alias("b"), F.col("from").bitwiseXOR(F.col("flip")).alias("value"))
    every = listed.groupBy("value").agg(F.min("print").alias("a"))
    return found.union(wider.join(every, "value").where("a <> b").select("a", "b").distinct())


def near_duplicates(
    documents: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and the smallest document id that links lead to.

    Texts are compared whole, with A-Z lower-cased.  Null texts and texts without words
    have the fingerprint zero and are linked like any other.  Repeated rows keep their
    rows; rows with a null id get a component only from documents with an id.  Returns
    ``id_col``, fingerprint (16 hexadecimal digits) and component_id.
    """
    checkpoint_dir(documents.sparkSession)
    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    prints = read.mapInArrow(_fingerprints(words_per_shingle), f"id {kind}, print bigint").checkpoint()
    firsts = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(close_prints(firsts.select("print"), max_distance)).checkpoint()
    labelled = firsts.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    component = labelled.join(smallest, "root").select("print", "component_id")
    return prints.join(component, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Removes word passages that occur more than once, by suffix trees of shared prefixes.

The suffixes that may repeat are partitioned by their first words, chosen by winnowing, so
that a passage's occurrences meet in one group (see ``shared_contexts``).  Each group is
grown into a subtree, splitting by one more word at a time only where suffixes still agree.
The inner nodes that lie deep enough, counting the words before the prefix on which
their suffixes agree too, are the maximal repeats.

Where a prefix is too common for one group, suffixes start at every place where a passage
around it may begin, and their prefix is lengthened to the whole passage.  Those that agree
in it are repeats, so they are only counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.shared_contexts import LARGEST_GROUP, Surroundings, covered, packed_spans, shared_spans, starts_around
from bankpanel.llm.winnowing import gram_hashes, slide

_BATCH_WORDS = 1 << 16


def word_anchors(passage: int, prefix: int):
    """Anchors of texts in words: every ``passage`` words hold one, chosen by their content alone."""
    width = passage - prefix + 1

    def run(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, positions, hashes, at = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0, np.uint64)], 0
        while at < len(texts):
            words, lengths = [], []
            while at < len(texts) and len(words) < _BATCH_WORDS:
                size = len(words)
                words += texts[at].split()
                lengths.append(len(words) - size)
                at += 1
            ends, size = np.cumsum(lengths), len(words)
            units = np.zeros(size + passage, np.uint64)
            units[:size] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, size)
            found = gram_hashes(units, prefix)
            least = slide(found, width, np.minimum)[:size]
            # Windows that run into the next text do not count.
            least[np.arange(size) + passage > np.repeat(ends, lengths)] = 0
            edge = np.zeros(width - 1, np.uint64)
            chosen = np.flatnonzero(slide(np.concatenate([edge, least]), width, np.maximum) == found[:size]) if size else np.empty(0, int)
            owner = np.searchsorted(ends, chosen, "right")
            counts.append(np.bincount(owner, minlength=len(lengths)))
            positions.append(chosen - (ends - lengths)[owner])
            hashes.append(found[chosen])
        return np.concatenate(counts), np.concatenate(positions), np.concatenate(hashes)

    return run


def maximal_repeats(suffixes: list[tuple[list[bytes], list[bytes]]], passage: int, depth: int = 0) -> list[tuple[int, int] | None]:
    """How far each suffix is repeated among the others: (words before it, words of it), or None.

    A suffix comes with the words before it, nearest first.  Only repeats of at least
    ``passage`` words count.  All suffixes agree in their first ``depth`` words.
    """
    found: list[tuple[int, int] | None] = [None] * len(suffixes)
    nodes = [(list(range(len(suffixes))), depth)]
    while nodes:
        members, depth = nodes.pop()
        while True:
            children: dict[object, list[int]] = {}
            for m in members:
                words = suffixes[m][1]
                # Where a document ends, its suffix is a leaf.
                children.setdefault(words[depth] if depth < len(words) else m, []).append(m)
            if len(children) > 1:
                break
            depth += 1
        members.sort(key=lambda m: suffixes[m][0])
        for one, two in zip(members, members[1:]):
            before = 0
            for a, b in zip(suffixes[one][0], suffixes[two][0]):
                if a != b:
                    break
                before += 1
            if before + depth >= passage:
                for m in (one, two):
                    known = found[m] or (0, 0)
                    found[m] = max(known[0], before), max(known[1], depth)
        nodes += [(c, depth + 1) for c in children.values() if len(c) > 1]
    return found


def _spans(passage: int, prefix: int):
    """What each range's places share with any other place."""

    def run(found: Surroundings):
        often = np.bincount(found.kind, minlength=len(found.before)) > 1
        # A surrounding that stands in several places is a repeat as a whole.
        before, after = np.where(often, found.before, 0), np.where(often, found.length, 0)
        for start, end in zip(found.anchors[:-1].tolist(), found.anchors[1:].tolist()):
            words = [found.context(k).split(b" ") for k in range(start, end)] if end - start > 1 or often[start] else []
            if len(words) > 1 and not often[start:end].all():
                cut = found.before[start:end].tolist()
                for k, reach in enumerate(maximal_repeats([(w[:c][::-1], w[c:]) for w, c in zip(words, cut)], passage, prefix), start):
                    if reach and not often[k]:
                        before[k], after[k] = reach
            for k, w in enumerate(words, start):
                if often[k]:
                    after[k] = len(w) - before[k]
        some = after[found.kind] > 0
        yield packed_spans(found.ids[some], (found.ats - before[found.kind])[some], (found.ats + after[found.kind])[some])

    return run


def remove_repeated_passages(
    documents: DataFrame, passage: int = 35, prefix: int = 11, id_col: str = "doc_id", text_col: str = "text",
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """Each document without the words that a repeated run of ``passage`` words covers.

    A run is repeated when its words also start anywhere else, the same document included;
    every occurrence goes.  Words are what ASCII white space separates, unchanged.  Null
    texts have none.  Ids are whole numbers; those with a null count as one document, and
    what is found in one version of an id's text is removed from all.  Returns ``id_col``,
    n_words, n_removed and kept (the other words, joined by one space).  At most
    ``largest_group`` suffixes are grown into one subtree.
    """
    missing = -(1 << 63)
    read = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(missing)).alias("id"),
        F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"),
    )

    def surroundings(text, places):
        words = text.split()
        for p in places.tolist():
            start = max(0, p + prefix - passage)
            yield p - start, b" ".join(words[start : p + passage])

    def passages(text, places):
        words = text.split()
        starts = starts_around(places, passage - prefix, len(words) - passage)
        return starts, (b" ".join(words[s : s + passage]) for s in starts.tolist())

    spans = shared_spans(read, word_anchors(passage, prefix), surroundings, passages, _spans(passage, prefix), passage, False, largest_group)

    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                words = text.split()
                gone = covered(spans.values.to_numpy() if spans.is_valid else None, len(words))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.record_batch([batch["id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
                                  ["id", "n_words", "n_removed", "kept"])

    # The same join side as when the surroundings were read, so the texts move once.
    joined = read.join(spans, "id", "left")
    found = joined.mapInArrow(run, "id long, n_words long, n_removed long, kept binary")
    return found.select(F.when(F.col("id") != missing, F.col("id")).alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))

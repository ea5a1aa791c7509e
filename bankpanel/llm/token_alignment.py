"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, the
text is cut into groups, and the two tokens that end there are linked.  Most groups hold
one token of each kind with the same bytes; a map from first to second ids, made once from
the vocabularies, recognises them, and they are counted in a vector as long as the
vocabulary.  Only the links of other groups are counted as pairs in a shuffle.

All work within a task runs on arrays over the tokens of many texts at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bankpanel.llm.stored import stored
from bankpanel.llm.worker_memory import forget, keep
from bankpanel.session import new_run_id

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Fewer pairs than this hold more than one of as many parts of all links; tasks look these up in memory.
COMMON_PAIRS = 1 << 18
# From this length on a text may hold more white space in a row than the fast encoder can take.
_LONG_TEXT = 500_000
_GROUP_CHARS = 1 << 20
_TALLY_ROWS = 1 << 16
_TALLY_LIMIT = 1 << 21


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then others in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(definition: str) -> dict[int, bytes]:
    """Bytes of every ordinary token in the JSON of a byte-level tokenizer."""
    parsed, byte_of = json.loads(definition), byte_alphabet()
    special = {token["id"] for token in parsed["added_tokens"]}
    return {i: bytes(map(byte_of.__getitem__, token)) for token, i in parsed["model"]["vocab"].items() if i not in special}


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece: U+2581 is a space, and byte pieces are their byte."""
    return [
        bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()
        for i, text in ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    ]


@dataclass
class Links:
    """What a group of texts gives: numbers per text, and its distinct links with how often they occur."""

    sizes: np.ndarray
    """Tokens of either kind and groups, one row per text."""
    digests: list[str]
    same: tuple[np.ndarray, np.ndarray, np.ndarray]
    """Text, first id and times of links between equal tokens."""
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray]
    """Text, pair code and times of all other links."""


class Aligner:
    """Aligns the tokens of a byte-level and of a piece tokenizer, given by their files' contents."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.second = SentencePieceProcessor(model_proto=pieces)
        tokens = byte_level_tokens(byte_level)
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.slow = Tokenizer.from_str(byte_level)
        self.slow.encode_special_tokens = True
        self.bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes_b = piece_tokens(self.second)
        self.length_a, self.length_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # Ordinary pieces win over byte pieces with the same byte.
        known = {t: i for i, t in enumerate(self.bytes_b) if self.second.is_byte(i)}
        known |= {t: i for i, t in enumerate(self.bytes_b) if not self.second.is_byte(i)}
        self.same = np.array([known.get(t, -1) for t in self.bytes_a])
        # Decimal ids, each followed by one of two marks: within a group, or at its end.
        self.width = len(str(max(len(self.bytes_a), len(self.bytes_b)))) + 1
        self.shown = np.concatenate([self._decimal(len(self.bytes_a), ",|"), self._decimal(len(self.bytes_b), ",;")])
        self.shown_length = (self.shown != 0).sum(1)

    def _decimal(self, count: int, marks: str) -> np.ndarray:
        rows = "".join(f"{i}{m}".ljust(self.width, "\0") for i in range(count) for m in marks)
        return np.frombuffer(rows.encode(), np.uint8).reshape(-1, self.width)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a first and a second id."""
        return a.astype(np.int64) * len(self.bytes_b) + b

    def _encode_first(self, text: str) -> np.ndarray:
        if len(text) < _LONG_TEXT:
            return self.first.encode_to_numpy(text, disallowed_special=())
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def align(self, texts: list[str | None]) -> Links:
        """Null and empty texts have no tokens, nor has a text that one of the tokenizers does not give back."""
        given = [i for i, t in enumerate(texts) if t]
        ids_a, ids_b, owner = [], [], []
        for i, b in zip(given, self.second.encode([texts[i] for i in given], num_threads=1)):
            whole, a = f" {texts[i]}", self._encode_first(f" {texts[i]}")
            data = whole.encode()
            if b"".join(map(self.bytes_b.__getitem__, b)) == data == b"".join(map(self.bytes_a.__getitem__, a.tolist())):
                ids_a.append(a)
                ids_b.append(np.array(b, np.int64))
                owner.append(i)
        sizes, digests = np.zeros((len(texts), 3), np.int64), [""] * len(texts)
        nothing = (np.zeros(0, np.int64),) * 3
        if not owner:
            return Links(sizes, digests, nothing, nothing)
        owner = np.array(owner)
        count_a, count_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.zeros((2, end_a[-1] + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        closes_a, closes_b = ends[1, end_a], ends[0, end_b]
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        group_end = np.searchsorted(last_a, np.cumsum(count_a) - 1) + 1
        sizes[owner] = np.stack([count_a, count_b, np.diff(group_end, prepend=0)], 1)

        # The first tokens of a group stand before its second ones.
        order = np.empty(len(a) + len(b), np.int64)
        before_a, before_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order[np.arange(len(a)) + np.r_[0, last_b + 1][before_a]] = 2 * a + closes_a
        order[np.arange(len(b)) + (last_a + 1)[before_b]] = 2 * (len(self.bytes_a) + b) + closes_b
        shown = self.shown[order]
        data = shown[shown != 0].tobytes()
        text_end = np.cumsum(self.shown_length[order])[np.cumsum(count_a + count_b) - 1].tolist()
        for i, start, end in zip(owner.tolist(), [0, *text_end], text_end):
            digests[i] = sha256(data[start : end - 1]).hexdigest()

        linked_a, linked_b = a[last_a], b[last_b]
        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        equal = single & (self.same[linked_a] == linked_b)
        text = np.repeat(owner, np.diff(group_end, prepend=0))
        other = ~equal
        return Links(
            sizes, digests, _counted(text[equal], linked_a[equal], len(self.bytes_a)),
            _counted(text[other], self.pair(linked_a[other], linked_b[other]), len(self.bytes_a) * len(self.bytes_b)),
        )


def _counted(text: np.ndarray, code: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, code) in order, with how often each occurs."""
    both, times = np.unique(text * codes + code, return_counts=True)
    return both // codes, both % codes, times


def _lists(text: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """``values``, ordered by text, as one list per text."""
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(rows + 1)).astype(np.int32), pa.array(values, kind))


class _Tally:
    """Sums times by code, and gives them out when there are too many codes."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, codes: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append((codes, times))
        self.size += len(codes)
        if self.size > _TALLY_LIMIT:
            self._join()
            if self.size > _TALLY_LIMIT // 2:
                yield from self.take()

    def _join(self) -> None:
        codes, place = np.unique(np.concatenate([p[0] for p in self.parts]), return_inverse=True)
        times = np.bincount(place, np.concatenate([p[1] for p in self.parts]), len(codes)).astype(np.int64)
        self.parts, self.size = [(codes, times)], len(codes)

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts:
            self._join()
            (codes, times), self.parts, self.size = self.parts[0], [], 0
            for start in range(0, len(codes), _TALLY_ROWS):
                yield codes[start : start + _TALLY_ROWS], times[start : start + _TALLY_ROWS]


_NUMBERS = "n_a long, n_b long, n_groups long, digest string"
_RECORD = f"row long, {_NUMBERS}, same array<int>, same_times array<int>, pair array<long>, pair_times array<int>"
_LINK = f"row long, {_NUMBERS}, n_best long, count_sum long, pair long, times long, best long"


def _records(sent, key: str):
    """One record per text with its distinct links, and records without a row number that sum the task's pairs."""

    def run(batches):
        aligner = keep(key, lambda: Aligner(*sent.value))
        equal, tally = np.zeros(len(aligner.bytes_a), np.int64), _Tally()

        def sums(same: np.ndarray, same_times: np.ndarray, pair: np.ndarray, pair_times: np.ndarray) -> pa.RecordBatch:
            lists = [pa.array([v.tolist()], pa.list_(t)) for v, t in zip((same, same_times, pair, pair_times), (pa.int32(), pa.int32(), pa.int64(), pa.int32()))]
            return pa.record_batch([pa.nulls(1, ids.type), pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.string()), *lists], names)

        none = np.zeros(0, np.int64)
        ids = names = None
        for batch in batches:
            ids = batch["id"]
            names = ["id", "row", "n_a", "n_b", "n_groups", "digest", "same", "same_times", "pair", "pair_times"]
            for start, size in _groups(batch["text"]):
                part = batch.slice(start, size)
                found = aligner.align(part["text"].to_pylist())
                np.add.at(equal, found.same[1], found.same[2])
                if (equal > 1 << 30).any():
                    full = np.flatnonzero(equal)
                    yield sums(full, equal[full], none, none)
                    equal[:] = 0
                for codes, times in tally.add(found.pairs[1], found.pairs[2]):
                    yield sums(none, none, codes, times)
                yield pa.record_batch([
                    part["id"], part["row"], *(pa.array(found.sizes[:, k]) for k in range(3)), pa.array(found.digests, pa.string()),
                    _lists(found.same[0], found.same[1], size, pa.int32()), _lists(found.same[0], found.same[2], size, pa.int32()),
                    _lists(found.pairs[0], found.pairs[1], size, pa.int64()), _lists(found.pairs[0], found.pairs[2], size, pa.int32()),
                ], names)
        if names:
            full = np.flatnonzero(equal)
            yield sums(full, equal[full], none, none)
            for codes, times in tally.take():
                yield sums(none, none, codes, times)

    return run


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and size of runs of texts that together have about as many bytes as are worked on at once."""
    lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :])
    part = np.cumsum(lengths, dtype=np.int64) // _GROUP_CHARS
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    yield from zip(starts.tolist(), np.diff(np.r_[starts, len(texts)]).tolist())


@dataclass
class _Counts:
    """Corpus-wide counts that every task needs; their size depends on the vocabularies alone."""

    equal: np.ndarray
    """Links between equal tokens, by first id."""
    same: np.ndarray
    """The equal second id of each first id, or -1."""
    best: np.ndarray
    """The highest count of any pair, by second id."""
    common: np.ndarray
    common_count: np.ndarray


def _scores(sent):
    """Sums over the links whose counts are known here, and a row for each other link."""

    def run(batches):
        forget()
        counts: _Counts = sent.value
        for batch in batches:
            rows = batch.num_rows

            def flat(name: str) -> np.ndarray:
                return batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64)

            def owners(name: str) -> np.ndarray:
                return np.repeat(np.arange(rows), np.diff(batch[name].offsets.to_numpy()))

            a, pair = flat("same"), flat("pair")
            b, count = counts.same[a], counts.equal[a]
            place = np.searchsorted(counts.common, pair)
            here = np.isin(pair, counts.common)
            best = counts.best[pair % len(counts.best)] if len(counts.best) else pair
            text = np.concatenate([owners("same"), owners("pair")[here]])
            times = np.concatenate([flat("same_times"), flat("pair_times")[here]])
            is_best = np.concatenate([count == counts.best[b], counts.common_count[place[here]] == best[here]])
            count = np.concatenate([count, counts.common_count[place[here]]])
            n_best, total = np.zeros((2, rows), np.int64)
            np.add.at(n_best, text, times * is_best)
            np.add.at(total, text, times * count)
            row = batch["row"].to_numpy()
            # Texts take a pair number of their own, so that they are spread like links.
            yield pa.record_batch([
                batch["id"], batch["row"], batch["n_a"], batch["n_b"], batch["n_groups"], batch["digest"],
                pa.array(n_best), pa.array(total), pa.array(-1 - row), *[pa.nulls(rows, pa.int64())] * 2,
            ], batch_names)
            rest = ~here
            if rest.any():
                size = int(rest.sum())
                yield pa.record_batch([
                    pa.nulls(size, batch["id"].type), pa.array(row[owners("pair")[rest]]), *[pa.nulls(size, pa.int64())] * 3, pa.nulls(size, pa.string()),
                    *[pa.nulls(size, pa.int64())] * 2, pa.array(pair[rest]), pa.array(flat("pair_times")[rest]), pa.array(best[rest]),
                ], batch_names)

    batch_names = ["id", "row", "n_a", "n_b", "n_groups", "digest", "n_best", "count_sum", "pair", "times", "best"]
    return run


def align_tokenizers(
    documents: DataFrame, byte_level: str | None = None, pieces: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """How the tokens of every text line up, and how common their links are in the whole corpus.

    ``byte_level`` is the JSON file of a byte-level tokenizer, which gets a space before the
    text, and ``pieces`` the model file of a piece tokenizer that adds that space itself; both
    default to files in the folder TOKENIZER_DIR.  Returns ``id_col``, n_a and n_b (tokens of
    either kind), n_groups, n_links, n_best (links whose pair no other pair of the same second
    id exceeds), count_sum (the pairs' corpus-wide counts, summed over links) and groups_sha256.

    Texts that are null, empty, or not given back by either tokenizer have no tokens: zeros
    and an empty digest.  Repeated rows each keep theirs and count each time.  No rows give none.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    spark, aligner = documents.sparkSession, Aligner(definition, model)
    read = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("string").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    files = spark.sparkContext.broadcast((definition, model))
    records = stored(read.mapInArrow(_records(files, new_run_id()), f"id {kind}, {_RECORD}"), "aligned")

    sums = records.where("row is null")
    equal = np.zeros(len(aligner.bytes_a), np.int64)
    found = sums.select(F.explode(F.arrays_zip("same", "same_times")).alias("x")).groupBy("x.same").agg(F.sum("x.same_times").alias("n")).toArrow()
    equal[found["same"].to_numpy()] = found["n"].to_numpy()
    counted = sums.select(F.explode(F.arrays_zip("pair", "pair_times")).alias("x")).groupBy("x.pair").agg(F.sum("x.pair_times").alias("count"))
    pairs = stored(counted, "pairs")
    best = np.zeros(len(aligner.bytes_b), np.int64)
    matched = aligner.same >= 0
    np.maximum.at(best, aligner.same[matched], equal[matched])
    highest = pairs.groupBy((F.col("pair") % len(best)).alias("b")).agg(F.max("count").alias("n")).toArrow()
    np.maximum.at(best, highest["b"].to_numpy(), highest["n"].to_numpy())
    total = pairs.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count").cast("decimal(20,0)") * common_pairs > total
    common = pairs.where(is_common).orderBy("pair").toArrow()
    sent = spark.sparkContext.broadcast(_Counts(equal, aligner.same, best, common["pair"].to_numpy(), common["count"].to_numpy()))

    links = records.where("row is not null").mapInArrow(_scores(sent), f"id {kind}, {_LINK}")
    scored = links.join(pairs.where(~is_common), "pair", "left")
    link_best = F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0)
    return (
        scored.groupBy("row").agg(
            F.max("id").alias(id_col), *(F.max(c).alias(c) for c in ("n_a", "n_b", "n_groups")), F.max("n_groups").alias("n_links"),
            F.sum(F.coalesce("n_best", link_best)).alias("n_best"), F.sum(F.coalesce("count_sum", F.col("count") * F.col("times"))).alias("count_sum"),
            F.max("digest").alias("groups_sha256"),
        ).drop("row")
    )

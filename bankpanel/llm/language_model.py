"""Log-probabilities of texts under a hashed maximum-entropy model.

A word is predicted in two steps, first its class and then itself among the words of the
class, so that each step normalises over few outcomes.  Both steps add up weights that the
words before it select: the last one, the last two together, and single ones further back.
The weights lie in tables of fixed size, in rows picked by hashing.

Frequent words have weights of their own.  All others are classed by their endings and take
their share of the class by how often the corpus has them, so every word of any text has a
probability, and all of them sum to one.

The corpus is counted in full.  Training passes over all of it in a few rounds: tasks start
from common weights, follow the gradient through their own documents, and what they have
learned is averaged.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.array_sums import array_sums
from bankpanel.llm.stored import stored
from bankpanel.llm.worker_memory import forget

# Classes of frequent words, words in each, and classes of other words by their endings.
HEAD_CLASSES, MEMBERS, TAIL_CLASSES = 32, 64, 96
CLASSES, HEAD = HEAD_CLASSES + TAIL_CLASSES, HEAD_CLASSES * MEMBERS
# Rows of each weight table.
ROWS = 1 << 14
# Fewer words than this hold more than one of as many parts of all tokens; tasks know these by heart.
COMMON_WORDS = 1 << 20
# Training rounds, which share out the documents, and tokens for one task of a round.
ROUNDS, TASK_TOKENS = 3, 4_000_000
# The end of a text, which no word can be.
END = b""
# Longer words are known by a digest of this length.
_LONGEST = 64
_BATCH = 4096
# Tokens whose odds stay in a processor's cache.
_BLOCK = 256
# Rows of a weight table that travel together, so that no large array is copied whole on its way.
_SENT_ROWS = 1 << 10
_START = HEAD + TAIL_CLASSES
_COUNTED = 500_000
_FREQUENT = 12
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def tokens_of(text: str | None) -> list[bytes]:
    """Words in A-Z lower-cased UTF-8, parted by ASCII white space, and the end; null counts as empty."""
    words = (text or "").encode("utf-8").lower().split()
    if max(map(len, words), default=0) > _LONGEST:
        words = [w if len(w) <= _LONGEST else hashlib.sha512(w).digest() for w in words]
    words.append(END)
    return words


def tail_class(word: bytes) -> int:
    """The class of a word that is not a frequent one."""
    return zlib.crc32(word[-2:]) % TAIL_CLASSES


def count_words(documents: DataFrame) -> DataFrame:
    """word and count of all tokens of the column ``text``, combined within each task before the shuffle."""

    def run(batches):
        forget()
        seen: Counter[bytes] = Counter()

        def rows():
            yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "count"])
            seen.clear()

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens_of(text.as_py()))
                if len(seen) > _COUNTED:
                    yield from rows()
        yield from rows()

    return documents.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Common words with their counts, and how many tokens and distinct words each tail class holds."""

    words: list[bytes]
    counts: np.ndarray
    tokens: np.ndarray
    distinct: np.ndarray
    total: int
    size: int
    place: dict[bytes, int] = field(init=False, repr=False)
    codes: np.ndarray = field(init=False, repr=False)
    """Of each common word: its class and member if frequent, or else its tail class after those."""
    bias: tuple[np.ndarray, np.ndarray] = field(init=False, repr=False)
    """Logarithms of the counts of classes and of members."""

    def __post_init__(self):
        self._index()
        head = np.lexsort([np.arange(len(self.words)), -self.counts])[:HEAD].tolist()
        # Words with like endings share a class.
        head.sort(key=lambda i: self.words[i][::-1])
        self.codes = HEAD + np.array(list(map(tail_class, self.words)), np.int64)
        members = np.zeros((HEAD_CLASSES, MEMBERS))
        for number, part in enumerate(np.array_split(np.array(head, np.int64), HEAD_CLASSES)):
            np.subtract.at(self.tokens, self.codes[part] - HEAD, self.counts[part])
            np.subtract.at(self.distinct, self.codes[part] - HEAD, 1)
            self.codes[part] = number * MEMBERS + np.arange(len(part))
            members[number, : len(part)] = self.counts[part]
        # Every tail class has room for words that the corpus lacks.
        with np.errstate(divide="ignore"):
            self.bias = (np.log(np.r_[members.sum(1), self.tokens + 1]).astype(np.float32), np.maximum(np.log(members), -1e4).astype(np.float32))
        self.bias = (np.maximum(self.bias[0], -1e4), self.bias[1])

    def _index(self) -> None:
        self.place = {w: i for i, w in enumerate(self.words)}

    def __getstate__(self):
        return self.__dict__ | {"place": None}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._index()


def read_vocabulary(words: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """From the table of ``count_words``."""
    total, size = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    common = words.where(is_common(total, common_words)).orderBy("word").toArrow()
    tokens, distinct = np.zeros((2, TAIL_CLASSES), np.int64)
    ending = F.expr("substring(word, -2, 2)")
    for r in words.groupBy((F.crc32(ending) % TAIL_CLASSES).alias("k")).agg(F.sum("count").alias("n"), F.count("word").alias("v")).collect():
        tokens[r["k"]], distinct[r["k"]] = r["n"], r["v"]
    return Vocabulary(common["word"].to_pylist(), common["count"].to_numpy(), tokens, distinct, total, size)


def is_common(total: int, common_words: int) -> Column:
    """Whether a word has more than one of ``common_words`` parts of all tokens."""
    return F.col("count").cast("decimal(20,0)") * common_words > total


def context_rows(codes: np.ndarray, first: np.ndarray, about: np.ndarray | int = 0) -> np.ndarray:
    """The weight rows that the words before each token select, one column per feature.

    ``first`` marks the tokens that begin a text.  ``about`` makes rows of their own for
    each of its values.
    """
    last, second = np.full((2, len(codes)), _START, np.uint32)
    last[1:], second[2:] = codes[:-1], codes[:-2]
    starts = np.flatnonzero(first)
    last[starts] = second[starts] = second[starts[starts + 1 < len(codes)] + 1] = _START
    features = [last * _MIX[0], second * _MIX[2] + _MIX[1], (last * _MIX[1]) ^ (second * _MIX[2])]
    mixed = np.stack(features, 1) + (np.asarray(about, np.uint32) * _MIX[3]).reshape(-1, 1)
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * _MIX[0]) >> np.uint32(32 - ROWS.bit_length() + 1)).astype(np.int64)


def _sums_by_row(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``row``, most frequent first, and for each the sum of its lines of ``values``.

    Frequent rows are summed one by one.
    """
    # Short integers are sorted by their digits.
    order = np.argsort(row.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(np.diff(row[order], prepend=-1))
    counts = np.diff(np.r_[starts, len(row)])
    ranked = np.argsort((len(row) - counts).astype(np.uint16), kind="stable")
    starts, counts = starts[ranked], counts[ranked]
    sums, ones = values.take(order[starts], 0), np.ones(len(row), np.float32)
    frequent = np.count_nonzero(counts >= _FREQUENT)
    for i, (start, count) in enumerate(zip(starts[:frequent].tolist(), counts[:frequent].tolist())):
        sums[i] = ones[:count] @ values.take(order[start : start + count], 0)
    # All other rows add their second line at once, then their third, and so on.
    for k in range(1, _FREQUENT - 1):
        some = slice(frequent, np.count_nonzero(counts > k))
        sums[some] += values.take(order[starts[some] + k], 0)
    return row[order[starts]], sums


class Maxent:
    """Weights of both steps, and how far each row has moved so far."""

    def __init__(self, bias: tuple[np.ndarray, np.ndarray]):
        self.bias = bias
        self.weights = [np.zeros((ROWS, CLASSES), np.float32), np.zeros((ROWS, MEMBERS), np.float32)]
        self.moved = [np.full(ROWS, 1.0, np.float32) for _ in self.weights]

    def _step(self, level: int, rows: np.ndarray, bias: np.ndarray, outcome: np.ndarray, rate: float) -> np.ndarray:
        """Log-probabilities of the outcomes; with a rate, the weights follow their gradient."""
        table, found = self.weights[level], np.empty(len(rows), np.float32)
        odds = np.empty((len(rows), table.shape[1]), np.float32)
        more = np.empty((min(len(rows), _BLOCK), table.shape[1]), np.float32)
        for start in range(0, len(rows), _BLOCK):
            block = slice(start, start + _BLOCK)
            part, right = odds[block], (np.arange(len(odds[block])), outcome[block])
            table.take(rows[block, 0], 0, out=part, mode="clip")
            for row in rows[block].T[1:]:
                part += table.take(row, 0, out=more[: len(part)], mode="clip")
            part += bias[block] if bias.ndim > 1 else bias
            part -= part.max(1, keepdims=True)
            found[block] = part[right]
            np.exp(part, out=part)
            sums = part.sum(1)
            found[block] -= np.log(sums)
            if rate:
                part *= (-1 / sums)[:, None]
                part[right] += 1
        if rate:
            for row in rows.T:
                touched, slope = _sums_by_row(row, odds)
                self.moved[level][touched] += np.einsum("ij,ij->i", slope, slope) * (rows.shape[1] / slope.shape[1])
                slope *= (rate / np.sqrt(self.moved[level][touched]))[:, None]
                table[touched] += slope
        return found

    def run(self, codes: np.ndarray, first: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each token's class and, for frequent words, of the word itself."""
        frequent = codes < HEAD
        kinds = np.where(frequent, codes // MEMBERS, codes - HEAD + HEAD_CLASSES)
        found = np.empty(len(codes))
        rows = context_rows(codes, first)
        for start in range(0, len(codes), _BATCH):
            part = slice(start, start + _BATCH)
            found[part] = self._step(0, rows[part], self.bias[0], kinds[part], rate)
        rows, at = context_rows(codes, first, kinds)[frequent, :2], np.flatnonzero(frequent)
        for start in range(0, len(at), _BATCH):
            part = at[start : start + _BATCH]
            found[part] += self._step(1, rows[start : start + _BATCH], self.bias[1][kinds[part]], codes[part] % MEMBERS, rate)
        return found


def _encoded(sent):
    """Every text as codes, with what its common words add to the scores, and its other words."""

    def run(batches):
        forget()
        vocabulary: Vocabulary = sent.value
        counts, tail = np.log10(vocabulary.counts + 1), np.log10(vocabulary.tokens + vocabulary.distinct + 1)
        for batch in batches:
            codes, sizes, other, times = [], [], [], []
            for text in batch["text"]:
                words = tokens_of(text.as_py())
                place = np.fromiter(map(vocabulary.place.get, words, repeat(-1)), np.int64, len(words))
                missing = np.flatnonzero(place < 0)
                code = vocabulary.codes[place] if len(vocabulary.codes) else np.zeros(len(words), np.int64)
                rare = [words[i] for i in missing.tolist()]
                code[missing] = [HEAD + tail_class(w) for w in rare]
                known, in_tail = place[place >= 0], code >= HEAD
                seen = Counter(rare)
                other.append(list(seen.keys()))
                times.append(list(seen.values()))
                codes.append(code.astype("<u2").tobytes())
                # Words of a tail class share it by their counts.
                shares = counts[place[in_tail & (place >= 0)]].sum() - tail[code[in_tail] - HEAD].sum()
                sizes.append((len(words), len(known), counts[known].sum(), shares))
            yield pa.record_batch([
                batch["id"], batch["row"], batch["learn"], pa.array(codes, pa.binary()), *(pa.array([s[k] for s in sizes], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))),
                pa.array(other, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int32())),
            ], ["id", "row", "learn", "codes", "n_tokens", "n_known", "counts", "shares", "other", "times"])

    return run


def _sequences(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows that together have about ``tokens`` codes, their codes, and the places where texts begin."""
    for batch in batches:
        sizes = np.array([len(c.as_buffer()) // 2 for c in batch["codes"]])
        part = np.cumsum(sizes) // tokens
        for start, end in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), [*starts[1:], len(sizes)]):
            rows = batch.slice(start, end - start)
            codes = np.frombuffer(b"".join(c.as_buffer() for c in rows["codes"]), "<u2").astype(np.int64)
            yield rows, codes, np.cumsum(np.r_[0, sizes[start : end - 1]])


def _marks(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first = np.zeros(len(codes), bool)
    first[starts] = True
    return first


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, task_tokens: int = TASK_TOKENS, rate: float = 0.3) -> Maxent:
    """A model of the documents marked ``learn``: each takes part in one round."""
    model, context = Maxent(vocabulary.bias), encoded.sparkSession.sparkContext
    tasks = max(1, round(vocabulary.total / rounds / task_tokens))
    for number in range(rounds):
        sent = context.broadcast(model)

        def learned(batches):
            own = Maxent(sent.value.bias)
            own.weights, own.moved = [w.copy() for w in sent.value.weights], [m.copy() for m in sent.value.moved]
            for _, codes, starts in _sequences(batches, 1 << 16):
                own.run(codes, _marks(codes, starts), rate)
            for level, (old, new) in enumerate(zip(sent.value.weights, own.weights)):
                # Tasks count for a row by how far they moved it.
                moved = own.moved[level] - sent.value.moved[level]
                for start in range(0, ROWS, _SENT_ROWS):
                    part = slice(start, start + _SENT_ROWS)
                    yield level * ROWS + start, np.concatenate([(new[part] - old[part]) * moved[part, None], moved[part, None]], 1)

        part = encoded.where(F.col("learn") & (F.pmod(F.xxhash64("row"), F.lit(rounds)) == number)).select("codes").coalesce(tasks)
        for key, sums in array_sums(part, learned, np.float32).items():
            level, start = divmod(key, ROWS)
            rows, sums = slice(start, start + _SENT_ROWS), sums.reshape(_SENT_ROWS, -1)
            model.weights[level][rows] += sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9)
            model.moved[level][rows] += sums[:, -1]
        sent.destroy()
    return model


def score_texts(
    documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", common_words: int = COMMON_WORDS,
    rounds: int = ROUNDS, task_tokens: int = TASK_TOKENS,
) -> DataFrame:
    """The log10 probability of every text, by a model of the texts where ``learn`` is true.

    Tokens are the words, with A-Z in lower case, and one end of text.  Returns ``id_col``,
    n_tokens, n_known (tokens that occur in the texts learned from), train_tokens (how many
    tokens those have), base_score (by word counts alone, each raised by one) and score.

    Null counts as an empty text, which is its end alone.  Repeated rows each keep theirs and
    count each time.  A null in ``learn`` counts as false.  With nothing to learn from, every
    word is unknown.
    """
    read = documents.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"),
        F.col(text_col).cast("string").alias("text"))
    words = stored(count_words(read.where("learn")), "words")
    vocabulary = read_vocabulary(words, common_words)
    context, kind = documents.sparkSession.sparkContext, read.schema["id"].dataType.simpleString()
    numbers = "n_tokens long, n_known long, counts double, shares double"
    known = context.broadcast(vocabulary)
    encoded = stored(read.mapInArrow(
        _encoded(known), f"id {kind}, row long, learn boolean, codes binary, {numbers}, other array<binary>, times array<int>"), "texts")
    known.destroy()
    sent = context.broadcast(train(encoded, vocabulary, rounds, task_tokens))

    def run(batches):
        forget()
        for rows, codes, starts in _sequences(batches, 1 << 18):
            found = np.add.reduceat(sent.value.run(codes, _marks(codes, starts)), starts) / np.log(10)
            score = pa.array(found + rows["shares"].to_numpy())
            yield pa.record_batch([*(rows[c] for c in ("id", "row", "n_tokens", "n_known", "counts")), score], ["id", "row", "n_tokens", "n_known", "counts", "score"])

    scored = encoded.select("id", "row", "codes", "n_tokens", "n_known", "counts", "shares").mapInArrow(
        run, f"id {kind}, row long, n_tokens long, n_known long, counts double, score double")
    # Words too rare for the tasks' memory meet their counts in a join; none of those is frequent.
    rare = encoded.select("row", F.explode(F.arrays_zip("other", "times")).alias("x")).select("row", F.col("x.other").alias("word"), F.col("x.times").alias("times"))
    added = rare.join(words.where(~is_common(vocabulary.total, common_words)), "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * F.log10(F.lit(float(vocabulary.total + vocabulary.size + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )

"""Toxic documents by multiple-instance learning over their sentences.

A document is a bag of sentences of which only the bag is labelled.  Each sentence gets a
probability from a linear model of its words and their beginnings, and a document is
toxic unless every one of its sentences is clean (noisy-or).  Training follows the
gradient through that combination, so that the sentences that explain a label take the
blame and can be pointed out later.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.labelled import labelled_texts

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
# At most so many labelled documents train the model.
TRAINING_ROWS = 6_000
# Lengths of the word beginnings that are features beside the word itself: insults are inflected.
BEGINNINGS = (4, 5, 6)
# A feature is kept when its documents lean to one label by so many standard deviations.
LEAST_EVIDENCE = 4.0
_CACHED_WORDS = 1 << 18
_HASHES = 1 << 22


@lru_cache(maxsize=1 << 16)
def features(word: str) -> frozenset[str]:
    """The word itself (marked by its end) and its beginnings."""
    return frozenset({word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)})


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: a common bias and the weights of its distinct features.

    A sentence without any weighted feature counts as clean.
    """

    weights: dict[str, float]
    bias: float
    _known: dict[str, frozenset] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "_known": {}}

    def _weighted(self, word: str) -> frozenset:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _CACHED_WORDS:
                self._known.clear()
            found = self._known[word] = frozenset(features(word) & self.weights.keys())
        return found

    def sentences(self, text: str | None) -> list[tuple[float, str]]:
        """(log-odds, lower-cased sentence) of the sentences with weighted features."""
        found = []
        for part in SENTENCE_END.split((text or "").lower()):
            known = frozenset().union(*map(self._weighted, WORD.findall(part)))
            if known:
                found.append((min(30.0, self.bias + sum(map(self.weights.__getitem__, sorted(known)))), part.strip()))
        return found

    def score(self, text: str | None) -> tuple[float, str | None]:
        """Probability that some sentence is toxic, and the sentence that is most so."""
        found = self.sentences(text)
        clean = -sum(np.logaddexp(0, odds) for odds, _ in found)
        return float(1 - np.exp(clean)), max(found, default=(0, None), key=lambda f: f[0])[1]


def _telling_features(texts: list[tuple[str, int]], toxic: np.ndarray) -> list[str]:
    """Features whose documents lean to one label.

    Most features occur once or twice and could not.  Counts of their hashes leave nearly
    all of these out before any is kept by name, so memory follows the features that recur.
    """

    def of(text: str) -> set[str]:
        return set().union(*map(features, set(WORD.findall(text.lower()))))

    recurring = np.zeros(_HASHES, np.int32)
    for text, _ in texts:
        np.add.at(recurring, np.fromiter((hash(f) % _HASHES for f in of(text)), np.int64), 1)
    seen = [Counter(), Counter()]
    for (text, _), label in zip(texts, toxic):
        seen[int(label)].update(f for f in of(text) if recurring[hash(f) % _HASHES] > 2)
    share, kept = toxic.mean(), []
    for name in seen[0].keys() | seen[1].keys():
        total = seen[0][name] + seen[1][name]
        if abs(seen[1][name] - total * share) >= LEAST_EVIDENCE * np.sqrt(total * share * (1 - share)) and total > 2:
            kept.append(name)
    return kept


def train_toxicity(texts: Iterable[tuple[str, int]], penalty: float = 0.02, rounds: int = 300) -> ToxicityModel:
    """Fits the model to (text, 0 or 1) pairs; with one class only, nothing is toxic."""
    texts = list(texts)
    y = np.array([label > 0 for _, label in texts], bool)
    if not y.any() or y.all():
        return ToxicityModel({}, -5.0)
    kept = _telling_features(texts, y)
    place = {name: i for i, name in enumerate(sorted(kept))}
    # One entry per weighted feature of a sentence; sentences without any are clean.
    entry_feature, entry_sentence, bag_of = array("q"), array("q"), array("q")
    for k, (text, _) in enumerate(texts):
        for sentence in SENTENCE_END.split(text.lower()):
            if known := sorted({place[f] for w in set(WORD.findall(sentence)) for f in features(w) & place.keys()}):
                entry_feature.extend(known)
                entry_sentence.extend([len(bag_of)] * len(known))
                bag_of.append(k)
    column, row, bag_of = (np.frombuffer(a, np.int64) if a else np.zeros(0, np.int64) for a in (entry_feature, entry_sentence, bag_of))

    weight, bias = np.zeros(len(place)), -2.0
    speed, bias_speed = np.full(len(place), 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.clip(np.bincount(row, weight[column], len(bag_of)) + bias, -30, 30)
        clean = np.exp(np.bincount(bag_of, -np.logaddexp(0, odds), len(y)))
        # A toxic bag pulls its sentences up in proportion to what is still unexplained.
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[bag_of] / (1 + np.exp(-odds))
        gradient, bias_gradient = np.bincount(column, slope[row], len(place)), slope.sum()
        speed += gradient**2
        bias_speed += bias_gradient**2
        step = 0.5 / np.sqrt(speed)
        weight -= step * gradient
        weight = np.sign(weight) * np.maximum(np.abs(weight) - step * penalty, 0)
        bias -= 0.5 * bias_gradient / np.sqrt(bias_speed)
    return ToxicityModel({name: float(weight[i]) for name, i in place.items() if weight[i]}, float(bias))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", limit: int = TRAINING_ROWS
) -> ToxicityModel:
    """Trains on at most ``limit`` labelled documents; see ``labelled_texts`` for odd labels."""
    return train_toxicity(labelled_texts(documents, labels, limit, id_col, text_col, label_col))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, score (0 to 1, higher is more toxic) and the most toxic sentence of every row.

    Null and empty texts score zero and, like texts without any weighted word, name no sentence.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [sent.value.score(x.as_py()) for x in batch["text"]]
            yield pa.record_batch([
                batch["id"], pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.string()),
            ], ["id", "score", "sentence"])

    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(run, f"id {kind}, score double, sentence string").withColumnRenamed("id", id_col)

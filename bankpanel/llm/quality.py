"""Text quality by a support vector machine on naive-Bayes-scaled n-gram indicators.

The tokens of a text are reduced to their shapes (letters, digits and punctuation, and
whether a token repeats the one before it), as poor pages differ in form rather than in
vocabulary.  Each shape n-gram that occurs is one feature, scaled by how much more often
it occurs in good than in poor training documents.  A linear model with hinge loss is
fitted to them by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.labelled import labelled_texts

# At most so many labelled documents train the model.
TRAINING_ROWS = 6_000
LONGEST_GRAM = 3
# N-grams of fewer training documents are left out.
LEAST_DOCUMENTS = 3
# Longer shapes count as several, so that n-grams come back in other texts.
_SHAPE_SIZE = 6
# Longer tokens are read in pieces, as text without white space is a single token.
_PIECE_SIZE = 64


@lru_cache(maxsize=1 << 17)
def shape(token: str) -> tuple[str, ...]:
    """``Word,`` gives ``Aa,`` and ``WORD!!`` gives ``A!!``; a long shape comes in parts."""
    kind = "A" if token.isupper() else "Aa" if token[:1].isupper() else "a"
    letters = re.sub(r"[^\W\d_]+", kind, token)
    whole = re.sub(r"\d+", "0", letters)
    return tuple(whole[i : i + _SHAPE_SIZE] for i in range(0, len(whole), _SHAPE_SIZE))


def grams(text: str | None) -> set[tuple[str, ...]]:
    """The distinct shape n-grams of a text."""
    tokens = (text or "").split()
    if max(map(len, tokens), default=0) > _PIECE_SIZE:
        tokens = [t[i : i + _PIECE_SIZE] for t in tokens for i in range(0, len(t), _PIECE_SIZE)]
    parts = list(map(shape, tokens))
    for i in [i for i, (a, b) in enumerate(zip(tokens, islice(tokens, 1, None)), 1) if a == b]:
        parts[i] = ("=",)
    shapes = list(chain.from_iterable(parts))
    found: set[tuple[str, ...]] = set(zip(shapes))
    for n in range(2, LONGEST_GRAM + 1):
        found.update(zip(*(islice(shapes, i, None) for i in range(n))))
    return found


@dataclass
class QualityModel:
    """Weights of shape n-grams, and the slope and offset that turn a margin into a probability."""

    weights: dict[tuple[str, ...], float]
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, text: str | None) -> float:
        known = self.weights.keys() & grams(text)
        # Summed in a fixed order, so that repeated texts score alike everywhere.
        return self.bias + sum(map(self.weights.__getitem__, sorted(known)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -30, 30))))


def train_quality(texts: Iterable[tuple[str, int]], cost: float = 0.1, rounds: int = 30) -> QualityModel:
    """Fits the model to (text, 0 or 1) pairs.

    With no pairs of one class, every text gets the known class with near certainty; with
    no pairs at all, one half.
    """
    found, labels = [], []
    for text, label in texts:
        found.append(grams(text))
        labels.append(label)
    y = np.where(np.array(labels, int) > 0, 1.0, -1.0)
    if len(set(y)) < 2:
        return QualityModel({}, 5 * float(y[0]) if len(y) else 0.0)
    seen = Counter(g for f in found for g in f)
    vocabulary = {g: i for i, g in enumerate(sorted(g for g, n in seen.items() if n >= LEAST_DOCUMENTS))}
    rows = [np.array(sorted(vocabulary[g] for g in f if g in vocabulary), int) for f in found]
    counts = np.ones((2, len(vocabulary)))
    for row, label in zip(rows, y):
        counts[int(label > 0), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    weight = _dual_descent(rows, ratio, y, cost, rounds)
    # Probabilities are fitted to margins of documents that the fit did not see.
    fold = np.arange(len(rows)) % 5 == 0
    part = _dual_descent([r for r, f in zip(rows, fold) if not f], ratio, y[~fold], cost, rounds)
    margins = np.array([part[r] @ ratio[r] + part[-1] for r, f in zip(rows, fold) if f])
    slope, offset = _probability(margins, y[fold] > 0)
    scaled = weight[:-1] * ratio
    return QualityModel({g: float(scaled[i]) for g, i in vocabulary.items() if scaled[i]}, float(weight[-1]), slope, offset)


def _dual_descent(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the scaled features and, last, the bias, for squared norm plus hinge loss."""
    weight, alpha = np.zeros(len(ratio) + 1), np.zeros(len(rows))
    norms = [float(ratio[r] @ ratio[r]) + 1 for r in rows]
    # Both classes weigh the same in total.
    share = np.where(y > 0, len(y) / (2 * (y > 0).sum() or 1), len(y) / (2 * (y < 0).sum() or 1))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            r = rows[i]
            gradient = y[i] * (weight[r] @ ratio[r] + weight[-1]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost * share[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weight[r] += step * ratio[r]
                weight[-1] += step
                alpha[i] = new
    return weight


def _probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through margins, by damped Newton steps."""
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - good) + 0.01 * (at - [1, 0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        at[0] = min(max(at[0], 0.05), 20)
    return float(at[0]), float(at[1])


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score (0 to 1, higher is better) of a text column; null scores as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score of every row; empty texts have no n-gram and get the model's bias."""
    return documents.select(id_col, quality_score(model, F.col(text_col)).alias("score"))


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", limit: int = TRAINING_ROWS
) -> QualityModel:
    """Trains on at most ``limit`` labelled documents; see ``labelled_texts`` for odd labels."""
    return train_quality(labelled_texts(documents, labels, limit, id_col, text_col, label_col))

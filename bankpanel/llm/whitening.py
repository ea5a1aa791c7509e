"""Whitening of embedding vectors along the directions in which they vary most.

Spark sums the moments of all distinct vectors: first their number and sums, then their
products after centring.  The leading eigenvectors of the covariance, found by slicing its
spectrum, are small and go to every task, which projects each vector on them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.array_sums import array_sums
from bankpanel.llm.spectrum import leading_eigenvectors
from bankpanel.llm.stored import stored

# Quantised components are held within this, so that their sums fit 64 bits.
LARGEST = 1 << 40
_ROWS = 4096


@dataclass
class Whitening:
    """The vectors' centre and leading directions; each direction divides by its standard deviation."""

    number: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.number) @ self.directions.T

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance from the centre, times the squared number of vectors, exact in whole numbers."""
        distance = self.number * vectors - self.sums
        # Wrapped arithmetic is right whenever the result itself fits.
        exact, near = (distance * distance).sum(1), ((self.number * vectors.astype(float) - self.sums) ** 2).sum(1)
        return np.where(near < 2.0**63, exact, np.iinfo(np.int64).max)


def _quantised(batches):
    """Each vector as whole numbers, in two bytes each where they fit and in eight otherwise."""
    for batch in batches:
        lists = batch["vector"]
        sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        whole = np.clip(np.floor(256 * values), -LARGEST, LARGEST).astype(np.int64)
        ends = np.cumsum(sizes).tolist()
        data = [v.astype("<i2").tobytes() if (np.abs(v) < 1 << 15).all() else v.tobytes() for v in (whole[a:b] for a, b in zip([0, *ends], ends))]
        yield pa.record_batch([batch["id"], pa.array(sizes, pa.int32()), pa.array(data, pa.binary())], ["id", "size", "x"])


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, places in the batch, vectors) of vectors that are alike in size, some thousand at a time."""
    groups, data = defaultdict(list), batch["x"].to_pylist()
    for i, (size, x) in enumerate(zip(batch["size"].to_pylist(), data)):
        groups[size, len(x)].append(i)
    for (size, length), places in groups.items():
        for start in range(0, len(places), _ROWS):
            part = places[start : start + _ROWS]
            whole = np.frombuffer(b"".join(data[i] for i in part), "<i2" if length == 2 * size else "<i8")
            yield size, np.array(part), whole.astype(np.int64).reshape(len(part), size)


def _moments(fit: DataFrame, moment: Callable[[int, np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """The sum of ``moment(size, vectors)`` over all vectors of each size."""
    return array_sums(fit, lambda batches: ((size, moment(size, x)) for batch in batches for size, _, x in _vectors(batch)), kind)


def fit_whitening(fit: DataFrame, components: int) -> tuple[dict[int, Whitening], dict[int, float]]:
    """The whitening of each size of vectors in ``fit`` (size and x, each distinct vector once), and its error.

    The error is the largest entry by which the covariance of the whitened vectors differs
    from the identity.
    """
    counts = _moments(fit, lambda size, x: np.r_[len(x), x.sum(0)], np.int64)
    centre = {size: (int(c[0]), c[1:]) for size, c in counts.items()}

    def products(size: int, x: np.ndarray) -> np.ndarray:
        number, sums = centre[size]
        centred = x - sums / number
        return centred.T @ centred

    models = {}
    for size, product in _moments(fit, products, np.float64).items():
        number, sums = centre[size]
        covariance = product.reshape(size, size) / number
        values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)
        models[size] = Whitening(number, sums, vectors / np.sqrt(values)[:, None], values / (np.trace(covariance) or 1))

    def spread(size: int, x: np.ndarray) -> np.ndarray:
        white = models[size].project(x)
        return white.T @ white

    errors = {}
    for size, total in _moments(fit, spread, np.float64).items():
        count = len(models[size].directions)
        errors[size] = float(np.abs(total.reshape(count, count) / models[size].number - np.eye(count)).max(initial=0.0))
    return models, errors


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the ``components`` directions of largest variance, each scaled to variance one.

    Components count as ``floor(256 * x)``.  The centre and the directions come from each
    distinct vector once.  Returns a row per vector and component: ``id_col``, component (from
    1, by falling variance), n (distinct vectors), deviation (squared distance from the centre
    times n², a whole number, held at the largest that fits), whitened, explained (the
    direction's share of all variance) and identity_error (how far the whitened vectors'
    covariance is from the identity).

    Null vectors and those with a null or non-finite component take no part.  Repeated rows
    keep theirs.  Vectors of different lengths are whitened apart.  There are only as many
    components as directions in which the vectors vary: none for a single distinct vector.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kind = usable.schema["id"].dataType.simpleString()
    whole = usable.mapInArrow(_quantised, f"id {kind}, size int, x binary")
    models, errors = fit_whitening(stored(whole.select("size", "x").distinct(), "vectors"), components)
    sent = vectors.sparkSession.sparkContext.broadcast(models)
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches):
        for batch in batches:
            for size, places, x in _vectors(batch):
                model = sent.value[size]
                count, rows = len(model.directions), len(places)
                if count:
                    yield pa.record_batch([
                        batch["id"].take(pa.array(np.repeat(places, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * count, model.number)), pa.array(np.repeat(model.deviation(x), count)), pa.array(model.project(x).ravel()),
                        pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * count, errors[size])),
                    ], names)

    found = whole.mapInArrow(run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return found.withColumnRenamed("id", id_col)

"""Whitening of embeddings: principal components scaled to unit variance.

The components are those of the distinct vectors.  Their covariance is never
built from all rows at once:

1. Each partition keeps the eigendecomposition of its vectors' scatter and
   updates it for every vector, centred on the running mean.  Such a change has
   rank one, so the new eigenvalues are the roots of a secular equation, one
   between every two old ones.  Directions that the vector doesn't touch, and
   all but one of those with equal eigenvalues, are deflated: they stay.
2. Spectra of partitions are combined in the same way, one rank-one update for
   each eigenvector and one for the distance of the means, ``FAN_IN`` at a time.
3. The directions found are exact but for rounding that many updates pile up.
   A last pass over the vectors computes their covariance within these
   directions (Rayleigh-Ritz), whose eigenvectors give the final components.

Entries are taken on a grid of 1/256, rounded down, so that sums are exact.
Vectors that are null or hold null or non-finite entries are left out, and so
are those whose length isn't the most common one.  Directions in which the
vectors don't vary have no component; without any, the result has no rows.
Rows that repeat an id or a vector are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialise

GRID = 256
COMPONENTS = 4
#: Spectra or sums that one task, or finally the driver, combines; each is as large as the dimension squared.
FAN_IN = 16
#: Relative size below which a change or a difference counts as none.
TINY = 1e-14


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - root)), one above each pole.

    Poles ascend and differ, weights are positive.  Every root is returned as
    the nearer pole and the distance from it, which keeps close roots exact.
    """
    upper = np.r_[poles[1:], poles[-1] + weights.sum()]
    middle = (poles + upper) / 2
    left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    base = np.where(left, poles, upper)
    low, high = np.where(left, 0.0, middle - upper), np.where(left, middle - poles, 0.0)
    high[-1] = upper[-1] - poles[-1]
    gaps = poles - base[:, None]  # each row: all poles as seen from one root's base
    below = np.tri(len(poles))
    own, next_ = poles - base, upper - base
    at = (low + high) / 2
    for _ in range(40):
        inverse = 1 / (gaps - at[:, None])
        inverse_below = inverse * below
        sum_below, slope_below = inverse_below @ weights, (inverse_below * inverse_below) @ weights
        value, slope_above = 1 + inverse @ weights, (inverse * inverse) @ weights - slope_below
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # As exact as sums of this size can be.
        done = np.abs(value) <= 1e-15 * len(poles) * (value - 2 * sum_below)
        if done.all():
            break
        # The root of a curve with the two poles around it that fits value and slopes on both sides.
        a, b = own - at, next_ - at
        p = (a + b) * value - a * b * (slope_below + slope_above)
        q, r = a * b * value, value - a * slope_below - b * slope_above
        root = np.sqrt(np.maximum(p * p - 4 * q * r, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p <= 0, (p - root) / (2 * r), 2 * q / (p + root))
        new = at + step
        at = np.where(done, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    return base, at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``change`` times its transpose is added."""
    z = change @ vectors
    total = z @ z
    if not total:
        return values, vectors
    size = values[-1] + total
    # Among equal eigenvalues any basis will do: turn it so that one direction takes the whole change.
    close = np.diff(values) <= TINY * size
    if close.any():
        vectors, starts = vectors.copy(), np.flatnonzero(~np.r_[False, close])
        for start, stop in zip(starts, np.r_[starts[1:], len(values)]):
            part = z[start:stop]
            length = np.sqrt(part @ part)
            if stop - start > 1 and length > 0:
                mirror = part.copy()
                mirror[-1] += np.copysign(length, part[-1])
                mirror /= np.sqrt(mirror @ mirror)
                block = vectors[:, start:stop]
                vectors[:, start:stop] = block - 2 * np.outer(block @ mirror, mirror)
                z[start:stop], z[stop - 1] = 0, -np.copysign(length, part[-1])
    live = np.flatnonzero(z * z > (TINY * TINY) * total)
    poles = values[live]
    base, offset = secular_roots(poles, z[live] ** 2)
    gaps = (poles - base[:, None]) - offset[:, None]  # row: root, column: pole
    # Weights for which the computed roots are exact keep the eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    ratio = -gaps / between.T
    ratio[np.diag_indices(len(live))] = np.abs(gaps.diagonal())
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z[live])
    turned = exact / gaps
    turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = base + offset, vectors[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and eigendecomposed scatter of a set of vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        self.absorb(Spectrum(1, vector, np.zeros(0), np.zeros((len(vector), 0))))

    def absorb(self, other: "Spectrum") -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        apart, n = other.mean - self.mean, self.n + other.n
        if self.n:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(self.n * other.n / n) * apart)
        self.mean = self.mean + apart * (other.n / n)
        self.n = n

    def numbers(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def of(cls, numbers: np.ndarray, size: int) -> "Spectrum":
        n, mean, values, vectors = np.split(numbers, [1, 1 + size, 1 + 2 * size])
        return cls(int(n[0]), mean, values, vectors.reshape(size, size))


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def combined(table: DataFrame, summary, combine) -> np.ndarray:
    """Numbers that sum up a whole table of vectors x.

    ``summary`` turns the batches of a partition into an array, or None if
    there are no rows; ``combine`` turns a list of such arrays into one.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = summary(batches)
        if numbers is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([numbers])],
                                             ["part", "numbers"])

    def together(lot: pa.Table) -> pa.Table:
        numbers = combine([p.values.to_numpy() for p in lot.sort_by("part")["numbers"]])
        return pa.table({"part": [lot["part"][0].as_py() // FAN_IN], "numbers": [numbers]})

    kind = "part: long, numbers: array<double>"
    parts = materialise(table.select("x").mapInArrow(summed, kind), "vector-sums")
    width = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while width > FAN_IN:
        parts = materialise(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(together, kind), "vector-sums")
        width = -(-width // FAN_IN)
    found = [np.array(row["numbers"]) for row in parts.orderBy("part").collect()]
    return combine(found) if found else None


def spectrum(table: DataFrame, size: int) -> Spectrum:
    """The eigendecomposed scatter of a table of distinct vectors x, vector by vector and partition by partition."""
    def summary(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        state = Spectrum.empty(size)
        for batch in batches:
            for vector in matrix(batch["x"], size).astype(float):
                state.add(vector)
        return state.numbers() if state.n else None

    def combine(parts: list[np.ndarray]) -> np.ndarray:
        state = Spectrum.of(parts[0], size)
        for part in parts[1:]:
            state.absorb(Spectrum.of(part, size))
        return state.numbers()

    return Spectrum.of(combined(table, summary, combine), size)


def covariance(table: DataFrame, sums: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors x, centred on sums / n, in the directions of ``basis``."""
    def summary(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            x = centred(matrix(batch["x"], len(sums)), sums, n) @ basis
            total = x.T @ x + (0 if total is None else total)
        return None if total is None else total.ravel()

    return combined(table, summary, sum).reshape(basis.shape[1], -1) / n


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """x - sums / n, rounded once where the whole numbers fit."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


@dataclass
class Whitening:
    """What whitening needs: exact sums of the distinct vectors, components as columns, their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float  # over all dimensions
    identity_error: float

    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def grid_vectors(table: DataFrame, embedding: str = "embedding") -> DataFrame:
    """Add x, the vector on the grid; rows with broken vectors are left out."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    doubles = F.col(embedding).cast("array<double>")
    return (table.where(F.col(embedding).isNotNull() & F.forall(doubles, entry) & (F.size(embedding) > 0))
            .withColumn("x", F.transform(doubles, lambda c: F.floor(GRID * c).cast("long"))))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors x of a table; None where nothing varies."""
    distinct = materialise(vectors.select("x").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return None
    size, n = common
    distinct = distinct.where(F.size("x") == size)
    sums = np.array([row[0] for row in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"))
                     .orderBy("pos").select("s").collect()], np.int64)
    basis = np.linalg.qr(spectrum(distinct, size).vectors)[0]
    values, turned = np.linalg.eigh(covariance(distinct, sums, n, basis))
    variance = values.sum()
    kept = np.flatnonzero(values > 1e-12 * max(variance, 0))[::-1][:components]
    if not len(kept):
        return None
    found = Whitening(n, sums, basis @ turned[:, kept], values[kept], variance, 0.0)
    found.identity_error = float(np.abs(covariance(distinct, sums, n, found.scaled()) - np.eye(len(kept))).max())
    return found


def whitened(x: Column, model: Whitening) -> Column:
    """For vectors x of the model's length: ``deviation``, the sum over dimensions of (n*x - sums)**2, and ``values``.

    A deviation of 2**63 or more is null.
    """
    scaled, size = model.scaled(), len(model.sums)

    @F.arrow_udf("struct<deviation: long, values: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        raw = matrix(vectors, size)
        far = np.abs(raw * float(model.n) - model.sums).max(initial=0) ** 2 * size
        apart = (raw if far < 2 ** 62 else raw.astype(object)) * model.n - model.sums
        deviation = [int(d) if d < 2 ** 63 else None for d in (apart * apart).sum(axis=1)]
        values = centred(raw, model.sums, model.n) @ scaled
        offsets = pa.array(np.arange(len(raw) + 1, dtype=np.int32) * values.shape[1])
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                                          ["deviation", "values"])

    return project(x)


def whiten(table: DataFrame, embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened values of all rows, one row for each component.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (on
    the grid, times n squared), whitened, explained (the component's part of
    the variance) and identity_error (how far the covariance of the whitened
    values is from the identity at most).
    """
    vectors = grid_vectors(table.select("vec_id", embedding), embedding)
    model = fit(vectors, components)
    if model is None:
        return table.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                                      "explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / model.variance)) for v in model.eigenvalues))
    return (vectors.where(F.size("x") == len(model.sums))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whitened(F.col("x"), model).alias("w"))
            .select("vec_id", "w.deviation", F.posexplode("w.values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))

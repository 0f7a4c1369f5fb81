"""Whitening of embeddings: principal components scaled to unit variance.

Entries become whole numbers in steps of 1/1024, so the sums and products that
Spark adds up are exact and do not depend on the order of rows or tasks. Only
sums per dimension and per pair of dimensions leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.eigen import largest_eigenpairs

STEPS = 1024
OFFSET = 100_000
# Entries of a block of vectors that are computed on at once.
BLOCK_ENTRIES = 4_000_000


@dataclass(frozen=True)
class Whitening:
    """What `fit` learns; `weights` has a column for each component."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: list[float]
    identity_error: float

    def transform(self, whole: np.ndarray) -> np.ndarray:
        """Whitened rows of whole-numbered vectors."""
        middle = np.rint(self.sums / self.n)
        return ((whole - middle) - (self.sums - self.n * middle) / self.n) @ self.weights


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` is there and has finite entries only."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(finite & (F.size("embedding") > 0))


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers (held in doubles); entries beyond 2^52 steps count as that."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
    return np.clip(np.floor(entries * STEPS), -2.0 ** 52, 2.0 ** 52) + OFFSET


def added_up(vectors: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that `compute` gives for a block of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, len(batch), max(1, BLOCK_ENTRIES // size)):
                block = batch.column(0).slice(start, max(1, BLOCK_ENTRIES // size))
                total = total + compute(whole_numbers(block, size))
        if np.ndim(total):
            row, column = np.indices(total.shape, dtype="i4")
            yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel())],
                                             ["row", "column", "value"])

    cells = vectors.select("embedding").mapInArrow(run, "row int, column int, value double").groupBy("row", "column").agg(
        F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((cells["row"].max() + 1, cells["column"].max() + 1))
    matrix[cells["row"], cells["column"]] = cells["value"]
    return matrix


def fit(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """The vectors that can be whitened, and the whitening learnt from all of them.

    Left out are rows without a vector, with a null, infinite or NaN entry, and
    with another number of entries than most have. Directions without variance
    are no components. With no vectors left there is no whitening.
    """
    found = usable(vectors)
    lengths = found.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return found, None
    size, n = lengths
    found = found.filter(F.size("embedding") == size)
    sums = added_up(found, size, lambda x: x.sum(axis=0, keepdims=True))[0]
    middle = np.rint(sums / n)
    products = added_up(found, size, lambda x: (x - middle).T @ (x - middle))
    shift = (sums - n * middle) / n
    covariance = products / n - np.outer(shift, shift)
    values, axes = largest_eigenpairs(covariance, components)
    varied = values > size * np.finfo(float).eps * np.trace(covariance)
    values, axes = values[varied], axes[:, varied]
    learnt = Whitening(n, sums, axes / np.sqrt(values), list(map(float, values / max(np.trace(covariance), 1e-300))), 0.0)
    if len(values):
        spread = added_up(found, size, lambda x: learnt.transform(x).T @ learnt.transform(x)) / n
        learnt = Whitening(n, sums, learnt.weights, learnt.explained, float(np.abs(spread - np.eye(len(values))).max()))
    return found, learnt


def whiten(vectors: DataFrame, learnt: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for vectors that `fit` returned.

    deviation is the sum over dimensions of (n * x - sum of all x)^2 for the
    whole numbers x, null if it does not fit a long.
    """
    size = len(learnt.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), max(1, BLOCK_ENTRIES // size)):
                part = batch.slice(start, max(1, BLOCK_ENTRIES // size))
                whole = whole_numbers(part.column(1), size)
                rough = ((learnt.n * whole - learnt.sums) ** 2).sum(axis=1)
                with np.errstate(over="ignore"):
                    exact = ((learnt.n * whole.astype("i8") - learnt.sums.astype("i8")) ** 2).sum(axis=1)
                new = learnt.transform(whole)
                ends = np.arange(len(part) + 1, dtype="i4") * new.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(exact, mask=rough > 9.2e18), pa.ListArray.from_arrays(pa.array(ends), pa.array(new.ravel()))],
                    ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector that `fit` keeps and each component, numbered from 1 by falling variance.

    explained is the component's share of the total variance, identity_error how
    far the covariance of all whitened values is from the identity.
    """
    found, learnt = fit(vectors, components)
    if learnt is None:
        learnt = Whitening(0, np.zeros(1), np.zeros((1, 0)), [], 0.0)
    shares = F.array(*map(F.lit, learnt.explained)) if learnt.explained else F.array(F.lit(0.0))
    return whiten(found, learnt).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(learnt.identity_error).alias("identity_error"))

"""Whitening of quantised embeddings by shifted CholeskyQR.

Forming a covariance squares the spread of a table's scales, so weak
components drown in rounding.  Here the centred rows are orthogonalised
instead.  Each pass over the rows sums their Gram matrix; its Cholesky factor R
makes the rows more orthogonal when they are solved against it.  A shift keeps
the first factorisation from failing.  The product of the factors has the
singular values and right singular vectors of the whole table.

The driver sees only matrices with one row and column per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import scratch_folder

#: Passes that orthogonalise the rows; the first one is shifted.
PASSES = 3
#: Components whose standard deviation is below this share of the largest are rounding, not variance.
NO_VARIANCE = 1e-12
ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one table: ``components`` holds one unit vector per row, strongest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that each component explains."""
        return (self.variances / self.total_variance).tolist()


def _scaled(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly: n times the centred rows."""
    if len(x) and n * max(abs(int(x.min())), abs(int(x.max())), 1) >= 2**62:
        x, sums = x.astype(object), sums.astype(object)
    return x * n - sums


def _solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """rows times the inverse of the upper triangular ``r``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def _matrices(batches: Iterator[pa.RecordBatch], column: str = "vector") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            yield batch, batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed_rows(partial: DataFrame, d: int) -> np.ndarray:
    """Add up matrices that each task gave as rows (line, part, cells); only the sum reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, cells in zip(batch["line"].to_pylist(), batch["cells"].to_pylist()):
                own = np.frombuffer(cells)
                total[line] = total[line] + own if line in total else own
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [v.tobytes() for v in total.values()], pa.binary())], ["line", "cells"])

    # sorted, so that a task that is run again adds in the same order
    dealt = partial.repartition("line").sortWithinPartitions("line", "part")
    out = np.zeros((d, d))
    for line, cells in dealt.select("line", "cells").mapInArrow(add, "line int, cells binary").collect():
        out[line] = np.frombuffer(cells)
    return out


def _gram(vectors: DataFrame, d: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of each prepared row with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for _, x in _matrices(batches):
            rows = prepare(x)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array(
            [line.tobytes() for line in total], pa.binary())], ["line", "cells"])

    partial = vectors.select("vector").mapInArrow(run, "line int, cells binary")
    return _summed_rows(partial.withColumn("part", F.spark_partition_id()), d)


def _root(gram: np.ndarray) -> np.ndarray:
    """A matrix R with R'R = gram, also where the rows don't vary in every direction."""
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


def fitted(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all rows of ``vectors`` (column vector: equally long arrays of whole numbers, no nulls).

    None for an empty table.  Fewer than ``components`` are returned if the
    vectors vary in fewer directions; equal vectors give none.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(range(x.shape[1]), pa.int32()), pa.array(
                np.full(x.shape[1], len(x))), pa.array(x.sum(axis=0))], ["dimension", "n", "total"])

    sums = vectors.select("vector").mapInArrow(totals, "dimension int, n long, total long")
    sums = sorted(sums.groupBy("dimension").agg(F.sum("n"), F.sum("total")).collect())
    if not sums:
        return None
    n, d, total = sums[0][1], len(sums), np.array([s[2] for s in sums])
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = _scaled(x, n, total).astype(float) / n
        for r in factors:
            rows = _solved(rows, r)
        return rows

    composed = np.eye(d)
    for step in range(PASSES):
        gram = _gram(vectors, d, orthogonalised)
        shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        if not shift:  # all vectors are equal
            return Whitening(n, total, np.zeros((0, d)), np.zeros(0), 0.0)
        if step == PASSES - 1:
            r = _root(gram)
        else:
            weakest = np.linalg.eigvalsh(gram)[0]
            r = np.linalg.cholesky(gram + (shift if step == 0 or weakest <= shift else 0) * np.eye(d)).T
            factors.append(r)
        composed = r @ composed
    _, deviations, directions = np.linalg.svd(composed)
    kept = int((deviations > NO_VARIANCE * deviations[0]).sum())
    strongest = directions[:min(kept, components)]
    signs = np.sign(strongest[range(len(strongest)), np.abs(strongest).argmax(axis=1)])
    variances = deviations**2 / n
    return Whitening(n, total, strongest * signs[:, None], variances[:len(strongest)], float(variances.sum()))


def _projected(x: np.ndarray, w: Whitening) -> np.ndarray:
    return _scaled(x, w.n, w.sums).astype(float) / w.n @ w.components.T / np.sqrt(w.variances)


def identity_error(vectors: DataFrame, w: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""
    k = len(w.components)
    return float(np.abs(_gram(vectors, k, lambda x: _projected(x, w)) / w.n - np.eye(k)).max()) if k else 0.0


def whitened(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening | None, DataFrame]:
    """Whiten ``vectors`` (vec_id, vector: array of whole numbers) and say with what.

    Vectors that are null, empty or hold a null are left out.  So are those
    whose length isn't the most frequent one (of equally frequent ones the
    largest).  Repeated rows count and are returned as often as they come.
    Returns three things:

    * vec_id, whitened (one value per component) and deviation, the exact sum
      over the dimensions of (n * x - sum of all x) squared;
    * the fitted whitening, None if no vector is left;
    * the vectors that it was fitted on.
    """
    spark = vectors.sparkSession
    path = scratch_folder(spark, "vectors")
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"),
                 F.size("vector").alias("length")).write.parquet(path)
    stored = spark.read.parquet(path)
    lengths = stored.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    stored = stored.where(F.col("length") == (lengths[0] if lengths else 0)).drop("length")
    w = fitted(stored, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            scaled = _scaled(x, w.n, w.sums)
            if x.shape[1] * float(np.abs(scaled).max())**2 >= 2**62:
                scaled = scaled.astype(object)
            values = _projected(x, w)
            ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            deviation = [str(v) for v in (scaled * scaled).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(ends, values.ravel()), pa.array(
                deviation)], ["vec_id", "whitened", "deviation"])

    rows = stored.mapInArrow(run, "vec_id long, whitened array<double>, deviation string")
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")), w, stored


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component (from 1) of ``whitened``, with how well the whitening did.

    Output: vec_id, component, n (vectors fitted on), deviation (null beyond
    64 bits), whitened, explained (share of the total variance) and
    identity_error.  No rows if nothing is left or nothing varies.
    """
    rows, w, stored = whitened(vectors, components)
    error = identity_error(stored, w) if w else None
    explained = F.array(*map(F.lit, w.explained if w else [])).cast("array<double>")
    rows = rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(w.n if w else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))

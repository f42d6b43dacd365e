"""Whitening embeddings by shifted Cholesky QR.

The rows to fit on are centred and made orthonormal in several passes.  Each
pass sums the small Gram matrix of the rows over the cluster, factors it by
Cholesky and divides the rows by the factor in a triangular solve; the first
one shifts the diagonal, so that badly scaled or dependent columns do no harm.
The product of the factors is the R of the whole table's QR decomposition, and
the singular vectors of R are the principal components.

The driver holds square matrices as wide as the vectors, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polylabel.llm.tables import keep_small, read_table

PASSES = 3
SCALE = 256
# A component this much smaller than the largest one is rounding residue.
RESIDUE = 1e-12


@dataclass
class Whitening:
    """``count`` fitted vectors with their ``sums`` per dimension; ``components``
    (columns, unit length) with their ``variances``, the largest first, each as
    its share of the whole variance in ``explained``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.count

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors along the components, each with variance one over the fitted vectors."""
        return self.centre(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums of ``(count * x - sum)^2``; None where a 64-bit number cannot hold one."""
        rough = (self.centre(vectors) * self.count) ** 2
        exact = ((self.count * vectors - self.sums) ** 2).sum(axis=1)  # right modulo 2^64
        return [int(e) if r < 2.0 ** 63 * (1 - 1e-9) else None for e, r in zip(exact, rough.sum(axis=1))]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _add_up(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], cell: str) -> np.ndarray:
    """Sum the matrices that ``part`` makes from blocks of vectors, over all blocks and tasks."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "cells"])

    cells = (fit.mapInArrow(parts, f"i int, cells array<{cell}>").select("i", F.posexplode("cells").alias("j", "cell"))
             .groupBy("i", "j").agg(F.sum("cell").alias("cell")).collect())  # as many as one matrix has
    matrix = np.zeros((1 + max(c.i for c in cells), 1 + max(c.j for c in cells)), np.int64 if cell == "bigint" else float)
    for c in cells:
        matrix[c.i, c.j] = c.cell
    return matrix


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``result @ factor = rows`` for an upper triangular factor, column by column."""
    result = np.empty(rows.shape)
    for j in range(rows.shape[1]):
        result[:, j] = (rows[:, j] - result[:, :j] @ factor[:j, j]) / factor[j, j]
    return result


def _cholesky(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """The upper triangular factor, with a shift above the Gram matrix's rounding error if asked or needed."""
    width = len(gram)
    shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # dependent columns
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` is as long as most are (of equally common lengths, the longest)."""
    size = F.size("vector")
    most = vectors.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.filter(size == (most["size"] if most else 0))


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame] | None:
    """Fit on each distinct ``vector`` (of whole numbers and equal length) once;
    returns the model and the distinct vectors.

    Copies count once, however many there are.  There may be fewer components
    than asked for where the vectors vary in fewer directions, and there is no
    model where they do not vary at all or the table is empty.
    """
    fit = keep_small(vectors.select("vector").distinct())
    count = fit.count()
    if count < 2:
        return None
    sums = _add_up(fit, lambda rows: rows.sum(axis=0, keepdims=True), "bigint")[0]
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = rows - sums / count
        for factor in factors:
            rows = divide(rows, factor)
        return rows.T @ rows

    whole = np.eye(len(sums))
    for step in range(PASSES):
        factor = _cholesky(_add_up(fit, gram, "double"), count, shifted=step == 0)
        factors.append(factor)
        whole = factor @ whole
    _, spread, directions = np.linalg.svd(whole)
    kept = int((spread[:components] > RESIDUE * spread[0]).sum())
    return Whitening(count, sums, directions[:kept].T, spread[:kept] ** 2 / count,
                     spread[:kept] ** 2 / (spread ** 2).sum()), fit


def identity_error(model: Whitening, fit: DataFrame) -> float:
    """How far the whitened vectors' covariance is from the identity, at most in any entry."""
    covariance = _add_up(fit, lambda rows: model.project(rows).T @ model.project(rows), "double") / model.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: every vector along the model's components.

    ``deviation`` is the exact sum over dimensions of ``(count * x - sum)^2``.
    Repeated rows each get their own; other columns are left out.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(model.deviations(rows), pa.int64()), pa.array(model.project(rows).tolist())],
                    ["vec_id", "deviation", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        project, f"vec_id {id_type}, deviation bigint, whitened array<double>")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: embeddings as whole numbers, ``floor(scale * entry)``.

    Embeddings that are null or have a null, infinite or undefined entry are left out.
    """
    entry = lambda c: c.cast("double")
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(entry(c)) == float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(F.lit(scale) * entry(c)).cast("bigint")).alias("vector"))


def whiten_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """A row for each usable vector of ``embeddings`` and each of its first whitened components."""
    vectors = usable_vectors(whole_vectors(read_table(spark, tables_dir, "embeddings")))
    fitted = fit_whitening(vectors, components)
    schema = "component int, n bigint, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], f"vec_id bigint, component int, n bigint, deviation bigint, "
                                         f"whitened double, explained double, identity_error double")
    model, fit = fitted
    error = identity_error(model, fit)
    facts = spark.createDataFrame([(k + 1, model.count, float(share), error) for k, share in enumerate(model.explained)], schema)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_nth", "whitened"))
    return rows.join(F.broadcast(facts), F.col("_nth") + 1 == F.col("component")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")

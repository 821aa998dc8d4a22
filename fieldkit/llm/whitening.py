"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the scatter of all vectors about their mean in whole numbers, which
is exact. The rest works on that one matrix: a Cholesky factorisation with
pivoting, then Jacobi rotations of the factor's columns until all are at right
angles. The columns' squared lengths are then the eigenvalues of the scatter and
their directions its eigenvectors, found without squaring the matrix again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import stored
from fieldkit.llm.vectors import complete, on_grid, read_embeddings, vector_blocks
from fieldkit.operators.moments import sum_of_products

#: Components are whole steps of 1 / STEPS, plus ORIGIN.
STEPS = 64
ORIGIN = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with component sums ``sums``; eigenvalues of their covariance and its unit eigenvectors, as columns."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers nearest to the mean."""
        return (2 * self.sums + self.count) // (2 * self.count)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """G with G Gᵀ = scatter: the largest remaining diagonal entry leads each column.

    Has one column per dimension that the vectors really span.
    """
    rest, columns = scatter.astype(np.float64).copy(), []
    limit = len(rest) * np.finfo(float).eps * max(np.diag(rest).max(initial=0), 0)
    for _ in range(len(rest)):
        pivot = int(np.diag(rest).argmax())
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.column_stack(columns) if columns else np.zeros((len(rest), 0))


def rotated(factor: np.ndarray) -> np.ndarray:
    """The factor's columns, rotated in pairs until every two are orthogonal.

    The pairs of one step don't overlap, so they turn together; a sweep meets every pair once.
    """
    columns = factor.copy()
    players = list(range(columns.shape[1])) + [-1] * (columns.shape[1] % 2)
    half = len(players) // 2
    for _ in range(60):
        largest = 0.0
        for _ in range(len(players) - 1):
            pairs = np.array([(a, b) for a, b in zip(players[:half], players[half:][::-1], strict=True) if min(a, b) >= 0], int).reshape(-1, 2)
            players = [players[0], players[-1], *players[1:-1]]
            left, right = columns[:, pairs[:, 0]], columns[:, pairs[:, 1]]
            a, b, c = (left * left).sum(axis=0), (right * right).sum(axis=0), (left * right).sum(axis=0)
            largest = max(largest, float((np.abs(c) / np.sqrt(a * b)).max(initial=0)))
            turn = np.where(c == 0, 0.0, c)
            ratio = (b - a) / np.where(turn == 0, 1.0, 2 * turn)
            tangent = np.where(turn == 0, 0.0, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)))
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, pairs[:, 0]] = cosine * (left - tangent * right)
            columns[:, pairs[:, 1]] = cosine * (tangent * left + right)
        if largest < 1e-15 * len(columns):
            break
    return columns


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of all rows of a table with one array column ``vector``; None without rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(1, np.int64)
        for _, values in vector_blocks(batches, "vector"):
            count, total = count + len(values), total + (on_grid(values, STEPS) + ORIGIN).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total) + 1), pa.int32()), pa.array([count, *total.tolist()])], ["cell", "total"])

    cells = vectors.mapInArrow(add, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toPandas()
    if cells.empty:
        return None
    count, sums = int(cells["total"][0]), cells["total"].to_numpy()[1:]
    start = Whitening(count, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = start.centre
    products = sum_of_products(vectors, lambda values: on_grid(values, STEPS) + ORIGIN - centre, whole=True).astype(object)
    # The mean isn't whole, so what is left of it comes off here, still exactly.
    left = (sums - count * centre).astype(object)
    scatter = ((count * products - np.outer(left, left)) / count**2).astype(np.float64)
    columns = rotated(pivoted_cholesky(scatter))
    values = (columns * columns).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return Whitening(count, sums, values[order], columns[:, order] / np.sqrt(values[order]), float(np.trace(scatter)))


def project(vectors: DataFrame, found: Whitening, components: int) -> DataFrame:
    """``vec_id, squares, shift, whitened`` per row: see :func:`whiten` for how the first two make the deviation."""
    centre, left = found.centre, found.sums - found.count * found.centre
    scaled = found.directions[:, :components] / np.sqrt(found.values[:components])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, values in vector_blocks(batches, "vector"):
            near = on_grid(values, STEPS) + ORIGIN - centre
            whitened = (near - left / found.count) @ scaled
            ids = table.column("vec_id").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((near * near).sum(axis=1)), pa.array(near @ left), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["vec_id", "squares", "shift", "whitened"],
            )

    return vectors.mapInArrow(apply, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, squares long, shift long, whitened array<double>")


def distance_from_identity(rows: DataFrame, count: int, size: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    means = rows.select(F.posexplode("whitened")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").toPandas()["mean"].to_numpy()
    covariance = sum_of_products(rows.select("whitened"), lambda values: values - means) / count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    Components are numbered from 1 by falling variance; ``explained`` is their share
    of the total. ``deviation`` is the exact squared distance of a vector from the
    mean, times n², as a decimal. Vectors that are null, empty or not finite are left
    out, repeated rows each count. There are fewer components if the vectors span
    fewer dimensions, and no rows if they are all equal or the table is empty.
    """
    vectors = embeddings.where(complete(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    found = fit(vectors.select("vector"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if found is None or not len(found.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    size = min(components, len(found.values))
    rows = stored(project(vectors, found, size), "whitened")
    error = distance_from_identity(rows, found.count, size)
    n, left = F.lit(found.count).cast("decimal(19,0)"), found.sums - found.count * found.centre
    # With x = centre + v and sums = n * centre + left: |n x - sums|² = n² |v|² - 2 n v·left + |left|².
    deviation = n * (n * F.col("squares") - 2 * F.col("shift")) + F.lit(sum(int(v) ** 2 for v in left)).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(v / found.trace)) for v in found.values[:size]])
    return rows.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened components of every stored embedding."""
    return whiten(read_embeddings(spark, sf_dir)).withColumn("deviation", F.col("deviation").cast("long"))

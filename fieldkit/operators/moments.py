"""Sums over whole vectors: one pass for all pairs of components instead of one aggregate per pair.

Every task reduces its rows to one square matrix. Spark adds these up by cell, so
the driver receives one matrix, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows multiplied at once inside a task.
BLOCK_ROWS = 8192
#: Whole numbers up to this size are exact in double precision.
EXACT = 1 << 53


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """Record batches put together, so that each table but the last has at least ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column without null rows as a matrix; null components become NaN."""
    values = column.combine_chunks()
    lengths = set(values.value_lengths().unique().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(lengths)}")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows``, exact for whole numbers, which fast floating-point products allow in short blocks."""
    if rows.dtype != np.int64:
        return rows.T @ rows
    largest = int(np.abs(rows).max(initial=1)) or 1
    step = EXACT // largest**2
    if step < 1:
        return rows.T @ rows
    total = np.zeros((rows.shape[1],) * 2, np.int64)
    for lo in range(0, len(rows), step):
        part = rows[lo : lo + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def sum_of_products(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray | None:
    """Sum of v vᵀ over all rows of a table with one array column; None for an empty table.

    ``prepare`` gets a matrix of rows and returns the rows to multiply, centred as
    needed: doubles or, with ``whole``, 64-bit integers, whose sums are exact while they fit.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in blocks(batches):
            found = products(prepare(matrix(block.column(0))))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "cells"])

    parts = vectors.mapInArrow(partial, f"row int, cells array<{'long' if whole else 'double'}>")
    cells = parts.select("row", F.posexplode("cells").alias("column", "cell"))
    sums = cells.groupBy("row", "column").agg(F.sum("cell").alias("total")).toPandas()
    if sums.empty:
        return None
    found = np.zeros((int(sums["row"].max()) + 1,) * 2, np.int64 if whole else np.float64)
    found[sums["row"], sums["column"]] = sums["total"]
    return found

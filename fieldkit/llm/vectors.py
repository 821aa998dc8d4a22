"""Embedding rows as matrices of whole numbers, shared by the operators on vectors.

A vector takes part if it has components and all of them are finite. All
vectors of a table have the same length; a different one raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators.moments import blocks, matrix

#: Largest size of a component on its grid; beyond it, components count as this size, so that squares fit in 64 bits.
LARGEST = 1 << 26


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet")


def complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def on_grid(values: np.ndarray, steps: int) -> np.ndarray:
    """Components in whole steps of 1 / ``steps``, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * steps), -LARGEST, LARGEST).astype(np.int64)


def vector_blocks(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of many rows, each with its column ``vector`` as a matrix."""
    for table in blocks(batches):
        yield table, matrix(table.column(vector))

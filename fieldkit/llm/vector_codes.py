"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its
own, fitted to all parts by repeated assignment and averaging. Equal parts are
counted once. The distinct parts of a position, sorted, are a trie over their
components: a depth-first walk carries the distances to all entries, so parts
with a common beginning share the work for it. At a leaf, the nearest entry is
known, and the part joins that entry's sum with its count as weight.

Everything is in whole numbers, so results are the same on any partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import BROADCAST_KEYS, stored
from fieldkit.llm.vectors import complete, on_grid, read_embeddings, vector_blocks
from fieldkit.operators.moments import blocks

#: Added to components so that they sort as unsigned numbers.
SHIFT = 1 << 31
#: Nodes of the trie that are visited together.
SIBLINGS = 4096


@dataclass(frozen=True)
class Codebook:
    """``parts`` codebooks of ``entries`` entries, fitted in ``rounds`` rounds on a grid of 1 / ``steps``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    steps: int = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and the squared distance to it, for distinct parts in lexicographic order.

    A node of the trie is a range of rows with equal components up to a depth. The
    walk takes up to ``SIBLINGS`` nodes of one depth at a time and finishes what is
    below them before their neighbours. Ties go to the lower entry.
    """
    count, depths = parts.shape
    chosen, error = np.zeros(count, np.int64), np.zeros(count, np.int64)
    # Rows, the node each row belongs to, the nodes' distances to all entries so far, and their depth.
    todo = [(np.arange(count), np.zeros(count, np.int64), np.zeros((1, len(entries)), np.int64), 0)] if count else []
    while todo:
        rows, node, reached, depth = todo.pop()
        values = parts[rows, depth]
        new = np.append(True, (values[1:] != values[:-1]) | (node[1:] != node[:-1]))
        starts = np.flatnonzero(new)
        distances = reached[node[starts]] + (values[starts][:, None] - entries[:, depth]) ** 2
        single = np.diff(np.append(starts, len(rows))) == 1
        leaves, total = rows[starts[single]], distances[single]
        for at in range(depth + 1, depths):
            total += (parts[leaves, at][:, None] - entries[:, at]) ** 2
        best = total.argmin(axis=1)
        chosen[leaves], error[leaves] = best, total[np.arange(len(best)), best]
        child = np.cumsum(new) - 1
        shared = ~single[child]
        rows, child, distances = rows[shared], (np.cumsum(~single) - 1)[child[shared]], distances[~single]
        for lo in range(0, len(distances), SIBLINGS):
            first, end = np.searchsorted(child, [lo, lo + SIBLINGS])
            todo.append((rows[first:end], child[first:end] - lo, distances[lo : lo + SIBLINGS], depth + 1))
    return chosen, error


def distinct_parts(vectors: DataFrame, book: Codebook) -> DataFrame:
    """``position, part, vectors``: every different part with its number of vectors, stored in lexicographic order.

    A part is binary: its components as big-endian numbers, shifted to be positive, so that bytes sort as numbers do.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in vector_blocks(batches, "vector"):
            for position, part in enumerate(np.split(on_grid(values, book.steps) + SHIFT, book.parts, axis=1)):
                width, data = 4 * part.shape[1], pa.py_buffer(part.astype(">u4").tobytes())
                rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(part), [None, data])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), position, np.int32)), rows.cast(pa.binary())], ["position", "part"])

    counted = vectors.select("vector").mapInArrow(cut, "position int, part binary").groupBy("position", "part").agg(F.count(F.lit(1)).alias("vectors"))
    return stored(counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "vector-parts")


def averaged(parts: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the average, rounded down, of the parts nearest to it.

    An entry without parts stays. The driver receives one sum per component of the codebooks.
    """
    positions, count, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column of an entry counts its vectors, the others sum their components.
        total = np.zeros((positions, count, width + 1), np.int64)
        for table in blocks(batches):
            values = np.frombuffer(b"".join(table.column("part").to_pylist()), ">u4").reshape(-1, width).astype(np.int64) - SHIFT
            position, weight = table.column("position").to_numpy(), table.column("vectors").to_numpy()
            for at in np.unique(position).tolist():
                rows = position == at
                chosen, _ = nearest(values[rows], entries[at])
                np.add.at(total[at], chosen, np.column_stack([values[rows], np.ones(rows.sum(), np.int64)]) * weight[rows, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = parts.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(positions * count * (width + 1), np.int64)
    total[cells["cell"]] = cells["total"]
    total = total.reshape(positions, count, width + 1)
    used = total[:, :, -1:]
    return np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), entries)


def learn_codebooks(vectors: DataFrame, book: Codebook) -> np.ndarray:
    """Entries by part position, entry and component. They start as the parts of the vectors with the smallest ``vec_id``."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(book.entries).select("vector").collect()
    if not first:
        return np.zeros((book.parts, 0, 0), np.int64)
    grid = on_grid(np.array([r["vector"] for r in first]), book.steps)
    entries = np.stack(np.split(grid, book.parts, axis=1))
    parts = distinct_parts(vectors, book)
    for _ in range(book.rounds):
        entries = averaged(parts, entries)
    return entries


def encode(vectors: DataFrame, entries: np.ndarray, book: Codebook) -> DataFrame:
    """``vec_id, label, code, error`` per vector: two hex digits per part, and the squared distance to the entries."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, values in vector_blocks(batches, "vector"):
            codes, error = np.zeros((len(values), book.parts), np.uint8), np.zeros(len(values), np.int64)
            for at, part in enumerate(np.split(on_grid(values, book.steps), book.parts, axis=1)):
                order = np.lexsort(part.T[::-1])
                new = np.append(True, (part[order][1:] != part[order][:-1]).any(axis=1))
                chosen, distance = nearest(part[order][new], entries[at])
                leaf = np.cumsum(new) - 1
                codes[order, at] = chosen[leaf]
                error[order] += distance[leaf]
            columns = [*table.select(["vec_id", "label"]).combine_chunks().to_batches()[0].columns, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(embeddings: DataFrame, book: Codebook | None = None) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` per complete vector of ``vec_id, embedding, label``.

    ``label_error`` sums the errors of all vectors with the same label; null is a
    label too. Vectors that are null, empty or not finite are left out. Repeated
    rows each count. With fewer vectors than entries, codebooks are shorter; an
    empty table gives no rows. The length of vectors must be a multiple of ``parts``.
    """
    book = book or Codebook()
    vectors = embeddings.where(complete(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"), "label")
    entries = learn_codebooks(vectors, book)
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(vectors, entries, book), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    if labels.count() <= BROADCAST_KEYS:
        labels = F.broadcast(labels)
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every stored embedding."""
    return compress(read_embeddings(spark, sf_dir))

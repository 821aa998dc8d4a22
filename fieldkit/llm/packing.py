"""Best-fit packing of documents into training sequences.

Each sequence offers three capacities: tokens, documents, and attention cost
(the sum of squared piece lengths). Pieces are placed in order of falling
length, each into the open sequence whose remaining capacities have the
smallest weighted norm once the piece is in, provided every capacity holds.

Pieces of equal length are interchangeable, so the plan is made from the number
of pieces per length: at most one row per possible length, whatever the size of
the corpus. The plan says which run of same-length pieces goes to which run of
sequences, and every piece finds its place by its rank among its equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.llm.common import BROADCAST_KEYS, read_documents, stored, texts_of
from fieldkit.llm.vocabulary import WordEncoder, tokenizer_file

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, place long"
PLAN = "length long, first long, last long, sequence long, sequences long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. By default only its tokens bind: no set of pieces that
    fits into ``tokens`` has more documents or a higher attention cost than allowed."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def encode_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id, text``; null text is empty), stored.

    A document is its token ids and ``end_id``; only documents longer than
    ``length`` are cut, and only their last piece may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. ``part`` and ``place`` number the
    pieces of one length within the task that made them.
    """
    definition = Path(tokenizer_path).read_text()
    end, step = end_id.to_bytes(4, "little"), 4 * length

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition)
        part = TaskContext.get().partitionId()
        placed = np.zeros(length + 1, np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[lo : lo + 500].itertuples(index=False):
                    ids = encoder.encode(text) + end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        cut = ids[at : at + step]
                        size = len(cut) // 4
                        rows.append((doc_id, piece, at // 4, size, cut, part, placed[size]))
                        placed[size] += 1
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "part", "place"])
                yield made.astype({"doc_id": "Int64"})

    return stored(texts_of(docs).mapInPandas(encode, PIECES), "pieces")


def best_fit(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; rows of ``length, first, last, sequence, sequences, offset``.

    Pieces ``first`` to ``last`` (exclusive) of that length go round-robin to
    ``sequences`` sequences from ``sequence`` on, starting at ``offset``. Alike
    sequences are kept as one row of ``state``, and each length splits at most two
    rows, so the plan stays within a few rows per length.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    scale = np.array(capacity.weights) / full
    state = np.zeros((0, 5), np.int64)  # first sequence, number of sequences, remaining capacities
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        done, total = 0, counts[length]
        while done < total:
            fits = np.flatnonzero((state[:, 2:] >= need).all(axis=1))
            if len(fits):
                at = fits[np.argmin((((state[fits, 2:] - need) * scale) ** 2).sum(axis=1))]
            else:
                opened = -(-(total - done) // int((full // need).min()))
                state = np.vstack([state, [sequences, opened, *full]])
                sequences += opened
                at = len(state) - 1
            first, count, *left = state[at].tolist()
            each = int((np.array(left) // need).min())
            whole = min(count, (total - done) // each)
            used = capacity.tokens - left[0]
            changed = []
            if whole:
                plan.append((length, done, done + whole * each, first, whole, used))
                changed.append([first, whole, *(np.array(left) - each * need)])
                done += whole * each
            if whole < count and done < total:
                rest = total - done
                plan.append((length, done, total, first + whole, 1, used))
                changed.append([first + whole, 1, *(np.array(left) - rest * need)])
                whole, done = whole + 1, total
            if whole < count:
                changed.append([first + whole, count - whole, *left])
            state = np.vstack([np.delete(state, at, axis=0), changed])
        state = state[state[:, 2] > 0]
    return plan


def pack(pieces: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, gapless from 0.

    ``pieces`` comes from :func:`encode_pieces`, with any of its columns dropped
    but ``length, part, place``. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    per_part = stored(pieces.groupBy("length", "part").agg((F.max("place") + 1).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity or Capacity()), PLAN)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    starts = F.broadcast(starts) if per_part.count() <= BROADCAST_KEYS else starts
    ranked = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    run = F.broadcast(plan.withColumnRenamed("length", "run_length"))
    here = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(run, here).select(
        *[c for c in pieces.columns if c not in ("part", "place")],
        (F.col("sequence") + nth % F.col("sequences")).alias("sequence_id"),
        (F.col("offset") + F.col("length") * F.floor(nth / F.col("sequences"))).alias("offset"),
    )


def training_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` as packed token pieces: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Rows without a ``doc_id`` are packed too; a null or empty text is a piece with only the end id.
    """
    capacity = Capacity()
    return pack(encode_pieces(docs, tokenizer_path, capacity.tokens), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their place in sequences of 2048 tokens."""
    pieces = encode_pieces(read_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "place")
    return pack(checked)

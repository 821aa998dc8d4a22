"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.session import stored

#: A table of keys is broadcast up to this many rows; beyond it the join shuffles.
BROADCAST_KEYS = 500_000

#: Documents that Spark hands to a Python worker at once.
BATCH_ROWS = 500


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting how many rows Spark hands to Python at once in this session.

    Documents are long: the default of 10,000 rows would hold tens of megabytes of
    text several times over, in the executor and in its Python workers.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return df


def texts_of(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``more`` and ``text`` of documents for a Python step; null text becomes empty."""
    return short_batches(docs).select("doc_id", *more, F.coalesce("text", F.lit("")).alias("text"))


def rows_with_key(df: DataFrame, key: Column, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one-column table ``wanted`` (or, with ``left_anti``, is not).

    ``wanted`` is broadcast while it is small (counted, not guessed), so the rows
    of ``df`` stay where they are; a longer table is joined by a shuffle. A key
    may be a struct, whose null fields equal each other.
    """
    wanted = wanted.select(F.col(wanted.columns[0]).alias("__wanted_key"))
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return df.withColumn("__wanted_key", key).join(wanted, "__wanted_key", how).drop("__wanted_key")


def grouped_frames(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups, one at a time, from batches sorted by ``keys``, which hold no nulls.

    Holds one group at a time, where ``applyInPandas`` pays a fixed cost per group.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[keys]
        starts = (values != values.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        if held and not (values.iloc[0] == held[-1][keys].iloc[-1]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        bounds = [*starts, len(batch)]
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.iloc[lo:hi]
            if hi < len(batch):
                yield pd.concat([*held, part], ignore_index=True)
                held = []
            else:
                held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)

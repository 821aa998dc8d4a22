"""Quality rules: text statistics and lines that many documents of a host repeat.

Lines are normalised and hashed, and each line is counted once per distinct
document of its host. Lines found on too many documents are boilerplate; a
document that would lose most of its words with them is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents, stored, texts_of

WORD = re.compile("[^\x20\x09-\x0d]+")
DIGITS = re.compile(r"\d+")
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATISTICS = (
    "doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, line_keys array<long>, line_words array<int>"
)


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate on more than ``share`` of a host's documents and at least ``documents``
    of them. A document is depleted when fewer than ``left`` of its words remain without such lines."""

    share: float = 0.01
    documents: int = 10
    left: float = 0.3


def hashed(text: str) -> int:
    """Signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def normal_line(line: str) -> str:
    """Lower case, every run of digits as one 0, single spaces."""
    return " ".join(WORD.findall(DIGITS.sub("0", line.lower())))


def repeated_words(words: list[str]) -> int:
    """Words inside eight-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 2 * WINDOW - WINDOW + 1:
        return 0
    seen: dict[str, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint64, len(words))
    mixed = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    for step, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F), (4, 0xE7037ED1A0B428DB)):
        mixed = mixed[:-step] * np.uint64(factor) + mixed[step:]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    maybe = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    windows = {i: tuple(words[i : i + WINDOW]) for i in maybe}
    times = Counter(windows.values())
    covered = np.zeros(len(words) + 1, np.int64)
    for i, window in windows.items():
        if times[window] > 1:
            covered[i] += 1
            covered[i + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: str) -> tuple:
    """Word count, characters in words, symbols, repeated lines, repeated words; then the hash and words of each distinct line."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    by_line: dict[int, int] = {}
    for line in lines:
        normal = normal_line(line)
        key = hashed(normal)
        by_line[key] = by_line.get(key, 0) + normal.count(" ") + 1
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        list(by_line), list(by_line.values()),
    )


def statistics(docs: DataFrame, host: Column) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; null text is empty), with a row number, stored."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        for batch in batches:
            rows = [(i, h, hashed(t), *text_statistics(t)) for i, h, t in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    texts = texts_of(docs, host.cast("string").alias("host"))
    return stored(texts.mapInPandas(measure, STATISTICS).withColumn("row", F.monotonically_increasing_id()), "text-statistics")


def common_lines(measured: DataFrame, limits: LineLimits) -> DataFrame:
    """Boilerplate lines as ``host, line``, stored. Documents with the same text count as one document."""
    texts = measured.select("host", "text_key", "line_keys").dropDuplicates(["host", "text_key"])
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    found = (
        texts.select("host", F.explode("line_keys").alias("line"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= limits.documents)
    )
    often = found.alias("f").join(hosts.alias("h"), F.col("f.host").eqNullSafe(F.col("h.host")))
    return stored(often.where(F.col("documents") > limits.share * F.col("host_documents")).select("f.host", "line"), "common-lines")


def judge(docs: DataFrame, host: Column, limits: LineLimits | None = None) -> DataFrame:
    """Statistics and verdict per row of ``docs``: also ``common_lines``, the hashes to remove.

    ``base_failed`` holds for texts under 20 words, or with more than 30% of
    their words in repeated windows. ``kept`` is false for those and for depleted
    documents. Null texts are empty and fail; a null host is a host of its own.
    """
    limits = limits or LineLimits()
    measured = statistics(docs, host)
    common = common_lines(measured, limits)
    lines = measured.select("row", F.coalesce("host", F.lit("\x00")).alias("host"), F.explode(F.arrays_zip("line_keys", "line_words")).alias("l"))
    lines = lines.select("row", "host", F.col("l.line_keys").alias("line"), F.col("l.line_words").alias("words"))
    lost = (
        lines.join(common.withColumn("host", F.coalesce("host", F.lit("\x00"))), ["host", "line"])
        .groupBy("row").agg(F.sum("words").alias("lost_words"), F.collect_list("line").alias("common_lines"))
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost_words", F.lit(0))
    return (
        measured.drop("line_keys", "line_words", "text_key")
        .join(lost, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= limits.left * F.col("n_words")))
        .drop("row")
    )


def without_lines(text: Column, line_hashes: Column) -> Column:
    """The text without the lines whose hashes are listed in ``common_lines`` of :func:`judge`."""

    @F.pandas_udf("string")
    def strip(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        rows = []
        for value, drop in zip(texts, hashes, strict=True):
            gone = set() if drop is None else set(drop)
            keep = value if value is None or not gone else "\n".join(x for x in value.split("\n") if hashed(normal_line(x)) not in gone)
            rows.append(keep)
        return pd.Series(rows, dtype=object)

    return strip(text, line_hashes)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept; a document's source is its host."""
    judged = judge(read_documents(spark, sf_dir), F.col("source"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*columns, F.coalesce("lost_words", F.lit(0)).alias("common_line_words"))

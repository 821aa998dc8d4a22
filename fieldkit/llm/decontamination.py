"""Benchmark passages inside training documents, found by winnowing.

A passage counts from ten words on. Each window of ten words has one
fingerprint: the smallest hash of its five six-word grams. Two texts that share a
window share its fingerprint, so joining fingerprints finds every passage of that
length, wherever it stands. Around each shared fingerprint the hit is then
extended to the whole windows that it stands for, which must be equal too.

Benchmark items of fewer than ten words are one window each, and such a window is
its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import BROADCAST_KEYS, read_documents, rows_with_key, stored, texts_of

#: Letters A to Z become lower case; ASCII characters other than letters and digits become blanks.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))
#: A random number for each byte of a word.
BYTE_VALUES = np.random.default_rng(12).integers(0, 1 << 64, 256, np.uint64)
#: Bytes hashed at once, and the rest of the last word.
BLOCK_BYTES = 1 << 19
#: Bits of the filter that lets a task skip fingerprints no benchmark item has: always 1 MB.
FILTER_BITS = 1 << 23


@dataclass(frozen=True)
class Winnowing:
    """Passages count from ``passage`` words on; fingerprints are hashes of ``gram`` words."""

    passage: int = 10
    gram: int = 6


@cache
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 to the 64th, and their inverses."""
    base = 0x9E3779B97F4A7C15
    steps = np.full((2, length), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of words of each text.

    A word's hash sums random numbers for its bytes, each times a power for its
    place, so running sums over the bytes give the hashes of all words at once.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = b" ".join([b"", *encoded, b""]).translate(TO_WORDS)
    hashes, starts, lo = [], [], 0
    while lo < len(data) - 1:
        hi = data.find(b" ", min(lo + BLOCK_BYTES, len(data) - 1))
        block = np.frombuffer(data, np.uint8, hi - lo + 1, lo)
        edges = np.flatnonzero((block[1:] == 32) != (block[:-1] == 32)) + 1
        up, down = powers(1 << max(len(block) - 1, BLOCK_BYTES).bit_length())
        sums = np.cumsum(BYTE_VALUES[block] * up[: len(block)])
        hashes.append((sums[edges[1::2] - 1] - sums[edges[::2] - 1]) * down[edges[::2]])
        starts.append(edges[::2] + lo)
        lo = hi
    begins = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    counts = np.diff(np.searchsorted(np.concatenate([*starts, np.zeros(0, np.int64)]), begins))
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), counts


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row."""
    count = max(len(codes) - size + 1, 0)
    mixed = np.full(count, size, np.uint64)
    for at in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def windows(codes: np.ndarray, size: int, rule: Winnowing) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and hash of every window of ``size`` words."""
    whole = grams(codes, size)
    if size < rule.passage:
        return whole, whole
    small = grams(codes, rule.gram)
    least = small[: len(whole)].copy()
    for at in range(1, size - rule.gram + 1):
        np.minimum(least, small[at : at + len(whole)], out=least)
    return least, whole


def lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    """``values`` as one list for each of ``count`` owners, whose numbers ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), pa.array(values))


def benchmark_windows(benchmark: DataFrame, rule: Winnowing) -> DataFrame:
    """``size, fingerprint, window, items``: each different window of the benchmark with its items, stored."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = word_hashes(batch.column("text").to_pylist())
            for i, (end, count) in enumerate(zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True)):
                if count:
                    size = min(count, rule.passage)
                    prints, whole = windows(codes[end - count : end], size, rule)
                    ids = batch.column("item").take(pa.array([i] * len(whole)))
                    sizes = pa.array(np.full(len(whole), size, np.int32))
                    yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(prints.view(np.int64)), pa.array(whole.view(np.int64))], ["item", "size", "fingerprint", "window"])

    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(cut, "item string, size int, fingerprint long, window long")
    return stored(rows.groupBy("size", "fingerprint", "window").agg(F.collect_set("item").alias("items")), "benchmark-windows")


def fingerprint_filter(known: DataFrame) -> np.ndarray:
    """One bit per possible place of a fingerprint, set where the benchmark has one. Its size is fixed."""
    place = F.pmod("fingerprint", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = known.groupBy(F.floor(place / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    found, rows = np.zeros(FILTER_BITS // 64, np.int64), words.toPandas()
    found[rows["at"]] = rows["bits"]
    return found.view(np.uint64)


def candidates(docs: DataFrame, known: DataFrame, rule: Winnowing) -> DataFrame:
    """``row, doc_id, n_words`` and the windows that may be in the benchmark, as lists; stored."""
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())
    maybe = fingerprint_filter(known)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = word_hashes(batch.column("text").to_pylist())
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            found = [(np.zeros(0, np.int64),) * 4]
            for size in sizes:
                prints, whole = windows(codes, size, rule)
                place = prints % np.uint64(FILTER_BITS)
                at = np.flatnonzero(maybe[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                at = at[at + size <= ends[owner[at]]]
                found.append((at, np.full(len(at), size), prints[at].view(np.int64), whole[at].view(np.int64)))
            at, size, prints, whole = (np.concatenate(column) for column in zip(*found, strict=True))
            order = np.argsort(at, kind="stable")
            at, by = at[order], owner[at[order]]
            columns = [at - (ends - counts)[by], size[order], prints[order], whole[order]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *(lists(column, by, len(counts)) for column in columns)],
                ["doc_id", "n_words", "start", "size", "fingerprint", "window"],
            )

    arrays = ", ".join(f"{name} array<long>" for name in ("start", "size", "fingerprint", "window"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(texts_of(docs).mapInArrow(search, f"doc_id {kind}, n_words long, {arrays}").withColumn("row", F.monotonically_increasing_id()), "candidate-windows")


def covered(spans: Column) -> Column:
    """Number of words inside ``(start, end)`` spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(span["end"], done["end"]).alias("end"), (done["words"] + fresh).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["words"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, rule: Winnowing | None = None) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` per row of ``docs`` (``doc_id, text``).

    ``n_hit`` counts the words inside passages of the benchmark (``item_id, text``),
    ``items`` lists the items that these belong to, as sorted strings. Null and empty
    texts have no words and are never hit; an empty benchmark hits nothing. Repeated
    items count once. Items without an id hit words but aren't listed.
    """
    rule = rule or Winnowing()
    known = benchmark_windows(benchmark, rule)
    texts = candidates(docs, known, rule)
    spots = texts.select("row", F.explode(F.arrays_zip("start", "size", "fingerprint", "window")).alias("w")).select("row", "w.*")
    if (known.agg(F.sum(F.size("items") + 1)).first()[0] or 0) <= BROADCAST_KEYS:
        known = F.broadcast(known)
    hits = spots.join(known.withColumn("size", F.col("size").cast("long")), ["size", "fingerprint", "window"])
    found = hits.groupBy("row").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("spans"), F.collect_set("items").alias("items")
    )
    found = found.select("row", covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    none = F.array().cast("array<string>")
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, rule: Winnowing | None = None) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    hit = stored(benchmark_hits(docs, benchmark, rule).where("n_hit > 0").select("doc_id").distinct(), "hit-documents")
    return rows_with_key(docs, F.col("doc_id"), hit, "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every stored document that stand in benchmark passages, and the items these come from."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = benchmark_hits(read_documents(spark, sf_dir), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Near-duplicate documents: a similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. Candidates come from a forest of prefix tries over
MinHash signatures: documents under one trie node share a prefix of their
signature in that tree. Prefixes are matched at the greatest length and
shortened until the expected share of true links found reaches the target.

Documents that meet under a node are gathered into families, and inside a
family every pair is compared exactly. Large families are cut into blocks, and
each task compares two blocks, so neither a task nor the output grows with the
square of a family: tasks return the number of links of each document and one
edge per document to its group, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import grouped_frames, read_documents, rows_with_key, stored, texts_of

#: Documents of a family that one block holds.
BLOCK = 512
#: Shingles compared at once inside a task.
TERMS = 8192
#: Word hashes that a task remembers.
MAX_WORDS = 150_000


@dataclass(frozen=True)
class Forest:
    """``trees`` tries over signature prefixes of at most ``depth`` values.

    Candidates whose signatures suggest a similarity below ``doubtful`` don't join
    a family, which keeps unrelated documents with one common passage apart.
    """

    similarity: float = 0.8
    shingle: int = 5
    trees: int = 24
    depth: int = 12
    recall: float = 0.999
    doubtful: float = 0.4

    def expected_recall(self, length: int) -> float:
        """Chance that two documents at the similarity limit share a prefix of this length in some tree."""
        return 1 - (1 - self.similarity**length) ** self.trees

    def prefix_length(self) -> int:
        length = self.depth
        while length > 1 and self.expected_recall(length) < self.recall:
            length -= 1
        return length


class Shingler:
    """Sets of hashed word shingles. Words are lower-cased and split at white space;
    a text shorter than one shingle is a single shingle, a text without words has none."""

    def __init__(self, size: int):
        self.size = size
        self.words: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.words
        if len(known) > MAX_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - self.size + 1)
        mixed = np.full(count, len(words) if len(words) < self.size else self.size, np.uint64)
        for at in range(min(self.size, len(words))):
            mixed = (mixed ^ codes[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def set_key(shingles: np.ndarray) -> bytes:
    """128-bit digest of a shingle set; documents with equal sets are copies here."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id, set_key, prefixes, sketch`` per document, stored.

    ``prefixes`` holds one key per tree, ``sketch`` one bit of each of 128
    signature values, from which the similarity of two documents is estimated.
    """
    length = forest.prefix_length()
    values = max(128, forest.trees * length)
    random = np.random.default_rng(20)
    factor = random.integers(0, 1 << 32, (values, 1), np.uint32) | np.uint32(1)
    shift = random.integers(0, 1 << 32, (values, 1), np.uint32)

    def minima(shingles: np.ndarray) -> np.ndarray:
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        found = np.full(values, 0xFFFFFFFF, np.uint32)
        for lo in range(0, len(small), 2048):
            mixed = factor * small[lo : lo + 2048]
            mixed ^= mixed >> np.uint32(15)
            mixed *= factor
            mixed += shift
            np.minimum(found, mixed.min(axis=1), out=found)
        return found

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(forest.shingle)
        trees = np.arange(1, forest.trees + 1, dtype=np.uint64)
        for batch in batches:
            keys, found = [], np.zeros((len(batch), values), np.uint32)
            for i, text in enumerate(batch["text"]):
                shingles = shingler(text)
                keys.append(set_key(shingles))
                found[i] = minima(shingles)
            mixed = np.repeat(trees[None, :], len(batch), axis=0)
            for at in range(length):
                mixed = (mixed ^ found[:, at : forest.trees * length : length]) * np.uint64(0xBF58476D1CE4E5B9)
                mixed ^= mixed >> np.uint64(31)
            bits = np.packbits((found[:, :128] & np.uint32(1)).astype(bool), axis=1)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "set_key": keys,
                    "prefixes": list(mixed.view(np.int64)),
                    "sketch": list(np.ascontiguousarray(bits).view(np.int64)),
                }
            )

    texts = texts_of(docs).where("doc_id is not null")
    return stored(texts.mapInPandas(sign, "doc_id long, set_key binary, prefixes array<long>, sketch array<long>"), "signatures")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``a, b`` edges as ``node, component``: the smallest node in reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller ones. The number
    of rounds grows with the logarithm of the longest path.
    """
    before = None
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def families(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Nodes that may be similar to others, as ``node, component``."""
    places = nodes.select("node", "sketch", F.explode("prefixes").alias("prefix"))
    shared = stored(places.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("prefix"), "shared-prefixes")
    met = stored(rows_with_key(places, F.col("prefix"), shared), "prefix-members")
    leaders = stored(
        met.groupBy("prefix").agg(F.min(F.struct(F.xxhash64("node", "prefix").alias("order"), "node", "sketch")).alias("leader")),
        "prefix-leaders",
    )
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("leader.sketch")[i])) for i in range(2))
    likely = 1 - 2 * differing / 128 >= forest.doubtful
    return components(met.join(leaders, "prefix").where(likely).select(F.col("node").alias("a"), F.col("leader.node").alias("b")))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared members of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, term, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    frequent = np.flatnonzero(times > 1)
    number = np.full(len(times), -1)
    number[frequent] = np.arange(len(frequent))
    term = number[term]
    owner, term = owner[term >= 0], term[term >= 0]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, len(frequent), TERMS):
        first, last = np.searchsorted(term, [lo, lo + TERMS])
        has = np.zeros((len(sets), min(TERMS, len(frequent) - lo)), np.float32)
        has[owner[first:last], term[first:last] - lo] = 1
        found += has @ has.T
    return found


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two different sets have at least this Jaccard similarity."""
    common = common_counts(sets).astype(np.float64)
    sizes = np.array([len(s) for s in sets], np.float64)
    total = sizes[:, None] + sizes[None, :] - common
    found = common >= similarity * total - 1e-9
    np.fill_diagonal(found, False)
    return found


def smallest_in_reach(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node the smallest node connected to it by ``links``."""
    label = nodes.copy()
    rows, columns = np.nonzero(links)
    while True:
        now = label.copy()
        np.minimum.at(now, rows, label[columns])
        if (now == label).all():
            return label
        label = now


def compare_families(docs: DataFrame, nodes: DataFrame, family: DataFrame, forest: Forest) -> DataFrame:
    """Exact comparison inside families: ``node, links, group`` rows, one or more per node.

    ``links`` counts documents, so a copy group on the other side counts with its size.
    """
    sizes = family.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = nodes.select("node", "set_key", "keep_id", "copies").join(family, "node").join(sizes, "component")
    placed = stored(placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "families")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(forest.shingle)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                sets = [shingler(text) for text in batch["text"].iloc[lo : lo + 1000]]
                yield pd.DataFrame({"set_key": map(set_key, sets), "shingles": [s.view(np.int64) for s in sets]})

    sets = rows_with_key(texts_of(docs), F.col("doc_id"), placed.select("keep_id")).select("text").mapInPandas(
        shingles, "set_key binary, shingles array<long>"
    )
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = placed.select("component", "node", "set_key", "copies", "block", others.alias("other")).select(
        F.concat_ws("-", "component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "node", "set_key", "copies", "block", (F.col("block") == F.col("other")).alias("inner_task"),
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in grouped_frames(batches, ["task"]):
            group = group.drop_duplicates("node")
            links = linked([np.asarray(s) for s in group["shingles"]], forest.similarity)
            if not group["inner_task"].iloc[0]:
                block = group["block"].to_numpy()
                links &= block[:, None] != block[None, :]
            nodes = group["node"].to_numpy()
            yield pd.DataFrame({"node": nodes, "links": links @ group["copies"].to_numpy(), "group": smallest_in_reach(links, nodes)})

    ordered = tasks.join(sets, "set_key").repartition("task").sortWithinPartitions("task")
    return stored(ordered.mapInPandas(compare, "node long, links long, group long"), "links")


def near_duplicates(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the largest ``doc_id`` among the documents connected by links,
    ``n_links`` the number of other documents at least as similar as the limit, and
    ``n_copies`` how many of these have the same shingle set. A null text is empty;
    texts without words are copies of each other. A row without a ``doc_id`` can't
    be linked: it comes back with null ``class_id`` and no links. An empty table
    gives no rows.
    """
    forest = forest or Forest()
    marks = signatures(docs, forest)
    nodes = stored(
        marks.groupBy("set_key")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"), F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    found = compare_families(docs, nodes, families(nodes, forest), forest)
    groups = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.select("node", "set_key", "keep_id", "copies").join(links, "node", "left").join(groups, "node", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "node")), "set-groups")
    classes = joined.groupBy("component").agg(F.max("keep_id").alias("class_id"))
    sets = stored(
        joined.join(classes, "component").select(
            "set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies")
        ),
        "set-classes",
    )
    named = marks.select("doc_id", "set_key").join(sets, "set_key").drop("set_key")
    none = F.lit(None).cast("long")
    unnamed = docs.where("doc_id is null").select(none.alias("doc_id"), none.alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(0).cast("long").alias("n_copies"))
    return named.unionByName(unnamed)


def without_near_copies(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """``docs`` with one document of each class: the one with the largest ``doc_id``. Rows without a ``doc_id`` stay."""
    gone = stored(near_duplicates(docs, forest).where("doc_id != class_id").select("doc_id").distinct(), "near-copies")
    return rows_with_key(docs, F.col("doc_id"), gone, "left_anti")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_documents(spark, sf_dir))

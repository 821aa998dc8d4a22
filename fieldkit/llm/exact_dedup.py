"""Exact deduplication of documents on retained streaming state.

Documents pass through a Structured Streaming aggregation keyed by the SHA-256
digest of their normalised text. Its state lives in RocksDB, on disk, and
never expires: per digest it keeps how many documents arrived, the largest
document id and where that document is stored. A digest seen more than once is
a hit; the texts of all hits are then compared byte for byte, so two different
texts under one digest are never merged.
"""

from __future__ import annotations

from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents, rows_with_key, stored
from fieldkit.session import scratch_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this, every partition of the state reserves 4 MB on disk before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z and leave every other character; null is empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def retain_digests(arrivals: DataFrame, checkpoint: str) -> None:
    """Add a stream of ``digest, doc_id, locator`` rows to the state kept in ``checkpoint``.

    Processes what is available and returns. Calling it again with the same
    checkpoint and a source that has grown adds only the new rows, and a batch
    that was cut short is redone without counting its rows twice.
    """
    seen = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    with _disk_backed_state(arrivals.sparkSession):
        query = (
            seen.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def retained_digests(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state as rows: ``digest, keep_id, keep_locator, group_size``."""
    with _disk_backed_state(spark):
        state = spark.read.format("statestore").load(checkpoint)
    keep, size = (F.col(f"value.`{name}`") for name in state.schema["value"].dataType.names)
    return state.select(
        F.col("key.digest").alias("digest"),
        keep["doc_id"].alias("keep_id"),
        keep["locator"].alias("keep_locator"),
        size.alias("group_size"),
    )


def deduplicate(docs: DataFrame, digest=sha256_hex) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest, keep_locator``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when identical after lower-casing A-Z; of equal texts the row with the
    largest ``doc_id`` stays. A null text counts as empty. A null ``doc_id``
    ranks below every other, so such a row stays only where no copy has an id.
    Rows repeated with the same id and text all carry the same verdict; see
    :func:`keep_first_copies` for a table without them. An empty table gives no
    rows. ``digest`` maps a normalised text column to its digest.
    """
    spark = docs.sparkSession
    normal = ascii_lower(F.col("text"))
    prints = stored(
        docs.select("doc_id", digest(normal).alias("digest"), F.input_file_name().alias("locator")), "fingerprints"
    )
    checkpoint = scratch_path(spark, "llm", "digest-state")
    source = prints.inputFiles()
    if not source:
        return prints.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"), "digest", F.col("locator").alias("keep_locator"),
        )
    folder = source[0].rpartition("/")[0]
    retain_digests(spark.readStream.schema(prints.schema).parquet(folder), checkpoint)
    seen = stored(retained_digests(spark, checkpoint), "digests")

    hits = seen.where("group_size > 1").select("digest")
    texts = (
        rows_with_key(docs.select("doc_id", "text"), digest(normal), hits)
        .groupBy(digest(normal).alias("digest"), normal.alias("normal_text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    clashing = stored(
        texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "clashes"
    )
    verdicts = prints.select("doc_id", "digest").join(seen, "digest")
    if not clashing.isEmpty():
        split = rows_with_key(texts, F.col("digest"), clashing)
        members = rows_with_key(
            docs.select("doc_id", digest(normal).alias("digest"), normal.alias("normal_text")), F.col("digest"), clashing
        )
        exact = members.join(split, ["digest", "normal_text"]).select(
            "digest", "doc_id", "keep_id", F.lit(None).cast("string").alias("keep_locator"), "group_size"
        )
        verdicts = verdicts.join(clashing, "digest", "left_anti").unionByName(exact)
    return verdicts.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "keep_locator"
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, with all its columns; see :func:`deduplicate` for which row stays.

    Rows repeated with the same id and text are reduced to one of them.
    """
    # Stored before they are grouped, so that the join can split a text that very many rows share.
    joined = stored(deduplicate(docs).select("doc_id", "digest", "kept"), "verdict-rows")
    verdicts = stored(joined.groupBy("doc_id", "digest", "kept").agg(F.count(F.lit(1)).alias("rows")), "verdicts")
    named = F.struct("doc_id", "digest").alias("named")
    gone, repeated = verdicts.where("not kept").select(named), verdicts.where("kept and rows > 1").select(named)
    key = F.struct("doc_id", sha256_hex(ascii_lower(F.col("text"))).alias("digest"))
    kept = rows_with_key(docs, key, gone.unionByName(repeated), "left_anti")
    if repeated.isEmpty():
        return kept
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    once = rows_with_key(docs, key, repeated).groupBy(key).agg(F.first(row).alias("row")).select("row.*")
    return kept.unionByName(once)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each group stays, and the group's size."""
    found = deduplicate(read_documents(spark, sf_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))

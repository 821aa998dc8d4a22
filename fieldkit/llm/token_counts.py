"""Token totals per source, language and tokenizer version, maintained from changes.

A batch of changes is reduced to signed differences per group and committed
under its batch id. Totals are the sum of all committed differences, so adding,
removing or recounting documents never reads the documents counted before, and
a batch delivered twice counts once.
"""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents
from fieldkit.llm.vocabulary import byte_encoding, tokenizer_file
from fieldkit.session import scratch_path

GROUP = ["source", "lang", "tokenizer_version"]
SCHEMA = "source string, lang string, tokenizer_version string, documents long, tokens long"


def token_count(text: Column, ranks_path: str) -> Column:
    """Number of byte-level BPE tokens of a text; null counts as empty."""
    ranks = Path(ranks_path).read_bytes()

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encode = byte_encoding(ranks).encode_ordinary
        return pd.Series([len(encode(t)) for t in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def inserted(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The change rows that add every document of ``docs`` (``text, source, lang``)."""
    return docs.select(
        "source",
        "lang",
        F.lit(Path(ranks_path).stem).alias("tokenizer_version"),
        F.lit("insert").alias("change"),
        token_count(F.col("text"), ranks_path).alias("n_tokens"),
        F.lit(None).cast("long").alias("previous_tokens"),
    )


def signed_totals(changes: DataFrame) -> DataFrame:
    """Differences per group from change rows.

    ``change`` is ``insert`` (adds ``n_tokens``), ``delete`` (takes ``n_tokens``
    away) or ``revise`` (replaces ``previous_tokens`` by ``n_tokens``). A document
    that moves to another group is a delete and an insert. Any other value of
    ``change`` fails the batch. Null counts are zero; a null source, language or
    version is a group of its own.
    """
    count = F.coalesce("n_tokens", F.lit(0))
    known = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    sign = F.coalesce(known, F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    tokens = F.when(F.col("change") == "revise", count - F.coalesce("previous_tokens", F.lit(0))).otherwise(sign * count)
    return changes.groupBy(*GROUP).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


class TokenRollup:
    """Committed differences below one folder.

    ``commits/<batch id>`` names the batch's folder of differences. Creating that
    file is the commit: it fails where the file exists, so of two attempts at one
    batch the first counts and the other is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Apply one batch of changes; False if this batch id was committed before."""
        fs, marker = self._fs(f"{self.path}/commits/{batch_id}")
        if fs.exists(marker):
            return False
        folder = f"differences/{batch_id}-{uuid.uuid4().hex}"
        signed_totals(changes).coalesce(1).write.parquet(f"{self.path}/{folder}")
        return self._create(f"{self.path}/commits/{batch_id}", {"folder": folder})

    def _create(self, path: str, content: dict) -> bool:
        """Create a small file in one step: written aside, then renamed, which fails where the name is taken."""
        fs, target = self._fs(path)
        _, aside = self._fs(f"{self.path}/pending/{uuid.uuid4().hex}")
        out = fs.create(aside, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        fs.mkdirs(target.getParent())
        return not fs.exists(target) and bool(fs.rename(aside, target))

    def _contents(self, folder: str) -> dict[str, dict]:
        fs, where = self._fs(f"{self.path}/{folder}")
        if not fs.exists(where):
            return {}
        files = self.spark.read.option("wholetext", True).text(f"{self.path}/{folder}")
        rows = files.select(F.input_file_name().alias("name"), "value").collect()
        return {row["name"].rpartition("/")[2]: json.loads(row["value"]) for row in rows}

    def _sum(self, commits: dict[str, dict]) -> tuple[DataFrame, set[str]]:
        """Totals of what was merged before and of ``commits``, and the ids of all batches in them."""
        merged = self._contents("merged")
        newest = merged[max(merged, key=int)] if merged else {"folder": None, "batches": []}
        covered = set(newest["batches"])
        folders = [c["folder"] for batch, c in commits.items() if batch not in covered]
        paths = [f"{self.path}/{f}" for f in [newest["folder"], *folders] if f]
        if not paths:
            return self.spark.createDataFrame([], SCHEMA), covered
        differences = self.spark.read.schema(SCHEMA).parquet(*paths)
        sums = differences.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0"), covered | set(commits)

    def totals(self) -> DataFrame:
        """Current totals; groups whose documents were all removed are left out."""
        return self._sum(self._contents("commits"))[0]

    def merge(self) -> None:
        """Sum what is committed into one folder, so reading totals stays cheap after many batches.

        Batches committed meanwhile are not in the sum and stay listed on their own.
        """
        sums, batches = self._sum(self._contents("commits"))
        folder = f"differences/merged-{uuid.uuid4().hex}"
        sums.coalesce(1).write.parquet(f"{self.path}/{folder}")
        self._create(f"{self.path}/merged/{len(self._contents('merged'))}", {"folder": folder, "batches": sorted(batches)})


def corpus_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all documents."""
    rollup = TokenRollup(spark, scratch_path(spark, "llm", "token-totals"))
    rollup.commit(0, inserted(read_documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken")))
    return rollup.totals()

"""Readers and writers for stored tables.

Inputs are read with declared schemas (never inferred). Parquet is the default
format; ``.csv`` paths are read as headered, quoted CSV. Outputs are Parquet
folders written through Spark's committer, so a folder without ``_SUCCESS``
never looks complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldkit.sources.schemas import SCHEMAS


def csv_scan(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Headered CSV with double-quote escaping and a declared schema.

    ``multiline`` lets quoted fields span lines; it stops Spark from splitting
    files, so it is off unless the data needs it.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing an earlier one."""
    df.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one input with its declared schema; the format follows the suffix."""
    if path.lower().endswith(".csv"):
        return csv_scan(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named input table ``{root}/{name}.parquet`` with its declared schema."""
    return read_input(spark, f"{root.rstrip('/')}/{name}.parquet", SCHEMAS[name])


def table_overwrite(df: DataFrame, path: str) -> None:
    """Store ``df`` as a Parquet table at ``path``, replacing the previous version whole."""
    df.write.mode("overwrite").parquet(path)


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored table written by :func:`table_overwrite`."""
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_status(spark: SparkSession, path: str):
    """Hadoop FileStatus of one file (length, modification time)."""
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete_copies(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Sub-folders of ``folder`` whose write finished (they hold ``marker``)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            child = status.getPath().toString()
            if path_exists(spark, f"{child}/{marker}"):
                found.append(child)
    return sorted(found)


def cached_scan(spark: SparkSession, copy_folder: str, load: Callable[[], DataFrame]) -> DataFrame:
    """Read the saved copy below ``copy_folder``; if none is complete, save one first.

    Only a missing copy triggers ``load``: a copy that exists but fails to read
    raises. Each save goes to a new sub-folder, and Spark writes ``_SUCCESS``
    last, so an interrupted save is never taken for a complete copy. The copy
    holds exactly the loaded rows and columns; no row number is added.
    """
    copies = complete_copies(spark, copy_folder)
    if not copies:
        target = f"{copy_folder.rstrip('/')}/copy-{uuid.uuid4().hex}"
        load().write.mode("errorifexists").parquet(target)
        copies = [target]
    return spark.read.parquet(copies[0])

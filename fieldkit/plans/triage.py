"""Message triage queries: label decoding, the clean message table and its summaries.

Each query function takes (spark, data_folder) and reads the ``messages`` and
``categories`` tables found there. The ``run_*`` jobs are the batch entry
points that read given paths and write stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import labels as L
from fieldkit.session import stored
from fieldkit.sources.schemas import CATEGORIES, MESSAGES
from fieldkit.sources.tables import read_input, read_table, table_overwrite, table_scan

MESSAGE_COLUMNS = ["id", "message", "original", "genre"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    messages = read_table(spark, root, "messages")
    categories = read_table(spark, root, "categories")
    return messages, categories, L.label_names(categories)


def clean_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The clean message rows (with a ``values`` array) and the label names."""
    messages, categories, names = _inputs(spark, root)
    return L.clean_messages(messages, categories, names), names


def usable_documents(spark: SparkSession, root: str) -> DataFrame:
    """(id, message) of the clean rows that training keeps, the rows of ``training_set``.

    Which labels training keeps changes only the label map, never the rows, so
    the documents need no label sums.
    """
    clean, names = clean_rows(spark, root)
    return L.usable_rows(clean, names).select("id", "message")


def training_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Usable rows with the kept labels, and the kept names in label order.

    The usable rows are stored: the label sums and the result both read them, and
    the clean-table join then runs once.
    """
    clean, names = clean_rows(spark, root)
    usable = stored(L.usable_rows(clean, names).select("id", "message", "values"), "usable")
    return L.keep_positive_labels(usable, names)


# ---------------------------------------------------------------- queries


def category_label_names(spark: SparkSession, root: str) -> DataFrame:
    return L.label_names_frame(read_table(spark, root, "categories"))


def category_flags_long(spark: SparkSession, root: str) -> DataFrame:
    categories = read_table(spark, root, "categories")
    names = L.label_names(categories)
    return L.flags_long(L.valid_label_rows(categories, names), names)


def category_decode_errors(spark: SparkSession, root: str) -> DataFrame:
    categories = read_table(spark, root, "categories")
    return L.decode_errors(categories, L.label_names(categories))


def message_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    categories = read_table(spark, root, "categories")
    names = L.label_names(categories)
    return L.label_conflicts(L.valid_label_rows(categories, names), names)


def message_etl(spark: SparkSession, root: str) -> DataFrame:
    clean, names = clean_rows(spark, root)
    return L.with_label_map(clean, names)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    rows, kept = training_rows(spark, root)
    return L.with_label_map(rows, kept)


def empty_labels(spark: SparkSession, root: str) -> DataFrame:
    clean, names = clean_rows(spark, root)
    return L.empty_labels(clean, names, spark)


def corpus_overview(spark: SparkSession, root: str) -> DataFrame:
    clean, names = clean_rows(spark, root)
    return L.corpus_overview(clean, names)


def label_display_names(spark: SparkSession, root: str) -> DataFrame:
    return L.display_names(L.label_names_frame(read_table(spark, root, "categories")))


def label_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of labels positive on the same clean message (value 1), with how many messages carry both."""
    clean, names = clean_rows(spark, root)
    return L.label_cooccurrence(clean, names)


def frequent_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of labels that at least 0.5% of the training rows carry, and how far that exceeds chance."""
    return L.frequent_label_sets(*training_rows(spark, root))


def label_prevalence(spark: SparkSession, root: str) -> DataFrame:
    rows, kept = training_rows(spark, root)
    return L.label_prevalence(rows, kept)


# ---------------------------------------------------------------- batch jobs


def run_message_etl(
    spark: SparkSession,
    messages_path: str,
    categories_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> list[str]:
    """Build and store the clean message table; returns the label names.

    Reads both inputs with declared schemas, writes invalid label rows with
    their reason to ``quarantine_path`` (when given), and writes the clean
    table with one int column per label, in label order. A rerun replaces both
    outputs whole.
    """
    messages = read_input(spark, messages_path, MESSAGES)
    categories = read_input(spark, categories_path, CATEGORIES)
    names = L.label_names(categories)
    if quarantine_path:
        table_overwrite(L.decode_errors(categories, names), quarantine_path)
    table_overwrite(L.wide_labels(L.clean_messages(messages, categories, names), names), output_path)
    return names


def stored_clean_rows(spark: SparkSession, clean_path: str) -> tuple[DataFrame, list[str]]:
    """Read a stored clean table back into (rows with ``values``, label names).

    Label columns are the ones after the four message columns, in stored order.
    """
    table = table_scan(spark, clean_path)
    names = [c for c in table.columns if c not in MESSAGE_COLUMNS]
    rows = table.select(*MESSAGE_COLUMNS, F.array(*[F.col(f"`{n}`").cast("int") for n in names]).alias("values"))
    return rows, names


def load_training_set(spark: SparkSession, clean_path: str, related: str = "related") -> tuple[DataFrame, list[str]]:
    """Training rows from the stored clean table, and the kept label names in order."""
    rows, names = stored_clean_rows(spark, clean_path)
    return L.training_rows(rows, names, related)

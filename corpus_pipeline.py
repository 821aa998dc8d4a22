"""The corpus pipeline: from stored documents to packed training sequences.

Every stage takes the documents its predecessor kept, and its result is written
before the next stage reads it. All stages but the last return the columns they
were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldkit.llm import exact_dedup, language, ngram_join, packing, pii
from fieldkit.llm.common import read_documents, stored
from fieldkit.llm.vocabulary import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, or all with letters if none is labelled."""
    return language.with_known_language(docs, language.learn_languages(docs))


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.without_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by the name of their kind."""
    return pii.without_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their place in sequences of 2048 tokens."""
    return packing.training_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", first_copies),
    ("ngram_jaccard_join", distinct_documents),
    ("personal_data", without_personal_data),
    ("best_fit_packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Text feature queries over the training documents (one per distinct training id).

The lemma lexicon and exception list are the ``noun_lexicon`` and
``noun_exceptions`` tables of the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.text import serving_tokens
from fieldkit.operators import labels
from fieldkit.operators import text as T
from fieldkit.operators.indexing import ordered_index
from fieldkit.plans.triage import training_rows, usable_documents
from fieldkit.session import work_root
from fieldkit.sources.tables import read_table

NGRAM_MAX = 2
TOP_TERMS = 20


def lexicon_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "noun_lexicon"), read_table(spark, root, "noun_exceptions")


def training_documents(spark: SparkSession, root: str) -> DataFrame:
    """(id, message) rows of the training set, checkpointed once per query.

    The text jobs below read these rows several times (token rows, document
    count); the checkpoint keeps them from re-running the clean-table join.
    """
    work_root(spark)
    return usable_documents(spark, root).checkpoint(eager=True)


def _lemmas(spark: SparkSession, root: str, docs: DataFrame, by_document: bool = False) -> DataFrame:
    # Token rows feed both the distinct-token lemma job and the positional join.
    tokens = T.document_tokens(docs).checkpoint(eager=True)
    lexicon, exceptions = lexicon_tables(spark, root)
    # The lemmas are written before the join, so that adaptive execution can split a frequent token's rows.
    changed = T.lemmatize(tokens, lexicon, exceptions).where("lemma != token").checkpoint(eager=True)
    lemmas = T.lemma_tokens(tokens, T.for_join(changed))
    return T.by_document(lemmas, tokens.count()) if by_document else lemmas


def _grams(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    docs = docs if docs is not None else training_documents(spark, root)
    return T.ngrams(_lemmas(spark, root, docs, by_document=True), NGRAM_MAX)


def message_tokens(spark: SparkSession, root: str) -> DataFrame:
    return T.document_tokens(usable_documents(spark, root))


def token_lemmas(spark: SparkSession, root: str) -> DataFrame:
    lexicon, exceptions = lexicon_tables(spark, root)
    return T.lemmatize(T.document_tokens(training_documents(spark, root)), lexicon, exceptions)


def message_lemma_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _lemmas(spark, root, training_documents(spark, root))


def message_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return _grams(spark, root)


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    grams = _grams(spark, root).select(F.col("ngram").alias("term"))
    return ordered_index(grams, "term", "term_index")


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.term_counts(_grams(spark, root))


def _counts_and_frequencies(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    docs = training_documents(spark, root)
    n_docs = T.document_ids(docs).count()
    counts = T.term_counts(_grams(spark, root, docs))
    return counts, T.document_frequency(counts, n_docs), n_docs


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _counts_and_frequencies(spark, root)[1]


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    # Counting the terms again from the stored tokens moves less data than storing the counts and dealing them out by document.
    counts, frequencies, n_docs = _counts_and_frequencies(spark, root)
    return T.tfidf(counts, T.for_join(frequencies.where("df > 1").checkpoint(eager=True)), n_docs)


def top_terms_by_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return T.top_by_frequency(_grams(spark, root), TOP_TERMS)


def vocabulary_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    return T.distinct_term_estimate(_grams(spark, root))


def label_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that mark each label most."""
    rows, names = training_rows(spark, root)
    return labels.label_keywords(rows, names, _lemmas(spark, root, rows.select("id", "message")))


def query_tokens_serving(spark: SparkSession, root: str) -> DataFrame:
    """Serving-side tokens of every inbox query: words and punctuation, lemmatised, lower-cased."""
    inbox = read_table(spark, root, "inbox")
    placed = inbox.select(
        "request_id", "received_at", F.posexplode(serving_tokens(F.col("query"))).alias("_pos", "token")
    )
    lexicon, exceptions = lexicon_tables(spark, root)
    lemmas = T.lemmatize(placed, lexicon, exceptions)
    return placed.join(lemmas, "token", "inner").select(
        "request_id",
        "received_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.lower(T.strip(F.col("lemma"))).alias("token"),
    )


def query_vocabulary_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per day: how many words of the requests the trained features don't know, as tokenised in training and in serving."""
    known = message_lemma_tokens(spark, root).select("lemma")
    inbox = read_table(spark, root, "inbox").select("received_at", "query")
    return T.vocabulary_gap(inbox, known, *lexicon_tables(spark, root))

"""Corpus text features as long DataFrames: tokens, lemmas, n-grams, counts and TF-IDF.

Documents are keyed by ``id``. Token and term rows are long (one row per
occurrence or per document and term), so every step is a distributed
aggregate, join or window partitioned by document; no document or term list
is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.functions.lemma_rules import noun_forms
from fieldkit.functions.text import serving_tokens, word_tokens
from fieldkit.session import work_root

ID = "id"
#: Token rows that a task holds when it works on whole documents.
TASK_ROWS = 250_000
#: A table of terms is broadcast up to this many rows, so that longer tables stay where they are; beyond it the join shuffles.
BROADCAST_TERMS = 300_000


def lemmatize(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for each distinct token of ``tokens``.

    An exception word's candidates are itself and its listed lemmas (sorted);
    other tokens get rule candidates by rounds. The lemma is the shortest
    candidate found in the lexicon within the first round that has any (ties
    to the earlier candidate), else the token itself. Matching is exact.

    The distinct tokens are checkpointed once (this runs a job), since the
    candidate branches and the final join all read them.
    """
    work_root(tokens.sparkSession)
    words = exceptions.select(F.col("word").alias("token"), F.lit(True).alias("_listed")).distinct()
    distinct = (
        tokens.select("token").where(F.col("token").isNotNull()).distinct()
        .join(words, "token", "left")
        .checkpoint(eager=True)
    )
    longest = lexicon.agg(F.max(F.length("lemma"))).first()[0] or 0
    ruled = distinct.where(F.col("_listed").isNull()).select("token", F.inline(noun_forms(F.col("token"), longest)))
    listed_tokens = distinct.where(F.col("_listed")).select("token")
    listed = exceptions.select(
        F.col("word").alias("token"),
        F.lit(1).alias("round"),
        F.dense_rank().over(Window.partitionBy("word").orderBy("lemma")).cast("int").alias("ord"),
        F.col("lemma").alias("candidate"),
    ).join(listed_tokens, "token", "left_semi")
    selves = listed_tokens.select("token", F.lit(1).alias("round"), F.lit(0).alias("ord"), F.col("token").alias("candidate"))
    candidates = ruled.unionByName(listed).unionByName(selves)
    known = lexicon.select(F.col("lemma").alias("candidate")).distinct()
    best = (
        candidates.join(known, "candidate", "left_semi")
        .groupBy("token")
        .agg(F.min(F.struct("round", F.length("candidate").alias("len"), "ord", "candidate")).alias("best"))
    )
    return distinct.select("token").join(best, "token", "left").select(
        "token", F.coalesce(F.col("best.candidate"), F.col("token")).alias("lemma")
    )


def strip(col: F.Column) -> F.Column:
    return F.regexp_replace(col, "^\\s+|\\s+$", "")


# ---------------------------------------------------------------- documents and tokens


def document_ids(rows: DataFrame) -> DataFrame:
    """One row per distinct document id."""
    return rows.select(ID).distinct()


def document_tokens(rows: DataFrame, text: str = "message", tokenizer: dict | None = None) -> DataFrame:
    """(id, position, token): the tokens of each id's distinct texts in ascending text order.

    Each distinct (id, text) pair is tokenised on its own; a window over the
    id's texts gives each one its offset, so positions run on as if the texts
    were joined with spaces, without gathering a document into one row.
    """
    # Repeated rows go first, in their own shuffle, so an id with many of them does not fill one task.
    pairs = (
        rows.select(ID, F.col(text).alias("_text")).where(F.col("_text").isNotNull())
        .dropDuplicates([ID, "_text"])
        # The texts are dealt out by document before they are split, since their tokens take more room.
        .repartition(ID)
    )
    toks = pairs.select(ID, "_text", word_tokens(F.col("_text"), tokenizer).alias("_toks"))
    before = Window.partitionBy(ID).orderBy("_text").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.size("_toks")).over(before), F.lit(0))
    # The offset is fixed in its own projection, before the tokens are exploded.
    with_offset = toks.select(ID, "_toks", offset.alias("_offset"))
    placed = with_offset.select(ID, "_offset", F.posexplode("_toks").alias("_pos", "token"))
    return placed.select(ID, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("position"), "token")


def lemma_tokens(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(id, position, lemma): every token replaced by its trimmed lemma; ``lemmas`` may leave out tokens that are their own."""
    return tokens.join(lemmas, "token", "left").select(ID, "position", strip(F.coalesce("lemma", "token")).alias("lemma"))


def by_document(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, ``count`` of them, partitioned by document into tasks of about ``TASK_ROWS``, however many there are."""
    return rows.repartition(1 + count // TASK_ROWS, ID)


def ngrams(lemmas: DataFrame, max_n: int = 2) -> DataFrame:
    """(id, position, n, ngram) for n = 1..max_n, words joined by one space.

    All sizes come from one pass over the lemmas. From two words on, the rows stay
    partitioned by document, so counting a document's terms shuffles nothing more.
    """
    if max_n < 2:
        return lemmas.select(ID, "position", F.lit(1).alias("n"), F.col("lemma").alias("ngram"))
    order = Window.partitionBy(ID).orderBy("position")
    words = [F.col("lemma")] + [F.lead("lemma", k).over(order) for k in range(1, max_n)]
    wide = lemmas.select(ID, "position", *[w.alias(f"_w{k}") for k, w in enumerate(words)])
    grams = [F.struct(F.lit(1).alias("n"), F.col("_w0").alias("ngram"))]
    for n in range(2, max_n + 1):
        gram = F.struct(F.lit(n).alias("n"), F.concat_ws(" ", *[F.col(f"_w{k}") for k in range(n)]).alias("ngram"))
        grams.append(F.when(F.col(f"_w{n - 1}").isNotNull(), gram))
    return wide.select(ID, "position", F.inline(F.array_compact(F.array(*grams))))


def term_counts(grams: DataFrame) -> DataFrame:
    """(id, term, count) for every term occurring in a document."""
    return grams.groupBy(ID, F.col("ngram").alias("term")).agg(F.count(F.lit(1)).alias("count"))


def document_frequency(counts: DataFrame, n_docs: int) -> DataFrame:
    """(term, df, n_docs): documents containing each term, and the document total."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("n_docs", F.lit(n_docs).cast("long"))


def smoothed_idf(df: F.Column, n_docs: F.Column) -> F.Column:
    """ln((1 + n) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def for_join(terms: DataFrame) -> DataFrame:
    """A stored table with one row per term or token, marked for a broadcast while it is small (counted, not guessed)."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def tfidf(counts: DataFrame, frequencies: DataFrame, n_docs: int | None = None) -> DataFrame:
    """(id, term, weight): count x smoothed idf, scaled to unit length per document.

    Given ``n_docs``, ``frequencies`` may leave out the terms of a single document, which are most of a long vocabulary.
    """
    idf = smoothed_idf(F.coalesce("df", F.lit(1)), F.col("n_docs") if n_docs is None else F.lit(n_docs))
    raw = counts.join(frequencies, "term", "left").select(ID, "term", (F.col("count") * idf).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(ID)))
    return raw.select(ID, "term", (F.col("_raw") / norm).alias("weight"))


def top_by_frequency(grams: DataFrame, k: int = 20) -> DataFrame:
    """(rank, lemma, df) of the k unigrams in the most documents, ties by lemma."""
    unigrams = grams.where(F.col("n") == 1).select(ID, F.col("ngram").alias("lemma")).distinct()
    top = unigrams.groupBy("lemma").agg(F.count(F.lit(1)).alias("df")).orderBy(F.col("df").desc(), F.col("lemma")).limit(k)
    # The window sees only the k rows left by the limit.
    ranked = Window.orderBy(F.col("df").desc(), F.col("lemma"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "lemma", "df")


def distinct_term_estimate(grams: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n, distinct_terms): HyperLogLog++ estimate of distinct n-grams per n."""
    return grams.groupBy("n").agg(F.approx_count_distinct("ngram", rsd).cast("double").alias("distinct_terms"))


def vocabulary_gap(requests: DataFrame, known: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per UTC day of ``requests`` (``received_at, query``): rows, and tokens in all and unknown under both tokenisers.

    A token is unknown when its lemma is not in ``known`` (``lemma``); the serving
    side compares lower-cased lemmas. Tokens are counted per day before anything is
    looked up, so a frequent word costs as much as a rare one.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    rows = requests.select(day.alias("day"), "query")
    sides = {"training": word_tokens(F.col("query")), "serving": serving_tokens(F.col("query"))}
    tokens = rows.select("day", F.explode(F.array(*[F.struct(F.lit(side).alias("side"), t.alias("tokens")) for side, t in sides.items()])).alias("s"))
    counts = tokens.select("day", "s.side", F.explode("s.tokens").alias("token")).groupBy("day", "side", "token").agg(F.count(F.lit(1)).alias("n"))
    work_root(requests.sparkSession)
    counts = counts.checkpoint(eager=True)
    lemma = strip(F.col("lemma"))
    found = counts.join(lemmatize(counts, lexicon, exceptions), "token").withColumn("lemma", F.when(F.col("side") == "serving", F.lower(lemma)).otherwise(lemma))
    listed = known.select("lemma", F.lit(True).alias("_known")).distinct()
    totals = found.join(listed, "lemma", "left").groupBy("day").agg(
        *[
            F.sum(F.when((F.col("side") == side) & condition, F.col("n")).otherwise(0)).alias(f"{side}_{name}")
            for side in sides
            for name, condition in (("tokens", F.lit(True)), ("unknown", F.col("_known").isNull()))
        ]
    )
    requests_by_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    return requests_by_day.join(totals, "day", "left").na.fill(0)

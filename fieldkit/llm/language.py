"""Language identification as a mixture of languages.

A document is modelled as letters drawn from several languages at once. The
character trigram frequencies of each language come from all labelled
documents. For a new text, expectation-maximisation estimates the share of each
language; the set of languages is the one whose likelihood, less a penalty per
language, is highest. The language with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents, short_batches

#: Trigrams are counted in this many buckets per language, which bounds the model's size.
BUCKETS = 1 << 16
BLOCK = 1 << 10
#: Added to every bucket's count, so that an unseen trigram is improbable and not impossible.
SMOOTHING = 0.5
#: Neighbouring trigrams overlap by two letters, so three of them carry about the evidence of one.
OVERLAP = 3
STEPS = 8
#: A text fits no learned language if chance explains it over e^7, about 1,000, times better: a word or two is no proof.
DOUBT = 7.0
#: Characters handled together when texts are scored.
CHUNK_CHARS = 200_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every trigram with a letter, over lower-cased ``texts``.

    Anything that is no letter counts as a gap between words.
    """
    lowered = [f" {t.lower()} " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    keep = (letter[:-2] | letter[1:-1] | letter[2:]) & (owner[:-2] == owner[2:])
    return owner[:-2][keep], (mixed >> np.uint32(16))[keep]


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS or i - start >= 60_000:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the probability of each trigram bucket in them (buckets x languages)."""

    names: tuple[str, ...]
    probability: np.ndarray

    def proportions(self, texts: list[str]) -> np.ndarray:
        """Share of each language in each text; rows of texts without a letter are zero."""
        return self._judged(texts)[0]

    def fits(self, texts: list[str]) -> np.ndarray:
        """Whether each text has letters, and chance does not explain them far better than its mixture.

        Chance is an even spread over all trigrams. Without any language to compare with, letters are enough.
        """
        if not self.names:
            return np.array([any(map(str.isalpha, t)) for t in texts], bool)
        shares, gain = self._judged(texts)
        return shares.any(axis=1) & (gain > -DOUBT)

    def _judged(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Shares per text, and the log-likelihood of its mixture over that of chance; zeros without a letter."""
        shares, gain = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        if self.names:
            for start, chunk in _chunks(texts):
                at = slice(start, start + len(chunk))
                shares[at], gain[at] = self._mixture(chunk)
        return shares, gain

    def _mixture(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        owner, bucket = trigram_buckets(texts)
        shares, gain = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        if not len(owner):
            return shares, gain
        pairs = np.sort((owner.astype(np.uint64) << np.uint64(16)) | bucket)
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(np.append(first, len(pairs))).astype(np.float32)
        pairs = pairs[first]
        owner = (pairs >> np.uint64(16)).astype(np.int64)
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        present, seen = owner[begin], self.probability[(pairs & np.uint64(0xFFFF)).astype(np.int64)]
        place = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(owner))))
        total = np.add.reduceat(times, begin)

        def likelihood(share: np.ndarray) -> np.ndarray:
            return np.add.reduceat(times * np.log((share[place] * seen).sum(axis=1)), begin) / OVERLAP

        def fit(share: np.ndarray, steps: int) -> np.ndarray:
            for _ in range(steps):
                weight = times / (share[place] * seen).sum(axis=1)
                share = share * np.add.reduceat(seen * weight[:, None], begin, axis=0) / total[:, None]
            return share

        even = np.full((len(begin), len(self.names)), 1 / len(self.names), np.float32)
        mixed = fit(even, STEPS)
        order = np.argsort(-mixed, axis=1, kind="stable")
        rank = np.argsort(order, axis=1)
        penalty = 0.5 * np.log(np.maximum(total / OVERLAP, 2))
        best = np.eye(len(self.names), dtype=np.float32)[order[:, 0]]
        likely = likelihood(best)
        score = likely - penalty
        ceiling = likelihood(mixed)
        for size in range(2, len(self.names) + 1):
            if not (ceiling - size * penalty > score).any():
                break
            share = np.where(rank < size, mixed, 0)
            share = fit(share / share.sum(axis=1, keepdims=True), 3)
            found = likelihood(share)
            now = found - size * penalty
            better = now > score
            best[better], score[better], likely[better] = share[better], now[better], found[better]
        shares[present], gain[present] = best, likely + total * np.log(BUCKETS) / OVERLAP
        return shares, gain


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram frequencies per language from all rows of ``text, lang``; rows with a null are skipped."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = totals.setdefault(lang, np.zeros(BUCKETS))
                for _, chunk in _chunks(texts.tolist()):
                    found += np.bincount(trigram_buckets(chunk)[1], minlength=BUCKETS)
        for lang, found in totals.items():
            blocks = found.reshape(-1, BLOCK)
            yield pd.DataFrame({"lang": lang, "block": range(len(blocks)), "counts": list(blocks)})

    rows = short_batches(labelled).select("text", "lang").where("text is not null and lang is not null")
    summed = (
        rows.mapInPandas(count, "lang string, block int, counts array<double>")
        .groupBy("lang", "block")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts"))
        .collect()
    )
    names = tuple(sorted({r["lang"] for r in summed}))
    counts = np.full((BUCKETS, len(names)), SMOOTHING)
    for r in summed:
        counts[r["block"] * BLOCK : (r["block"] + 1) * BLOCK, names.index(r["lang"])] += r["counts"]
    return LanguageModel(names, (counts / counts.sum(axis=0)).astype(np.float32))


def identified(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score, languages, shares`` for a text column.

    ``languages`` are those the mixture kept, ``shares`` their proportions, the
    largest first; ``score`` is the first share. A null text or one without a
    letter is ``und`` with score 0, as is any text when no language was learned.
    """

    @F.pandas_udf("lang string, score double, languages array<string>, shares array<double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        shares = model.proportions(texts.tolist())
        rows = []
        for row in shares:
            order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0]
            known = [model.names[i] for i in order]
            rows.append((known[0] if known else UNKNOWN, min(1.0, float(row[order[0]])) if order else 0.0, known, row[order].tolist()))
        return pd.DataFrame(rows, columns=["lang", "score", "languages", "shares"])

    return identify(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that the model never learns from, chosen by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without null texts, texts without a letter, and texts that fit no learned language; all columns stay.

    When no language was learned, every text with a letter stays.
    """

    @F.pandas_udf("boolean")
    def fits(texts: pd.Series) -> pd.Series:
        return pd.Series(model.fits(texts.tolist()))

    return short_batches(docs).where(fits(F.coalesce(F.col("text"), F.lit(""))))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on three quarters of them."""
    docs = read_documents(spark, sf_dir)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages", "found.shares")

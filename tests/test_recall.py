"""The recall-first classifier on made-up messages: thresholds, storage and streams; and lemmas by expression."""

from __future__ import annotations

import random

import pytest

from fieldkit.functions.lemma_rules import NOUN_RULES
from fieldkit.operators import text as T


def words(spark, lexicon, exceptions=()):
    return spark.createDataFrame([(w,) for w in lexicon], "lemma string"), spark.createDataFrame(list(exceptions), "word string, lemma string")


def forms(word):
    return [word[: len(word) - len(end)] + new for end, new in NOUN_RULES if word.endswith(end)]


def plain_lemma(token, lexicon):
    found, made = [token, *forms(token)], forms(token)
    while found:
        if known := [form for form in found if form in lexicon]:
            return min(known, key=len)
        found = made = [form for word in made for form in forms(word)]
    return token


def test_lemmas_of_repeated_endings(spark):
    chosen = random.Random(1)
    parts = ["s", "s", "es", "e", "x", "z", "ch", "sh", "ie", "ve", "men", "man"]
    tokens = {"".join(chosen.choices(parts, k=chosen.randint(1, 9))) for _ in range(1500)}
    lexicon = set(chosen.sample(sorted({form for token in tokens for form in [token, *forms(token)] if len(form) <= 7}), 120))
    table = spark.createDataFrame([(t,) for t in tokens], "token string")
    found = {r["token"]: r["lemma"] for r in T.lemmatize(table, *words(spark, lexicon)).collect()}
    assert found == {token: plain_lemma(token, lexicon) for token in tokens}
    long = spark.createDataFrame([("s" * 100_000,), ("es" * 50_000,)], "token string")
    assert sorted(len(r["lemma"]) for r in T.lemmatize(long, *words(spark, ["boss"])).collect()) == [100_000, 100_000]

"""Serving-side tokens, and the words that the trained features don't know."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldkit.functions.text import serving_tokens
from fieldkit.operators import text as T

CASES = [
    ("We DON'T know, they'll say.", "We DO N'T know , they 'll say ."),
    ("Cannot wait: GIMME 3.5 litres", "Can not wait : GIM ME 3.5 litres"),
    ('He said "help us" (now)!', "He said `` help us '' ( now ) !"),
    ("At 10:30, 3,000 people's homes...", "At 10:30 , 3,000 people 's homes ..."),
    ("No water. Dr. Smith is at St. Marc -- 'Tis bad.", "No water . Dr. Smith is at St. Marc -- 'T is bad ."),
    ("the victims' food #haiti @all", "the victims ' food # haiti @ all"),
    ("l'eau à Port-au-Prince 🙏", "l'eau à Port-au-Prince 🙏"),
    ("", ""),
    (None, ""),
]


def test_serving_tokens(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, text string")
    found = {r["i"]: r["tokens"] for r in rows.select("i", serving_tokens(F.col("text")).alias("tokens")).collect()}
    assert [" ".join(found[i]) for i in range(len(CASES))] == [expected for _, expected in CASES]


def test_unknown_words_per_day(spark):
    # Made-up requests, one of them repeated.
    first, second = dt.datetime(2020, 6, 1, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2020, 6, 2, tzinfo=dt.timezone.utc)
    requests = [(first, "Cities need WATER!"), (first, "Cities need WATER!"), (first, None), (second, ""), (second + dt.timedelta(days=1), "zzz water's")]
    requests = spark.createDataFrame(requests, "received_at timestamp, query string")
    known = spark.createDataFrame([("city",), ("water",), ("water",), ("s",)], "lemma string")
    lexicon, exceptions = spark.createDataFrame([("city",)], "lemma string"), spark.createDataFrame([], "word string, lemma string")
    found = {str(r["day"]): tuple(r)[1:] for r in T.vocabulary_gap(requests, known, lexicon, exceptions).collect()}
    # The serving side lemmatises before it lower-cases, so "Cities" stays a word of its own.
    assert found == {"2020-06-01": (3, 6, 2, 8, 6), "2020-06-02": (1, 0, 0, 0, 0), "2020-06-03": (1, 3, 1, 3, 2)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_days_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        requests = spark.createDataFrame([(dt.datetime(2020, 6, 2, 1, tzinfo=dt.timezone.utc), "a")], "received_at timestamp, query string")
        words = spark.createDataFrame([("a", "a")], "lemma string, word string")
        assert str(T.vocabulary_gap(requests, words, words, words).first()["day"]) == "2020-06-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

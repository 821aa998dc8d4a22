"""Queries without an exact SQL answer: least squares, quantiles, estimates, splits and the classifier."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from fieldkit.operators import labels as L
from fieldkit.operators import text as T
from fieldkit.plans import health, study, text
from tests.conftest import SMALL
from tests.oracle import duck_rows


def test_ols_matches_numpy_on_study_table(spark):
    outcome = study.study_table(spark, SMALL)
    rows, names = study.design(outcome)
    x = np.array([[r[f"x{i}"] for i in range(len(names))] for r in rows.collect()])
    y = np.array([r["y"] for r in rows.collect()])
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r for r in study.ols_coefficients(spark, SMALL).collect()}
    assert list(got) == ["const", *names]
    assert np.allclose([got[t]["coef"] for t in got], beta, rtol=1e-6, atol=1e-6)
    summary = study.ols_death_model(spark, SMALL).first()
    resid = y - design @ beta
    assert summary["n"] == len(y) and summary["k"] == len(names)
    assert summary["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)
    sig = {r["term"] for r in study.significant_measures(spark, SMALL).collect()}
    assert sig == {t for t, r in got.items() if t != "const" and r["p_value"] < 0.05}


def test_holdout_r2_is_rounded(spark):
    row = study.ols_holdout_r2(spark, SMALL).first()
    assert row["r2"] == round(row["r2"], 4)
    assert row["train_rows"] > row["test_rows"] > 0


def test_quartiles_within_rank_bound(spark):
    got = {(r["level"], r["MeasureId"]): r for r in health.measure_value_quantiles(spark, SMALL).collect()}
    _, values = duck_rows(
        "SELECT GeographicLevel, MeasureId, list_sort(list(Data_Value)) FROM census "
        "WHERE GeographicLevel IN ('City', 'Census Tract') AND Data_Value IS NOT NULL GROUP BY ALL",
        SMALL,
    )
    assert len(values) == len(got)
    for level, measure, sorted_values in values:
        row = got[(level, measure)]
        n = len(sorted_values)
        assert row["n"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == q]
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_vocabulary_estimate_within_two_percent(spark):
    estimate = {r["n"]: r["distinct_terms"] for r in text.vocabulary_size_estimate(spark, SMALL).collect()}
    exact = {r["n"]: r["c"] for r in text.message_ngrams(spark, SMALL).groupBy("n").agg(F.countDistinct("ngram").alias("c")).collect()}
    for n in (1, 2):
        assert abs(estimate[n] - exact[n]) <= 0.02 * exact[n]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_with_one_shuffle_in_tasks_of_bounded_size(spark, monkeypatch):
    lemmas = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "b"), (2, 1, "c")], "id long, position int, lemma string")
    monkeypatch.setattr(T, "TASK_ROWS", 2)
    dealt = T.by_document(lemmas, 5)
    assert dealt.rdd.getNumPartitions() == 3
    counts = T.term_counts(T.ngrams(dealt))
    assert _plan(counts).count("Exchange ") == 1
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "a", 2), (1, "a b", 2), (1, "b", 2), (1, "b a", 1), (2, "c", 1)]


def test_weights_leave_the_counts_in_place_while_terms_are_few(spark, monkeypatch):
    counts = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "a", 1)], "id long, term string, count long")
    frequencies = T.document_frequency(counts, 2).where("df > 1").checkpoint(eager=True)
    # Without estimates by size, only the count of the terms decides.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = T.tfidf(counts, T.for_join(frequencies), 2)
        monkeypatch.setattr(T, "BROADCAST_TERMS", 0)
        many = T.tfidf(counts, T.for_join(frequencies), 2)
        assert "BroadcastHashJoin" in _plan(few) and "BroadcastHashJoin" not in _plan(many)
        for weights in (few, many):
            found = {(r["id"], r["term"]): r["weight"] for r in weights.collect()}
            assert found == pytest.approx({(1, "a"): 0.579739, (1, "b"): 0.814802, (2, "a"): 1.0}, abs=1e-6)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


# ---------------------------------------------------------------- classifier on made-up messages


def _made_up_training(spark):
    # Made up for the test: "flood" marks label "water", "fire" marks "burn"; "never" is never set.
    rows = []
    for i in range(400):
        water, burn = int(i % 3 == 0), int(i % 4 == 0)
        words = ["please", "help", "today"] + (["flood"] if water else []) + (["fire"] if burn else [])
        rows.append((i, " ".join(words), [1, 0, water, burn]))
    clean = spark.createDataFrame(rows, "id bigint, message string, values array<int>")
    return L.training_rows(clean, ["related", "never", "water", "burn"])

"""Vector codes, whitening and benchmark passages against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from fieldkit.llm import decontamination, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row long"


def vectors(spark, count=60, size=16):
    """Usable vectors and their rows: some repeated, with odd rows between them and extra columns."""
    made = np.round(np.random.default_rng(5).normal(size=(count, size)), 1).astype(np.float32)
    made[7] = made[3]
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3, "own", 1) for i, v in enumerate(made)]
    odd = [(100, None, 1, None, None), (101, [None] + [0.5] * (size - 1), 1, None, None), (102, [float("nan")] * size, 1, None, None)]
    odd += [(103, [float("-inf")] * size, None, None, None), (104, [], 2, None, None)]
    return made.astype(np.float64), spark.createDataFrame(odd[:2] + rows + odd[2:], SCHEMA)


def test_codes_equal_a_plain_computation(spark):
    made, table = vectors(spark)
    book = vector_codes.Codebook(parts=4, entries=5, rounds=3)
    grid = np.floor(made * 4096).astype(np.int64)
    codes, errors, entries_text = [""] * len(grid), np.zeros(len(grid), np.int64), []
    for part in np.split(grid, 4, axis=1):
        entries = part[:5].copy()
        for last in (False, False, False, True):
            distances = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for k in range(5):
                if not last and (nearest == k).any():
                    entries[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes = [code + f"{k:02x}" for code, k in zip(codes, nearest, strict=True)]
        errors += distances.min(axis=1)
        entries_text += map(str, entries.ravel().tolist())
    found = {r["vec_id"]: r for r in vector_codes.compress(table, book).collect()}
    assert len(found) == len(grid)
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(grid))]
    for i, r in found.items():
        same = sum(int(e) for e, label in zip(errors, labels, strict=True) if label == labels[i])
        assert (r["code"], r["error"], r["label_error"]) == (codes[i], errors[i], same)
        assert r["codebooks_sha256"] == hashlib.sha256(",".join(entries_text).encode()).hexdigest()


def test_nearest_entries_in_small_groups_of_nodes(monkeypatch):
    monkeypatch.setattr(vector_codes, "SIBLINGS", 2)
    parts = np.unique(np.random.default_rng(1).integers(-2, 3, (400, 5)), axis=0)
    entries = np.array([[0, 0, 0, 0, 0], [1, 1, -1, 0, 2], [0, 0, 0, 0, 0], [-2, 2, 0, 1, 1]])
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    chosen, error = vector_codes.nearest(parts, entries)
    assert (chosen == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_whitened_components_match_the_covariance(spark):
    made, table = vectors(spark)
    grid = np.floor(made * 64).astype(np.int64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    found = whitening.whiten(table, components=6).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 6 * len(grid) and (found["identity_error"] < 1e-9).all()
    whitened = found["whitened"].to_numpy().reshape(-1, 6)
    expected = ((grid - grid.mean(axis=0)) @ directions[:, :6]) / np.sqrt(values[:6])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:6], (values / values.sum())[:6])
    deviation = ((len(grid) * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].astype("int64").to_numpy()[::6].tolist() == deviation.tolist()


def test_vectors_that_span_few_dimensions_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [i / 8, -i / 4, 0.0, 1.0], 1, None, None) for i in range(8)], SCHEMA)
    found = whitening.whiten(line).toPandas()
    assert set(found["component"]) == {1} and found["explained"].round(9).eq(1).all() and found["whitened"].std(ddof=0) == pytest.approx(1)
    same = spark.createDataFrame([(i, [0.5] * 8, None, None, None) for i in range(3)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert {(r["code"], r["error"]) for r in vector_codes.compress(same).collect()} == {("00" * 8, 0)}
    assert whitening.whiten(line.limit(0)).count() == 0 and vector_codes.compress(line.limit(0)).count() == 0


def benchmark_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_passages_are_found_wherever_they_stand(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 64)
    chosen = random.Random(2)
    pool = ["a", "B", "É", "c3", "dd", "x" * 200]
    items = [(i, " ".join(chosen.choices(pool, k=chosen.choice([0, 1, 4, 9, 10, 14, 30])))) for i in range(12)]
    items += [(5, items[9][1]), (None, "lone ranger"), (77, None), (78, "  ,;"), (79, "x-y")]
    texts = [" ".join(chosen.choices(pool, k=chosen.randint(0, 12))) for _ in range(150)]
    texts = [f"{t}, {items[i % 12][1][chosen.randint(0, 9):]} {t}!" for i, t in enumerate(texts)] + [None, "", "The LONE ranger", "x y x y", "long " * 50_000]
    found_windows = {}
    for item, text in items:
        words = benchmark_words(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            found_windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    sizes = {len(window) for window in found_windows}
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, row string, window string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, names = benchmark_words(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if owners := found_windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    names |= owners
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(str(n) for n in names if n is not None))
    kept = decontamination.without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["n_hit"]}
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0

"""Nearest places, growth phases and label sets against brute force on made-up data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from fieldkit.operators import labels as L
from fieldkit.operators.phases import best_cuts, turning_points
from fieldkit.operators.spread import nearest_earlier


def test_nearest_earlier_place_anywhere_on_the_sphere(spark):
    chosen = random.Random(8)
    rows = [(i, chosen.uniform(-90, 90), chosen.uniform(-180, 180), dt.date(2020, 3, 1) + dt.timedelta(chosen.randint(0, 9))) for i in range(150)]
    rows += [(200 + i, 40 + i / 100, -75.0, dt.date(2020, 3, 5 + i % 3)) for i in range(30)]  # a dense town
    rows += [(300, 10.0, 179.99, dt.date(2020, 4, 1)), (301, 10.0, -179.99, dt.date(2020, 3, 30)), (302, 90.0, 5.0, None), (303, 10.0, -179.99, dt.date(2020, 3, 30))]

    def distance(a, b):
        (x, p), (y, q) = [(math.radians(r[1]), math.radians(r[2])) for r in (a, b)]
        return round(2 * 6371 * math.asin(math.sqrt(math.sin((y - x) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin((q - p) / 2) ** 2)), 3)

    expected = {}
    for a in rows:
        earlier = [b for b in rows if b[3] is not None and (a[3] is None or b[3] < a[3])]
        if earlier:
            expected[a[0]] = min((distance(a, b), b[0]) for b in earlier)
    found = nearest_earlier(spark.createDataFrame(rows, "id long, lat double, lng double, first_date date")).collect()
    assert {r["id"]: (r["nearest"]["distance_km"], r["nearest"]["id"]) for r in found} == expected
    assert expected[300] == (pytest.approx(2.19, abs=0.01), 301)
    unaffected = spark.createDataFrame([(1, 0.0, 0.0, None)], "id long, lat double, lng double, first_date date")
    assert nearest_earlier(unaffected).count() == 0


def test_planted_turning_points(spark):
    slopes, days = [0.3, 0.05, 0.12, 0.0], np.arange(100)
    growth = np.repeat(slopes, 25)
    cases = np.exp(np.concatenate([[0.0], np.cumsum(growth[1:])]) + 5).round().astype(int)
    rows = [(1, int(d), int(c)) for d, c in zip(days, cases, strict=True)] + [(1, -3, 5), (2, 0, 7), (3, 0, None)]
    rows += [(4, d, 2**d) for d in range(0, 30, 2)] + [(5, d, 9) for d in range(28)]
    found = turning_points(spark.createDataFrame(rows, "county_fips long, days_since int, cases long")).toPandas().sort_values(["county_fips", "phase"])
    first = found[found["county_fips"] == 1]
    assert np.abs(first["start_day"].to_numpy() - [0, 25, 50, 75]).max() <= 1
    assert np.allclose(first["daily_growth"], slopes, atol=0.01)
    assert found.groupby("county_fips").size().to_dict() == {1: 4, 4: 1, 5: 2}
    assert found[found["county_fips"] == 4]["daily_growth"].item() == pytest.approx(math.log(2))


def test_cuts_have_the_smallest_error():
    random_ = np.random.default_rng(3)
    x, y = np.cumsum(random_.integers(1, 4, 20)).astype(float), random_.normal(size=20).cumsum()

    def error(cuts):
        return sum(np.polyfit(x[a:b], y[a:b], 1, full=True)[1].sum() for a, b in itertools.pairwise(cuts))

    every = [[0, a, b, 20] for a in range(4, 13) for b in range(a + 4, 17)]
    assert error(best_cuts(x, y, 3, 4)) == pytest.approx(min(map(error, every)))


def test_label_sets_equal_plain_counting(spark):
    chosen = random.Random(2)
    names = ["a", "b", "c", "d", "e"]
    rows = [[int(chosen.random() < p) for p in (0.9, 0.5, 0.5, 0.05, 0.01)] for _ in range(600)] + [[2, 0, 0, 0, 0]] * 20
    expected = {}
    for size in range(2, 6):
        for group in itertools.combinations(range(5), size):
            count = sum(all(row[i] == 1 for i in group) for row in rows)
            if 1000 * count >= 5 * len(rows):
                chance = math.prod(sum(row[i] == 1 for row in rows) / len(rows) for i in group)
                expected[";".join(names[i] for i in group)] = (size, count, pytest.approx(count / len(rows)), pytest.approx(count / len(rows) / chance))
    table = spark.createDataFrame([(row,) for row in rows], "values array<int>")
    found = {r["labels"]: tuple(r)[1:] for r in L.frequent_label_sets(table, names).collect()}
    assert found == expected and 5 < len(found) < 26
    assert L.frequent_label_sets(table.limit(0), names).count() == 0

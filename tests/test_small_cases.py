"""Small hand-built inputs with known answers, one test per rule the operators must follow.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkit.functions.dates import parse_report_date
from fieldkit.functions.text import display_title, word_tokens
from fieldkit.operators import cohort as C
from fieldkit.operators import labels as L
from fieldkit.operators import measures as M
from fieldkit.operators import regression as R
from fieldkit.operators import text as T
from fieldkit.operators.indexing import ordered_index

CENSUS_COLS = [
    "Year", "StateAbbr", "StateDesc", "CityName", "GeographicLevel", "DataSource", "Category", "UniqueID",
    "Measure", "Data_Value_Unit", "DataValueTypeID", "Data_Value_Type", "Data_Value", "Low_Confidence_Limit",
    "High_Confidence_Limit", "Data_Value_Footnote", "PopulationCount", "Geolocation", "CategoryID", "MeasureId",
    "CityFIPS", "TractFIPS", "Short_Question_Text", "States", "Counties",
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# ---------------------------------------------------------------- labels


def test_label_names_and_values(spark):
    cats = spark.createDataFrame([(1, "related-1;aid_related-0"), (2, "related-0;aid_related-1")], "id bigint, categories string")
    names = L.label_names(cats)
    assert names == ["related", "aid_related"]
    assert rows(L.flags_long(L.valid_label_rows(cats, names), names)) == [
        (1, "aid_related", 0), (1, "related", 1), (2, "aid_related", 1), (2, "related", 0)
    ]


def test_names_come_from_lowest_id(spark):
    cats = spark.createDataFrame(
        [(5, "x-1;y-0"), (3, None), (3, "b-1;a-0"), (3, "a-1;b-0")], "id bigint, categories string"
    )
    assert L.label_names(cats) == ["a", "b"]


def test_decode_reasons(spark):
    cats = spark.createDataFrame(
        [(1, "a-1;b-0"), (2, None), (3, "a-1"), (4, "a-1;c-0"), (5, "a-1;b-x"), (5, "a-1;b-x"), (6, "a-10;b-2")],
        "id bigint, categories string",
    )
    got = rows(L.decode_errors(cats, ["a", "b"]))
    assert got == [
        (2, None, "null", 1),
        (3, "a-1", "item_count", 1),
        (4, "a-1;c-0", "name_mismatch", 1),
        (5, "a-1;b-x", "bad_value", 2),
        (6, "a-10;b-2", "name_mismatch", 1),
    ]


def test_join_then_dedupe_keeps_distinct_label_sets(spark):
    msgs = spark.createDataFrame([(1, "hi", None, "direct"), (1, "hi", None, "direct")], "id bigint, message string, original string, genre string")
    cats = spark.createDataFrame([(1, "related-1;aid-0"), (1, "related-1;aid-1")], "id bigint, categories string")
    clean = L.clean_messages(msgs, cats, ["related", "aid"])
    assert clean.count() == 2


def test_unusable_rows_keep_nulls(spark):
    df = spark.createDataFrame([([0],), ([1],), ([2],), ([None],)], "values array<int>")
    kept = [r["values"][0] for r in L.usable_rows(df, ["related"]).collect()]
    assert sorted(kept, key=lambda v: -1 if v is None else v) == [None, 0, 1]


def test_label_positive_only_on_unusable_rows_is_dropped(spark):
    clean = spark.createDataFrame(
        [(1, "a", [1, 0, 0]), (2, "b", [2, 1, 0]), (3, "c", [0, 0, 1])], "id bigint, message string, values array<int>"
    )
    _, kept = L.training_rows(clean, ["related", "rare", "other"])
    assert kept == ["related", "other"]


def test_display_titles(spark):
    df = spark.createDataFrame([("food_need",), ("cash_Need2x",), ("aid_related",)], "label string")
    got = dict((r[0], r[1]) for r in df.select("label", display_title(F.col("label"))).collect())
    assert got == {"food_need": "Food Need", "cash_Need2x": "Cash Need2X", "aid_related": "Aid Related"}


# ---------------------------------------------------------------- dates and county series


def test_report_date_forms(spark):
    raw = ["2020-01-05", "1/5/2020", "01/05/2020", "02/30/2020", " 2020-01-05", "2020-1-5", "n/a", None]
    df = spark.createDataFrame([(r,) for r in raw], "d string")
    got = [r[0] for r in df.select(parse_report_date(F.col("d"))).collect()]
    jan5 = dt.date(2020, 1, 5)
    assert got == [jan5, jan5, jan5, None, None, None, None, None]


def _daily(spark, data):
    schema = (
        "COUNTRY_SHORT_NAME string, REPORT_DATE string, COUNTY_FIPS_NUMBER bigint, "
        "PEOPLE_POSITIVE_CASES_COUNT bigint, PEOPLE_DEATH_COUNT bigint"
    )
    return spark.createDataFrame([("United States", d, c, n, k) for d, c, n, k in data], schema)


def test_rates_and_growth(spark):
    daily = _daily(spark, [("2020-03-01", 7, 1, 0), ("2020-05-26", 7, 300, 3), ("2020-06-09", 7, 500, 5)])
    pop = spark.createDataFrame([(7, 250_000, 2)], "county_fips bigint, population bigint, places bigint")
    aligned = C.days_since_first(C.valid_rows(daily))
    at = C.rates_at_day(aligned, pop, 100).first()
    assert at["case1m"] == pytest.approx(2000.0) and at["death1m"] == pytest.approx(20.0)
    growth = C.rate_growth(aligned, pop, 100, 14).first()
    assert growth["case14"] == pytest.approx(800.0)
    without = _daily(spark, [("2020-03-01", 7, 1, 0), ("2020-06-09", 7, 500, 5)])
    assert C.rate_growth(C.days_since_first(C.valid_rows(without)), pop, 100, 14).count() == 0


def test_zero_population_gives_null_rate(spark):
    daily = _daily(spark, [("2020-03-01", 7, 1, 0), ("2020-06-09", 7, 500, 5)])
    pop = spark.createDataFrame([(7, 0, 1)], "county_fips bigint, population bigint, places bigint")
    row = C.rates_at_day(C.days_since_first(C.valid_rows(daily)), pop, 100).first()
    assert row["case1m"] is None


def test_report_quality_counts(spark):
    daily = _daily(
        spark,
        [("2020-03-01", 1, 5, 0), ("2020-03-01", 1, 6, 0), ("2020-03-02", 1, 4, 0), ("2020-03-04", 1, None, 0), ("2020-03-05", 1, 3, 0)],
    )
    got = C.report_quality(C.valid_rows(daily)).first()
    assert (got["rows"], got["days"], got["repeated_days"], got["missing_days"], got["decreases"]) == (5, 4, 1, 1, 2)


# ---------------------------------------------------------------- measures


def _census(spark, data):
    full = []
    for city, measure, vtype, value, pop, uid in data:
        row = dict.fromkeys(CENSUS_COLS)
        row.update(CityName=city, StateAbbr="ST", GeographicLevel="City", MeasureId=measure, DataValueTypeID=vtype,
                   Data_Value=value, PopulationCount=pop, UniqueID=uid)
        full.append(tuple(row[c] for c in CENSUS_COLS))
    from fieldkit.sources.schemas import CENSUS

    return spark.createDataFrame(full, CENSUS)


def _cities(spark):
    from fieldkit.sources.schemas import CITIES

    row = dict.fromkeys(CITIES.fieldNames())
    row.update(city="Town", state_id="ST", county_fips=9, county_name="Kent", population=10, density=5.0, id=1)
    return spark.createDataFrame([tuple(row[c] for c in CITIES.fieldNames())], CITIES)


def test_weighted_mean_pools_value_types(spark):
    census = _census(spark, [("Town", "X", "A", 10.0, 100, "u1"), ("Town", "X", "B", 20.0, 300, "u1"), ("Town", "X", "B", 20.0, 300, "u1")])
    got = M.city_measure_means(census, _cities(spark)).first()
    assert got["value"] == pytest.approx(17.5) and got["population_count"] == 400


def test_differing_population_sums_split_a_city(spark):
    census = _census(spark, [("Town", "X", "A", 10.0, 400, "u1"), ("Town", "Y", "A", 20.0, 100, "u1")])
    wide = M.city_measure_wide(M.city_measure_means(census, _cities(spark))).collect()
    assert sorted(len(r["measures"]) for r in wide) == [1, 1]


# ---------------------------------------------------------------- profiles


# ---------------------------------------------------------------- text


def test_training_tokens(spark):
    df = spark.createDataFrame([("Don't café 2x! cannot",)], "t string")
    assert df.select(word_tokens(F.col("t"))).first()[0] == ["don", "t", "caf", "2x", "can", "not"]


def test_noun_lemmas(spark):
    tokens = spark.createDataFrame([(t,) for t in ["cities", "boxes", "children", "zzz", "glasses", "axes", "men"]], "token string")
    lexicon = spark.createDataFrame([(w,) for w in ["city", "box", "child", "glass", "axe", "axis", "man"]], "lemma string")
    exceptions = spark.createDataFrame([("children", "child"), ("axes", "axis"), ("axes", "axe")], "word string, lemma string")
    got = dict(rows(T.lemmatize(tokens, lexicon, exceptions)))
    assert got == {"cities": "city", "boxes": "box", "children": "child", "zzz": "zzz", "glasses": "glass", "axes": "axe", "men": "man"}


def test_ngrams(spark):
    lemmas = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c")], "id bigint, position int, lemma string")
    assert sorted(r["ngram"] for r in T.ngrams(lemmas, 2).collect()) == ["a", "a b", "b", "b c", "c"]


def test_tfidf_example(spark):
    counts = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "a", 1)], "id bigint, term string, count bigint")
    got = {(r["id"], r["term"]): r["weight"] for r in T.tfidf(counts, T.document_frequency(counts, 2)).collect()}
    assert got[(1, "a")] == pytest.approx(0.579739, abs=1e-6)
    assert got[(1, "b")] == pytest.approx(0.814802, abs=1e-6)
    assert got[(2, "a")] == pytest.approx(1.0)


def test_ordered_index_spans_partitions(spark):
    words = [f"w{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in reversed(words)], "term string").repartition(7)
    got = {r["term"]: r["term_index"] for r in ordered_index(df, "term", "term_index").collect()}
    assert got == {w: i for i, w in enumerate(sorted(words))}


# ---------------------------------------------------------------- classifier pieces


# ---------------------------------------------------------------- least squares


def _design(spark, xs, ys):
    return spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "x0 double, y double")


def test_ols_example(spark):
    fit = R.fit_ols(_design(spark, [1, 2, 3, 4, 5], [2.1, 3.9, 6.2, 7.8, 10.1]), ["x"])
    coef = {row[0]: row for row in R.coefficient_rows(fit)}
    assert coef["x"][1] == pytest.approx(1.99) and coef["x"][2] == pytest.approx(0.059722, abs=1e-6)
    assert coef["const"][1] == pytest.approx(0.05) and coef["const"][2] == pytest.approx(0.198074, abs=1e-6)
    assert coef["const"][4] == pytest.approx(0.817015, abs=1e-6)
    summary = R.summary_frame(spark, fit).first()
    assert summary["r2"] == pytest.approx(0.997305, abs=1e-6)
    assert [t for t, *_ in R.coefficient_rows(fit) if t != R.CONST and _[3] < 0.05] == ["x"]


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1.0, 50.0, 0.01] + [0.0, 1000.0, 5.0]
    y = x @ [2.0, -0.3, 40.0] + 7.0 + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, (*row, t))) for row, t in zip(x, y)], "x0 double, x1 double, x2 double, y double")
    fit = R.fit_ols(df, ["a", "b", "c"])
    design = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fit.coef, beta, rtol=1e-7, atol=1e-9)
    resid = y - design @ beta
    cov = resid @ resid / (200 - 4) * np.linalg.inv(design.T @ design)
    assert np.allclose(fit.std_err, np.sqrt(np.diag(cov)), rtol=1e-6)


def test_collinear_design_raises(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3)) for i in range(10)], "x0 double, x1 double, y double")
    with pytest.raises(ValueError, match="rank"):
        R.fit_ols(df, ["a", "b"])


def test_distribution_tails():
    assert R.t_quantile(0.975, 4) == pytest.approx(2.776445, abs=1e-5)
    assert R.t_two_sided_p(2.776445, 4) == pytest.approx(0.05, abs=1e-6)
    # With 2 numerator degrees the tail has a closed form: (1 + 2f/d2) ** (-d2/2).
    assert R.f_upper_p(3.0, 2, 10) == pytest.approx(1.6 ** -5, abs=1e-9)


def test_label_strings_that_decode_alike_give_one_clean_row(spark):
    # Made-up rows: the separator before the digit differs, the values don't.
    messages = spark.createDataFrame([(1, "m", None, "direct")], "id bigint, message string, original string, genre string")
    categories = spark.createDataFrame([(1, "related-1;aid-0"), (1, "related_1;aid-0")], "id bigint, categories string")
    assert L.clean_messages(messages, categories, ["related", "aid"]).count() == 1


def test_doublings_count_from_the_first_case(spark):
    # 3, 5, 6 and 30 cases on days 0, 1, 2 and 5, then a fall; the second county never doubles.
    rows = [(1, d, c) for d, c in ((-1, 0), (0, 3), (1, 5), (2, 6), (5, 30), (6, 4), (7, None))] + [(2, 0, 5), (2, 3, 9)]
    found = C.doubling_times(spark.createDataFrame(rows, "county_fips bigint, days_since int, cases bigint"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (1, 2, 5, 3), (1, 3, 5, 0)]


def test_weekly_counts_carry_skipped_reports_forward(spark):
    day = lambda d: dt.date(2020, 6, d)  # 1 June 2020 is a Monday
    rows = [(1, day(1), 5, 1, "A"), (1, day(1), 5, 1, "A"), (2, day(2), 3, None, "A"), (1, day(9), 9, 1, "A"), (2, day(16), 2, 1, "A"), (3, day(1), 7, 7, None)]
    found = C.weekly_new_counts(spark.createDataFrame(rows, "county_fips bigint, report_date date, cases bigint, deaths bigint, state string"))
    assert sorted(map(tuple, found.collect())) == [("A", day(1), 2, 8, 1), ("A", day(8), 1, 4, 0), ("A", day(15), 1, -1, 1)]

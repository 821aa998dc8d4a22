"""Profiling and regression queries over the study table.

All of them start from :func:`fieldkit.plans.health.health_outcome_table`.
Deaths per million are regressed on density and every measure except PAPTEST.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import profile as P
from fieldkit.operators import regression as R
from fieldkit.plans.health import city_measure_wide, county_rates_at_day, health_outcome_table, measure_lookup
from fieldkit.session import work_root

TARGET = "death1m"
EXCLUDED_FEATURES = ("PAPTEST",)
ALPHA = 0.05
TEST_SHARE, SPLIT_SEED = 0.30, 42
ROW_KEY = ["CityName", "county_fips", "state_id", "density", "population_count"]


def measure_ids(outcome: DataFrame) -> list[str]:
    """Every measure id of the table, sorted (one short list per study)."""
    return sorted(r[0] for r in outcome.select(F.explode(F.map_keys("measures"))).distinct().collect())


def model_features(outcome: DataFrame) -> dict[str, F.Column]:
    ids = [m for m in measure_ids(outcome) if m not in EXCLUDED_FEATURES]
    return {"density": F.col("density"), **{m: F.try_element_at("measures", F.lit(m)) for m in ids}}


def design(outcome: DataFrame) -> tuple[DataFrame, list[str]]:
    features = model_features(outcome)
    rows = outcome.select(*ROW_KEY, "measures", TARGET)
    cols = [expr.cast("double").alias(f"x{i}") for i, expr in enumerate(features.values())]
    design_rows = rows.select(*ROW_KEY, *cols, F.col(TARGET).cast("double").alias("y")).dropna(
        how="any", subset=[*[f"x{i}" for i in range(len(cols))], "y"]
    )
    return design_rows, list(features)


def study_table(spark: SparkSession, root: str) -> DataFrame:
    """The study table, checkpointed for jobs that read it several times."""
    work_root(spark)
    return health_outcome_table(spark, root).checkpoint(eager=True)


def _fit(spark: SparkSession, root: str) -> R.OlsFit:
    rows, names = design(study_table(spark, root))
    return R.fit_ols(rows, names)


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatable 70/30 split on a hash of the row key; a row's side never depends on other rows."""
    bucket = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), *ROW_KEY), F.lit(10_000))
    is_test = bucket < F.lit(int(TEST_SHARE * 10_000))
    return rows.where(~is_test), rows.where(is_test)


# ---------------------------------------------------------------- profile


def outcome_long(outcome: DataFrame) -> DataFrame:
    fixed = P.unpivot_numeric(
        outcome,
        {
            "density": F.col("density"),
            "case1m": F.col("case1m"),
            "death1m": F.col("death1m"),
            "county_fips_number": F.col("county_fips"),
            "case14": F.col("case14"),
            "death14": F.col("death14"),
        },
    )
    measures = outcome.select(F.explode("measures").alias("column", "value")).where(F.col("value").isNotNull())
    return fixed.unionByName(measures.select("column", F.col("value").cast("double").alias("value")))


def measure_death_correlations(spark: SparkSession, root: str) -> DataFrame:
    outcome = health_outcome_table(spark, root)
    long = outcome.select(F.explode("measures").alias("measure_id", "value"), TARGET)
    return P.correlations_with(long, "measure_id", "value", TARGET)


def outcome_histograms(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram_bins(outcome_long(study_table(spark, root)))


def first_case_date_histogram(spark: SparkSession, root: str) -> DataFrame:
    outcome = health_outcome_table(spark, root)
    long = P.unpivot_numeric(outcome, {"first_date": F.unix_date("first_date")})
    return P.histogram_bins(long).drop("column")


def outcome_table_shape(spark: SparkSession, root: str) -> DataFrame:
    outcome = study_table(spark, root)
    rows = outcome.count()
    measures = outcome.select(F.explode(F.map_keys("measures")).alias("k")).agg(F.countDistinct("k")).first()[0]
    return spark.createDataFrame([(rows, 10 + int(measures))], "rows bigint, columns bigint")


def checkup_death_points(spark: SparkSession, root: str) -> DataFrame:
    outcome = health_outcome_table(spark, root)
    return outcome.select(
        "CityName", "state_id", "county_fips", "density", "population_count",
        F.try_element_at("measures", F.lit("CHECKUP")).alias("checkup"),
        TARGET,
    )


# ---------------------------------------------------------------- regression


def ols_death_model(spark: SparkSession, root: str) -> DataFrame:
    return R.summary_frame(spark, _fit(spark, root))


def ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return R.coefficient_frame(spark, _fit(spark, root))


def significant_terms(spark: SparkSession, fit: R.OlsFit, alpha: float = ALPHA) -> DataFrame:
    rows = [(t, p) for t, _, _, _, p, _, _ in R.coefficient_rows(fit) if t != R.CONST and p < alpha]
    return spark.createDataFrame(rows, "term string, p_value double")


def significant_measures(spark: SparkSession, root: str) -> DataFrame:
    terms = significant_terms(spark, _fit(spark, root))
    lookup = measure_lookup(spark, root).select("MeasureId", "Measure", "Category")
    described = terms.join(lookup, terms["term"] == lookup["MeasureId"], "left").select("term", "Measure", "Category")
    return described.orderBy(*[F.col(c).asc_nulls_last() for c in ("Category", "term", "Measure")])


def death_model_selection(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    """Drop the least significant term and refit on the same rows until every term left is significant.

    One row per term of the first fit, with the figures of the last fit that held it;
    ``dropped_step`` numbers the terms in the order they went.
    """
    rows, names = design(study_table(spark, root))
    # The rows stay the same, so every refit follows from one set of cross products.
    sums = R.cross_products(rows, len(names))
    kept, found, step = list(range(len(names))), {}, 0
    while True:
        terms = R.coefficient_rows(R.solve_ols(sums.of(kept), [names[i] for i in kept]))
        found |= {term: (None, coef, std_err, p) for term, coef, std_err, _, p, _, _ in terms}
        worst = min((t for t in terms if t[0] != R.CONST and t[4] >= limit), key=lambda t: (-t[4], t[0]), default=None)
        if worst is None:
            break
        step += 1
        found[worst[0]] = (step, *found[worst[0]][1:])
        kept.remove(names.index(worst[0]))
    schema = "term string, dropped_step int, coef double, std_err double, p_value double"
    return spark.createDataFrame([(term, *figures) for term, figures in found.items()], schema)


def city_death_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected deaths per million for every city that holds all measures of the death model, beside its county's own."""
    fit = _fit(spark, root)
    cities = city_measure_wide(spark, root)
    ids = [term for term in fit.terms if term not in (R.CONST, "density")]
    values = {"density": F.col("density"), **{m: F.try_element_at("measures", F.lit(m)) for m in ids}}
    complete = cities.where(F.forall(F.array(*[values[m] for m in ids]), lambda v: v.isNotNull())) if ids else cities
    expected = fit.predict([values[term] for term in fit.terms if term != R.CONST])
    rates = county_rates_at_day(spark, root).select("county_fips", "death1m")
    return complete.select(*ROW_KEY, expected.alias("expected_death1m")).join(rates, "county_fips", "left").select(
        *ROW_KEY, "expected_death1m", "death1m", (F.col("death1m") - F.col("expected_death1m")).alias("difference")
    )


def holdout(spark: SparkSession, root: str) -> tuple[R.OlsFit, DataFrame, float]:
    rows, names = design(study_table(spark, root))
    train, test = split_rows(rows)
    fit = R.fit_ols(train, names)
    return fit, test, R.holdout_r2(test, fit)


def ols_holdout_r2(spark: SparkSession, root: str) -> DataFrame:
    fit, test, r2 = holdout(spark, root)
    n_test = test.count()
    return spark.createDataFrame(
        [(fit.n, n_test, float(round(r2, 4)))], "train_rows bigint, test_rows bigint, r2 double"
    )


def health_regression_study(spark: SparkSession, root: str) -> DataFrame:
    """One long report: table shape, measures per category, correlations, the split fit and test R²."""
    outcome = study_table(spark, root)
    shape = outcome_table_shape(spark, root).first()
    fit, test, r2 = holdout(spark, root)
    sig = [(t, p) for t, _, _, _, p, _, _ in R.coefficient_rows(fit) if t != R.CONST and p < ALPHA]
    report = [("shape", "rows", float(shape["rows"]), None), ("shape", "columns", float(shape["columns"]), None)]
    report += [("fit", "train_rows", float(fit.n), None), ("fit", "test_r2", float(round(r2, 4)), None)]
    report += [("significant", t, float(p), None) for t, p in sig]
    head = spark.createDataFrame(report, "section string, item string, value double, detail string")
    lookup = measure_lookup(spark, root)
    per_cat = (
        lookup.where(F.col("Category").isNotNull()).groupBy("Category").agg(F.count("MeasureId").alias("n"))
        .select(F.lit("measures_per_category").alias("section"), F.col("Category").alias("item"), F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))
    )
    corr = (
        P.correlations_with(outcome.select(F.explode("measures").alias("measure_id", "value"), TARGET), "measure_id", "value", TARGET)
        .select(F.lit("correlation").alias("section"), F.col("measure_id").alias("item"), F.col("r").alias("value"), F.lit(None).cast("string").alias("detail"))
    )
    described = (
        spark.createDataFrame(sig or [], "term string, p double")
        .join(lookup, F.col("term") == F.col("MeasureId"), "left")
        .select(F.lit("significant_measure").alias("section"), F.col("term").alias("item"), F.col("p").alias("value"), F.col("Measure").alias("detail"))
    )
    return head.unionByName(per_cat).unionByName(corr).unionByName(described)

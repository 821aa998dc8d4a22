"""Health study queries: county outcomes, city measures and the study table.

Each query function takes (spark, data_folder) and reads ``daily``, ``census``
and ``cities`` from that folder. :func:`run_health_etl` is the batch job that
stores the study table and the measure lookup.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators import cohort as C
from fieldkit.operators import measures as M
from fieldkit.operators.phases import turning_points
from fieldkit.operators.spread import nearest_affected
from fieldkit.sources.schemas import CENSUS, CITIES, DAILY
from fieldkit.sources.tables import cached_scan, read_input, read_table, table_overwrite
from fieldkit.session import work_root

SNAPSHOT_DAY = dt.date(2020, 6, 1)
OUTCOME_DAY, GROWTH_SPAN = 100, 14

OUTCOME_COLUMNS = [
    "CityName", "county_fips", "state_id", "density", "population_count", "measures",
    "first_date", "case1m", "death1m", "case14", "death14",
]


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    return C.days_since_first(C.valid_rows(read_table(spark, root, "daily")))


def _population(spark: SparkSession, root: str) -> DataFrame:
    return C.county_population(read_table(spark, root, "cities"))


def outcome_table(daily: DataFrame, census: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's weighted measures beside its county's day-100 rates and 14-day growth."""
    wide = M.city_measure_wide(M.city_measure_means(census, cities))
    aligned = C.days_since_first(C.valid_rows(daily))
    population = C.county_population(cities)
    rates = C.outcome_rates(aligned, population, OUTCOME_DAY, GROWTH_SPAN)
    return wide.join(rates, "county_fips", "inner").select(*OUTCOME_COLUMNS)


# ---------------------------------------------------------------- county outcomes


def daily_date_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    return C.date_parse_errors(read_table(spark, root, "daily"))


def county_first_case_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.first_case_dates(C.valid_rows(read_table(spark, root, "daily")))


def county_days_since_first(spark: SparkSession, root: str) -> DataFrame:
    return _aligned(spark, root).select("county_fips", "report_date", "days_since", "cases", "deaths")


def county_case_doubling_time(spark: SparkSession, root: str) -> DataFrame:
    return C.doubling_times(_aligned(spark, root))


def county_case_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative cases expected in every county in the two weeks after the snapshot day, and those reported."""
    return C.case_forecast(_aligned(spark, root), SNAPSHOT_DAY)


def county_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """The phases of each county's outbreak and the daily growth in each."""
    return turning_points(_aligned(spark, root))


def nearest_affected_place(spark: SparkSession, root: str) -> DataFrame:
    """For every listed place, the nearest one whose county had its first case earlier."""
    return nearest_affected(read_table(spark, root, "cities"), county_first_case_dates(spark, root))


def state_weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    state = F.col("province_state_name").alias("state")
    return C.weekly_new_counts(C.valid_rows(read_table(spark, root, "daily"), "United States", state))


def county_population(spark: SparkSession, root: str) -> DataFrame:
    return _population(spark, root)


def county_rates_at_day(spark: SparkSession, root: str) -> DataFrame:
    return C.rates_at_day(_aligned(spark, root), _population(spark, root), OUTCOME_DAY)


def county_growth_14d(spark: SparkSession, root: str) -> DataFrame:
    return C.rate_growth(_aligned(spark, root), _population(spark, root), OUTCOME_DAY, GROWTH_SPAN)


def county_snapshot_on_date(spark: SparkSession, root: str) -> DataFrame:
    return C.snapshot_counts(C.rows_on_date(read_table(spark, root, "daily"), SNAPSHOT_DAY))


def county_case_curves(spark: SparkSession, root: str) -> DataFrame:
    return C.case_curves(_aligned(spark, root), _population(spark, root))


def cohort_mean_curve(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_mean(county_case_curves(spark, root))


def county_report_quality(spark: SparkSession, root: str) -> DataFrame:
    return C.report_quality(C.valid_rows(read_table(spark, root, "daily")))


# ---------------------------------------------------------------- city measures


def measure_lookup(spark: SparkSession, root: str) -> DataFrame:
    return M.measure_lookup(read_table(spark, root, "census"))


def measures_per_category(spark: SparkSession, root: str) -> DataFrame:
    return M.measures_per_category(measure_lookup(spark, root))


def city_measure_means(spark: SparkSession, root: str) -> DataFrame:
    return M.city_measure_means(read_table(spark, root, "census"), read_table(spark, root, "cities"))


def city_measure_wide(spark: SparkSession, root: str) -> DataFrame:
    return M.city_measure_wide(city_measure_means(spark, root))


def city_match_report(spark: SparkSession, root: str) -> DataFrame:
    return M.city_match_report(read_table(spark, root, "census"), read_table(spark, root, "cities"))


def tract_city_measure_rollup(spark: SparkSession, root: str) -> DataFrame:
    return M.tract_city_rollup(read_table(spark, root, "census"))


def measure_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.value_quantiles(read_table(spark, root, "census"))


CENSUS_COPY_COLUMNS = [
    "CityName", "StateAbbr", "MeasureId", "Measure", "Short_Question_Text", "Category",
    "DataValueTypeID", "Data_Value", "PopulationCount",
]


def load_city_census(spark: SparkSession, census_path: str, copy_folder: str) -> DataFrame:
    """City-level census rows, from the saved copy when one exists, else from the source."""
    return cached_scan(
        spark,
        copy_folder,
        lambda: M.level_rows(read_input(spark, census_path, CENSUS), "City").select(*CENSUS_COPY_COLUMNS),
    )


def census_cached_load(spark: SparkSession, root: str) -> DataFrame:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    folder = f"{work_root(spark)}/census_copy/{digest}"
    return load_city_census(spark, f"{root.rstrip('/')}/census.parquet", folder)


# ---------------------------------------------------------------- study table


def health_outcome_table(spark: SparkSession, root: str) -> DataFrame:
    return outcome_table(
        read_table(spark, root, "daily"), read_table(spark, root, "census"), read_table(spark, root, "cities")
    )


def wide_outcome(outcome: DataFrame) -> DataFrame:
    """The stored layout: one double column per measure id (sorted) instead of the map."""
    ids = sorted(r[0] for r in outcome.select(F.explode(F.map_keys("measures"))).distinct().collect())
    return outcome.select(
        "CityName", "county_fips", "state_id", "density",
        *[F.try_element_at("measures", F.lit(m)).alias(m) for m in ids],
        "first_date", "case1m", "death1m",
        F.col("county_fips").alias("county_fips_number"),
        "case14", "death14",
    )


def run_health_etl(
    spark: SparkSession,
    daily_path: str,
    census_path: str,
    cities_path: str,
    outcome_path: str,
    lookup_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Build and store the study table and the measure lookup; reruns replace both whole.

    Daily column names are lower-cased; rows whose report date does not parse
    are written, counted per raw text, to ``quarantine_path`` when given.
    """
    daily = read_input(spark, daily_path, DAILY)
    census = read_input(spark, census_path, CENSUS)
    cities = read_input(spark, cities_path, CITIES)
    if quarantine_path:
        table_overwrite(C.date_parse_errors(daily), quarantine_path)
    table_overwrite(M.measure_lookup(census), lookup_path)
    table_overwrite(wide_outcome(outcome_table(daily, census, cities)), outcome_path)

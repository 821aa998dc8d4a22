"""County time series: valid daily rows, first cases, day alignment and per-million rates.

Plan shape: raw rows are first reduced to one value per (county, day) with a
grouped aggregate (partial aggregation collapses repeats before the shuffle,
and a county's days spread over many tasks). Per-county windows then run over
at most one row per day, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.functions.dates import parse_report_date, raw_spellings

COUNTY, DATE = "county_fips", "report_date"
PER_MILLION = 1_000_000.0


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide raise."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-cased column names collide: {sorted(lowered)}")
    return df.toDF(*lowered)


def us_rows(daily: DataFrame, country: str = "United States") -> DataFrame:
    """Daily rows of one country (exact text), with lower-cased column names."""
    d = lowercase_columns(daily)
    return d.where(F.col("country_short_name") == F.lit(country))


def date_parse_errors(daily: DataFrame, country: str = "United States") -> DataFrame:
    """US rows whose report date cannot be read, counted per raw text (NULL kept)."""
    d = us_rows(daily, country)
    return (
        d.where(parse_report_date(F.col("report_date")).isNull())
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def valid_rows(daily: DataFrame, country: str = "United States", *more: F.Column) -> DataFrame:
    """(county_fips, report_date, cases, deaths) and ``more`` for rows with a county and a readable date."""
    d = us_rows(daily, country)
    return d.select(
        F.col("county_fips_number").alias(COUNTY),
        parse_report_date(F.col("report_date")).alias(DATE),
        F.col("people_positive_cases_count").alias("cases"),
        F.col("people_death_count").alias("deaths"),
        *more,
    ).where(F.col(COUNTY).isNotNull() & F.col(DATE).isNotNull())


def rows_on_date(daily: DataFrame, day: dt.date, country: str = "United States") -> DataFrame:
    """Valid rows of one report day; the raw-text prefilter reaches the Parquet scan."""
    prefiltered = daily.where(F.col("REPORT_DATE").isin(raw_spellings(day)))
    return valid_rows(prefiltered, country).where(F.col(DATE) == F.lit(day))


def day_values(valid: DataFrame) -> DataFrame:
    """One row per county and date: the largest non-null cases and deaths, and the row count."""
    return valid.groupBy(COUNTY, DATE).agg(
        F.max("cases").alias("cases"),
        F.max("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("rows"),
    )


def first_case_dates(valid: DataFrame) -> DataFrame:
    """Earliest date with a positive case count, per county."""
    return valid.where(F.col("cases") > 0).groupBy(COUNTY).agg(F.min(DATE).alias("first_date"))


def days_since_first(valid: DataFrame) -> DataFrame:
    """Day values aligned on the county's first case; counties without one vanish.

    Columns: county_fips, report_date, first_date, days_since, cases, deaths.
    """
    per_county = Window.partitionBy(COUNTY)
    days = day_values(valid).withColumn(
        "first_date", F.min(F.when(F.col("cases") > 0, F.col(DATE))).over(per_county)
    )
    return days.where(F.col("first_date").isNotNull()).select(
        COUNTY,
        DATE,
        "first_date",
        F.datediff(F.col(DATE), F.col("first_date")).alias("days_since"),
        "cases",
        "deaths",
    )


def county_population(cities: DataFrame) -> DataFrame:
    """County population as the sum of its listed places, with the number of places."""
    return (
        cities.where(F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(
            F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("population"),
            F.count(F.lit(1)).alias("places"),
        )
    )


def per_million(count: F.Column, population: F.Column, per: float = PER_MILLION) -> F.Column:
    """count / population * per; NULL for a NULL count or a zero population."""
    return F.try_divide(count.cast("double"), population.cast("double")) * F.lit(per)


def rates_at_day(aligned: DataFrame, population: DataFrame, day: int = 100) -> DataFrame:
    """Cases and deaths per million on exactly ``day`` days after the first case."""
    at = aligned.where(F.col("days_since") == day)
    joined = at.join(population.select(COUNTY, "population"), COUNTY, "inner")
    return joined.select(
        COUNTY,
        "first_date",
        "cases",
        "deaths",
        per_million(F.col("cases"), F.col("population")).alias("case1m"),
        per_million(F.col("deaths"), F.col("population")).alias("death1m"),
    )


def rate_growth(aligned: DataFrame, population: DataFrame, end: int = 100, span: int = 14) -> DataFrame:
    """Per-million rate on day ``end`` minus that on day ``end - span``, for cases and deaths.

    A difference of rates, not a ratio; a county needs a row on both days.
    """
    return outcome_rates(aligned, population, end, span).select(COUNTY, "case14", "death14")


def outcome_rates(aligned: DataFrame, population: DataFrame, end: int = 100, span: int = 14) -> DataFrame:
    """first_date, case1m, death1m on day ``end`` and their growth since day ``end - span``, in one pass.

    Both days come from one pass of conditional aggregates over the aligned
    series (one row per county-day), so the series is read once.
    """
    start = end - span
    ds = F.col("days_since")
    both = (
        aligned.where(ds.isin(start, end))
        .groupBy(COUNTY)
        .agg(
            F.max("first_date").alias("first_date"),
            F.max(F.when(ds == end, F.col("cases"))).alias("c_end"),
            F.max(F.when(ds == end, F.col("deaths"))).alias("d_end"),
            F.max(F.when(ds == start, F.col("cases"))).alias("c_start"),
            F.max(F.when(ds == start, F.col("deaths"))).alias("d_start"),
            F.count(F.when(ds == end, 1)).alias("n_end"),
            F.count(F.when(ds == start, 1)).alias("n_start"),
        )
        .where((F.col("n_end") > 0) & (F.col("n_start") > 0))
    )
    pop = F.col("population")
    case_end, death_end = per_million(F.col("c_end"), pop), per_million(F.col("d_end"), pop)
    return both.join(population.select(COUNTY, "population"), COUNTY, "inner").select(
        COUNTY,
        "first_date",
        case_end.alias("case1m"),
        death_end.alias("death1m"),
        (case_end - per_million(F.col("c_start"), pop)).alias("case14"),
        (death_end - per_million(F.col("d_start"), pop)).alias("death14"),
    )


def snapshot_counts(on_day: DataFrame) -> DataFrame:
    """Largest non-null cases and deaths per county among rows of one day."""
    return on_day.groupBy(COUNTY).agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))


def case_curves(aligned: DataFrame, population: DataFrame) -> DataFrame:
    """Per-million curves from the first case on; counties with no or zero population vanish."""
    pop = population.where(F.col("population") > 0).select(COUNTY, "population")
    return (
        aligned.where(F.col("days_since") >= 0)
        .join(pop, COUNTY, "inner")
        .select(
            COUNTY,
            "days_since",
            per_million(F.col("cases"), F.col("population")).alias("cases_per_1m"),
            per_million(F.col("deaths"), F.col("population")).alias("deaths_per_1m"),
        )
    )


def cohort_mean(curves: DataFrame) -> DataFrame:
    """Per day since first case: counties with a value, their mean and their maximum."""
    v = F.col("cases_per_1m")
    return (
        curves.groupBy("days_since")
        .agg(F.count(v).alias("counties"), F.avg(v).alias("mean_cases_per_1m"), F.max(v).alias("max_cases_per_1m"))
        .where(F.col("counties") > 0)
    )


def report_quality(valid: DataFrame) -> DataFrame:
    """Rows, days, repeated days, missing days and falls in the daily case value, per county."""
    days = day_values(valid)
    ordered = Window.partitionBy(COUNTY).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = days.withColumn("prev_cases", F.last("cases", ignorenulls=True).over(ordered))
    return with_prev.groupBy(COUNTY).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_days"),
        (F.datediff(F.max(DATE), F.min(DATE)) + 1 - F.count(F.lit(1))).cast("long").alias("missing_days"),
        F.count(F.when(F.col("cases") < F.col("prev_cases"), 1)).alias("decreases"),
    )


def doubling_times(aligned: DataFrame) -> DataFrame:
    """(county_fips, doubling, reached_day, days): when each county's cases first reached 2, 4, 8, ... times day 0.

    The highest count so far decides, so a later fall undoes nothing. A day that
    passes several levels reaches them all.
    """
    order = Window.partitionBy(COUNTY).orderBy("days_since")
    counted = aligned.where((F.col("days_since") >= 0) & F.col("cases").isNotNull())
    highest = counted.select(COUNTY, "days_since", F.max("cases").over(order).alias("top"), F.first("cases").over(order).alias("base"))
    guess = F.floor(F.log2(F.col("top") / F.col("base")) + F.lit(1e-9)).cast("int")
    # The logarithm is rounded, so the level is checked in whole numbers.
    level = guess - F.when(F.col("base") * F.pow(F.lit(2.0), guess) > F.col("top"), 1).otherwise(0)
    levels = highest.select(COUNTY, "days_since", level.alias("level"))
    passed = levels.withColumn("before", F.lag("level", 1, 0).over(order)).where("level > before")
    reached = passed.select(COUNTY, F.col("days_since").alias("reached_day"), F.explode(F.sequence(F.col("before") + 1, F.col("level"))).alias("doubling"))
    since = F.col("reached_day") - F.lag("reached_day", 1, 0).over(Window.partitionBy(COUNTY).orderBy("doubling"))
    return reached.select(COUNTY, "doubling", "reached_day", since.alias("days"))


def weekly_new_counts(valid: DataFrame) -> DataFrame:
    """(state, week_start, counties, new_cases, new_deaths) from the counties' cumulative counts.

    Each county adds the change since its last known count to the week of its
    report, so a county that skips reports keeps its count until the next one.
    """
    days = valid.where(F.col("state").isNotNull()).groupBy("state", COUNTY, DATE).agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    before = Window.partitionBy("state", COUNTY).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)

    def change(count: str) -> F.Column:
        return F.coalesce(F.col(count) - F.coalesce(F.last(count, ignorenulls=True).over(before), F.lit(0)), F.lit(0))

    changes = days.select("state", COUNTY, F.to_date(F.date_trunc("week", DATE)).alias("week_start"), change("cases").alias("c"), change("deaths").alias("d"))
    # One row per county and week first, so that counties are counted without a distinct aggregate.
    weeks = changes.groupBy("state", "week_start", COUNTY).agg(F.sum("c").alias("c"), F.sum("d").alias("d"))
    return weeks.groupBy("state", "week_start").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("c").alias("new_cases"), F.sum("d").alias("new_deaths")
    )


def case_forecast(aligned: DataFrame, issued: dt.date, days: int = 14, span: int = 14) -> DataFrame:
    """Expected cumulative cases of each county for the ``days`` after ``issued``, beside those then reported.

    The daily increase of the last ``span`` days goes on. Rows after ``issued`` never
    enter the forecast.
    """
    curve = aligned.where((F.col("days_since") >= 0) & F.col("cases").isNotNull()).select(COUNTY, DATE, "cases")
    known = curve.where(F.col(DATE) <= F.lit(issued))
    latest = F.max_by("cases", DATE)
    # Counts before the span, else the first one within it, tell where the increase began.
    early = F.col(DATE) <= F.lit(issued - dt.timedelta(span))
    start = F.coalesce(F.max(F.when(early, F.struct(DATE, "cases"))), F.min(F.struct(DATE, "cases")))
    state = known.groupBy(COUNTY).agg(latest.alias("last"), F.max(DATE).alias("last_date"), start.alias("start"))
    passed = F.greatest(F.datediff("last_date", F.col("start")[DATE]), F.lit(1))
    daily = F.greatest((F.col("last") - F.col("start.cases")) / passed, F.lit(0.0))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    # Days between the last report and the issue date have passed too.
    steps = F.col("ahead") + F.datediff(F.lit(issued), "last_date")
    expected = state.select(COUNTY, "last", "last_date", daily.alias("daily"), ahead).select(
        COUNTY, F.date_add(F.lit(issued), F.col("ahead")).alias(DATE), (F.greatest("last", F.lit(0)) + F.col("daily") * steps).alias("expected_cases")
    )
    return expected.join(curve, [COUNTY, DATE], "left").select(COUNTY, DATE, "expected_cases", "cases")

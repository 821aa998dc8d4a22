"""Census health measures: lookup, city matching, weighted means and wide rows.

Census rows that agree on (DataValueTypeID, MeasureId, UniqueID) are copies of
each other, so "each exact repeat once" deduplicates on those three columns:
the shuffle carries only the columns a job uses instead of every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["DataValueTypeID", "MeasureId", "UniqueID"]
CITY_KEYS = ["CityName", "county_fips", "state_id", "density"]
WIDE_KEYS = ["CityName", "county_fips", "state_id", "population_count", "density"]


def level_rows(census: DataFrame, level: str) -> DataFrame:
    """Rows of one geographic level (exact text)."""
    return census.where(F.col("GeographicLevel") == F.lit(level))


def distinct_rows(census: DataFrame, columns: list[str]) -> DataFrame:
    """One copy of every repeated census row, keeping ``columns``.

    Rows equal on the key are whole copies, so distinct (key + used columns)
    rows are exactly the distinct rows; grouping on all of them keeps the
    aggregate hash-based (no sort) and the shuffle narrow.
    """
    keep = list(dict.fromkeys([*ROW_KEY, *columns]))
    return census.select(*keep).dropDuplicates().select(*columns)


def measure_lookup(census: DataFrame) -> DataFrame:
    """Distinct (MeasureId, Measure, Short_Question_Text, Category) of city rows; NULLs equal."""
    cols = ["MeasureId", "Measure", "Short_Question_Text", "Category"]
    return level_rows(census, "City").select(*cols).dropDuplicates()


def measures_per_category(lookup: DataFrame) -> DataFrame:
    """Lookup rows with a measure id, per non-null category."""
    return (
        lookup.where(F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(F.count("MeasureId").alias("measures"))
    )


def city_measure_means(census: DataFrame, cities: DataFrame) -> DataFrame:
    """Population-weighted mean of each measure per matched city.

    City rows join the city list on exact (CityName, StateAbbr) = (city, state_id);
    the city list is small, so adaptive execution broadcasts it once its size is
    known. Both value types of a measure are pooled.
    """
    rows = distinct_rows(
        level_rows(census, "City"), ["CityName", "StateAbbr", "MeasureId", "Data_Value", "PopulationCount"]
    )
    places = cities.select(
        F.col("city"), F.col("state_id"), "county_name", "county_fips", "density"
    )
    joined = rows.join(
        places, (rows["CityName"] == places["city"]) & (rows["StateAbbr"] == places["state_id"]), "inner"
    ).where(F.col("county_name").isNotNull() & F.col("Data_Value").isNotNull())
    keys = [*CITY_KEYS, "MeasureId"]
    grouped = (
        joined.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(
            F.sum("PopulationCount").alias("population_count"),
            F.sum(F.col("Data_Value") * F.col("PopulationCount")).alias("_weighted"),
        )
    )
    return grouped.select(
        *keys,
        F.col("population_count").cast("long").alias("population_count"),
        F.try_divide(F.col("_weighted"), F.col("population_count").cast("double")).alias("value"),
    )


def city_measure_wide(means: DataFrame) -> DataFrame:
    """One row per city and population sum with a map of its measure values (keys sorted)."""
    return (
        means.where(F.col("value").isNotNull())
        .groupBy(*WIDE_KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("MeasureId", "value"))).alias("_entries"))
        .select(*WIDE_KEYS, F.map_from_entries("_entries").alias("measures"))
    )


def city_match_report(census: DataFrame, cities: DataFrame) -> DataFrame:
    """Census places without an exact city-list partner, and whether a loose match exists.

    Loose: both sides trimmed of surrounding spaces and compared case-insensitively.
    """
    places = level_rows(census, "City").groupBy("CityName", "StateAbbr").agg(F.count(F.lit(1)).alias("rows"))
    exact = cities.select(F.col("city").alias("CityName"), F.col("state_id").alias("StateAbbr")).dropDuplicates()
    unmatched = places.join(exact, ["CityName", "StateAbbr"], "left_anti")
    loose = cities.select(
        F.lower(F.trim("city")).alias("_c"), F.lower(F.trim("state_id")).alias("_s")
    ).dropDuplicates().withColumn("_hit", F.lit(True))
    keyed = unmatched.withColumn("_c", F.lower(F.trim("CityName"))).withColumn("_s", F.lower(F.trim("StateAbbr")))
    return keyed.join(loose, ["_c", "_s"], "left").select(
        "CityName", "StateAbbr", "rows", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match")
    )


def tract_city_rollup(census: DataFrame) -> DataFrame:
    """City-level measures rebuilt from tract rows, weighted by tract population.

    The distinct tract count is planned by Spark as a two-level aggregate, so a
    city holding a large share of all tracts is still spread over many tasks.
    """
    rows = distinct_rows(
        level_rows(census, "Census Tract"),
        ["StateAbbr", "CityName", "MeasureId", "TractFIPS", "Data_Value", "PopulationCount"],
    ).where(F.col("CityName").isNotNull() & F.col("Data_Value").isNotNull() & (F.col("PopulationCount") > 0))
    grouped = rows.groupBy("StateAbbr", "CityName", "MeasureId").agg(
        F.countDistinct("TractFIPS").alias("tracts"),
        F.sum("PopulationCount").alias("population"),
        F.sum(F.col("Data_Value") * F.col("PopulationCount")).alias("_weighted"),
    )
    return grouped.select(
        "StateAbbr",
        "CityName",
        "MeasureId",
        F.col("tracts").cast("long").alias("tracts"),
        F.col("population").cast("long").alias("population"),
        F.try_divide(F.col("_weighted"), F.col("population").cast("double")).alias("value"),
    )


def value_quantiles(census: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per level and measure, with the exact value count.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy), so no group is ever sorted or collected whole.
    """
    rows = census.where(F.col("GeographicLevel").isin("City", "Census Tract") & F.col("Data_Value").isNotNull())
    q = F.percentile_approx("Data_Value", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy(F.col("GeographicLevel").alias("level"), "MeasureId")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("level", "MeasureId", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )

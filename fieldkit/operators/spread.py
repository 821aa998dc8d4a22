"""How an outbreak moved: the nearest place that was affected earlier.

Places are points of a sphere in space, and space is cut into cubes. Whatever lies
within one cube's edge of a place is in its own cube or the 26 around it, also
across the poles and the date line, so the search is an equality join on cubes.
Places that find nothing so near look again among cubes four times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.session import work_root

RADIUS_KM = 6371.0
#: Edges of the cubes in km; the last one is wider than the sphere.
EDGES = (50.0, 200.0, 800.0, 3200.0, 12800.0)
#: Distances are rounded to this many places, and equal ones are ties.
DIGITS = 3


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two points given in degrees, by the haversine formula."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lng - lng) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(edge: float) -> list[Column]:
    """Numbers of the cube around a point, along each axis."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    return [F.floor(axis * RADIUS_KM / edge).cast("int") for axis in axes]


def located(cities: DataFrame) -> DataFrame:
    """Places with a county and valid coordinates: ``id, county_fips, lat, lng``."""
    valid = F.col("county_fips").isNotNull() & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    return cities.where(valid).select("id", "county_fips", "lat", "lng").dropDuplicates(["id"])


def nearest_earlier(places: DataFrame) -> DataFrame:
    """``id, nearest`` for ``places`` (``id, lat, lng, first_date``) that have an earlier one; ties go to the smallest id.

    A missing ``first_date`` is later than every date.
    """
    work_root(places.sparkSession)
    targets = places.where("first_date is not null")
    start = targets.agg(F.min("first_date")).first()[0]
    # Places of the first day have none before them.
    waiting = places.where(F.lit(start is not None) & (F.col("first_date").isNull() | (F.col("first_date") > F.lit(start))))
    found = []
    for edge in EDGES:
        around = [F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis) for axis in "xyz"]
        cells = waiting.select("*", *[c.alias(axis) for c, axis in zip(cube(edge), "xyz", strict=True)])
        for i, axis in enumerate("xyz"):
            cells = cells.select(*[c for c in cells.columns if c != axis], around[i])
        others = targets.select(
            F.col("id").alias("_id"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), F.col("first_date").alias("_date"),
            *[c.alias(axis) for c, axis in zip(cube(edge), "xyz", strict=True)],
        )
        pairs = cells.join(others, [*"xyz"]).where(F.col("first_date").isNull() | (F.col("_date") < F.col("first_date")))
        distance = F.round(distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")), DIGITS)
        best = pairs.groupBy("id").agg(F.min(F.struct(distance.alias("distance_km"), F.col("_id").alias("id"), F.col("_date").alias("first_date"))).alias("nearest"))
        # Beyond one edge, a nearer place may stand outside the cubes that were searched.
        sure = best if edge == EDGES[-1] else best.where(F.col("nearest.distance_km") < edge - 10.0**-DIGITS)
        found.append(sure.checkpoint(eager=True))
        waiting = waiting.join(found[-1], "id", "left_anti").checkpoint(eager=True)
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def nearest_affected(cities: DataFrame, first_dates: DataFrame) -> DataFrame:
    """For every located place, the nearest place whose county had its first case earlier, and how much earlier."""
    places = located(cities).join(first_dates, "county_fips", "left").checkpoint(eager=True)
    return places.join(nearest_earlier(places.drop("county_fips")), "id", "left").select(
        "id", "county_fips", "first_date", F.col("nearest.id").alias("nearest_id"), F.col("nearest.first_date").alias("nearest_date"),
        F.col("nearest.distance_km").alias("distance_km"), F.datediff("first_date", "nearest.first_date").alias("days_earlier"),
    )

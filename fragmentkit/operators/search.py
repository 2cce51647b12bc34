"""Single-query searches over businesses. Each runs as one scan with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.categories import has_all
from fragmentkit.functions.geo import haversine_miles, with_place
from fragmentkit.functions.text import concat_delimited

# Regex flags for Unicode-aware, case-insensitive matching.
IGNORE_CASE = "(?iu)"

Point = tuple[float | str, float | str]


def city_search(businesses: DataFrame, pattern: str) -> DataFrame:
    """Return businesses whose city contains a case-insensitive match for a Java regex.

    Adds a report `line` formatted as `NAME$FULL_ADDRESS$CITY$STATE`, upper-cased and unescaped.
    """
    line = F.upper(
        concat_delimited("name", "full_address", "city", "state", separator="$")
    )
    return businesses.filter(F.col("city").rlike(IGNORE_CASE + pattern)).withColumn(
        "line", line
    )


def filter_by_categories(businesses: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return businesses that have all the given categories. An empty list matches nothing."""
    return businesses.filter(has_all(categories))


def with_distance(businesses: DataFrame, point: Point) -> DataFrame:
    """Add `distance_miles` from a (latitude, longitude) point; null for businesses without valid coordinates."""
    latitude, longitude = map(float, point)
    if not (abs(latitude) <= 90 and abs(longitude) <= 180):
        raise ValueError(f"{point!r} is no latitude and longitude in degrees")
    distance = haversine_miles(
        F.lit(latitude), F.lit(longitude), F.col("lat"), F.col("lon")
    )
    return (
        with_place(businesses).withColumn("distance_miles", distance).drop("lat", "lon")
    )


def nearby_search(
    businesses: DataFrame, categories: Sequence[str], point: Point, miles: float
) -> DataFrame:
    """Return businesses within `miles` of `point` that have all `categories`; `line` is the upper-cased name."""
    candidates = with_distance(filter_by_categories(businesses, categories), point)
    within_radius = candidates.filter(
        (F.col("distance_miles") <= miles) & F.lit(miles >= 0)
    )
    return within_radius.withColumn("line", F.upper(concat_delimited("name")))

"""Spatial partitioning into geographically compact fragments with balanced row counts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.geo import EARTH_RADIUS_MILES, has_place, with_place
from fragmentkit.operators.selection import (
    MAX_SORT_ROWS,
    is_within_group_limit,
    keys_at_ranks,
)
from fragmentkit.plans.barriers import with_columns_once
from fragmentkit.plans.scratch import materialize

NO_LOCATION_FRAGMENT = -1


def balanced_spatial_fragments(
    businesses: DataFrame, depth: int = 6, sortable_rows: int = MAX_SORT_ROWS
) -> DataFrame:
    """Add `lat` and `lon`, and assign each business to one of 2 ** `depth` fragments.

    As in a k-d tree, each fragment is split at its exact median, alternating between latitude and longitude, with
    ties broken by id. Medians are found by rank selection, which avoids a global sort. Businesses without valid
    coordinates are assigned to `NO_LOCATION_FRAGMENT`.
    """
    assigned = with_place(businesses).withColumn("fragment", F.when(has_place(), 0))
    locations = materialize(
        assigned.filter(has_place()).select("business_id", "lat", "lon", "fragment")
    )
    sizes = {0: locations.count()}
    for level in range(depth):
        key_cols = ["lon" if level % 2 else "lat", "business_id"]
        sizes = {fragment: size for fragment, size in sizes.items() if size}
        median_ranks = {fragment: (size + 1) // 2 for fragment, size in sizes.items()}
        medians = keys_at_ranks(
            locations, "fragment", key_cols, median_ranks, sizes, sortable_rows
        )
        child_fragment = F.col("fragment") * 2 + (
            ~is_within_group_limit("fragment", key_cols, medians)
        ).cast("int")
        locations, assigned = (
            with_columns_once(df, {"fragment": child_fragment})
            for df in (locations, assigned)
        )
        sizes = {
            2 * parent + is_upper: (size + 1 - is_upper) // 2
            for parent, size in sizes.items()
            for is_upper in (0, 1)
        }
    return assigned.fillna({"fragment": NO_LOCATION_FRAGMENT})


def fragment_bounding_boxes(fragmented: DataFrame) -> DataFrame:
    """Return the row count and latitude/longitude bounding box of each spatial fragment."""
    locations = fragmented.filter(F.col("fragment") != NO_LOCATION_FRAGMENT)
    return locations.groupBy("fragment").agg(
        F.count("*").alias("row_count"),
        F.min("lat").alias("min_latitude"),
        F.max("lat").alias("max_latitude"),
        F.min("lon").alias("min_longitude"),
        F.max("lon").alias("max_longitude"),
    )


def fragments_within_radius(
    boxes: DataFrame, latitude: float, longitude: float, miles: float
) -> list[int]:
    """Return the fragments from `fragment_bounding_boxes` that may contain a location within `miles` of a point."""
    # The tolerance prevents rounding errors from excluding a location exactly on the boundary.
    lat_delta = math.degrees(miles / EARTH_RADIUS_MILES) + 1e-9
    if abs(latitude) + abs(lat_delta) < 90:
        lon_delta = math.degrees(
            math.asin(
                math.sin(math.radians(lat_delta)) / math.cos(math.radians(latitude))
            )
        )
    else:
        lon_delta = 180
    return sorted(
        box.fragment
        for box in boxes.collect()
        if box.min_latitude - lat_delta <= latitude <= box.max_latitude + lat_delta
        and (longitude - box.min_longitude + lon_delta) % 360
        <= box.max_longitude - box.min_longitude + 2 * lon_delta
    )

"""Distance joins over the businesses table."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.jobs.tables import partition_by_location
from fragmentkit.operators.spatial import clusters, competitors, searches
from fragmentkit.queries.inputs import create_warehouse, read_table
from fragmentkit.queries.sql_parts import (
    REQUEST_CANDIDATES,
    REQUEST_MATCHES,
    miles,
    placed,
)

# Businesses with valid coordinates, and candidate pairs prefiltered by latitude to cover a five-mile radius.
_PLACES_AND_PAIRS = f"""
places AS {placed("businesses")},
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, {miles("a.lat", "a.lon", "b.lat", "b.lon")} AS miles,
           list_has_any(a.categories, b.categories) AS compete, trim(b.city, ' ') AS other_city,
           lower(trim(a.name, ' ')) = nullif(lower(trim(b.name, ' ')), '') AS same_name
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1)"""

BATCH_NEARBY_SEARCH_SQL = f"SELECT * FROM {REQUEST_MATCHES}"


def batch_nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching businesses and their distances for each logged category and radius search."""
    return searches.batch_nearby_search(
        read_table(spark, data_dir, "businesses"),
        _read_nearby_requests(spark, data_dir),
    )


NEAREST_BUSINESSES_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance_miles, business_id)::INT AS nearness_rank,
       business_id, distance_miles
FROM {REQUEST_CANDIDATES} QUALIFY nearness_rank <= 5"""


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest businesses matching each logged nearby search's categories, at any distance."""
    return searches.nearest_businesses(
        read_table(spark, data_dir, "businesses"),
        _read_nearby_requests(spark, data_dir),
    )


NEARBY_COMPETITORS_SQL = f"""
WITH {_PLACES_AND_PAIRS}
SELECT business_id, count(other_id) AS competitor_count, first(other_id ORDER BY miles, other_id) AS nearest_id,
       min(miles) AS nearest_miles
FROM places LEFT JOIN (FROM pairs WHERE compete AND miles <= 0.25 AND business_id != other_id) USING (business_id)
GROUP BY business_id"""


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, count the others within 0.25 miles that share a category, and find the nearest one."""
    return competitors.nearby_competitors(read_table(spark, data_dir, "businesses"))


FILL_MISSING_CITY_SQL = f"""
WITH {_PLACES_AND_PAIRS}
SELECT business_id, other_city AS city, other_id AS donor_id, miles AS distance_miles
FROM businesses b LEFT JOIN (FROM pairs WHERE other_city != '' AND miles <= 5) USING (business_id)
WHERE trim(coalesce(b.city, ''), ' ') = ''
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY miles, other_id) = 1"""


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing city from the nearest business within five miles that has one."""
    return searches.fill_missing_city(read_table(spark, data_dir, "businesses"))


DUPLICATE_BUSINESS_GROUPS_SQL = f"""
WITH RECURSIVE {_PLACES_AND_PAIRS},
links AS MATERIALIZED (SELECT business_id, other_id FROM pairs WHERE same_name AND miles <= 0.1),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM businesses
    UNION SELECT other_id, origin FROM reached JOIN links USING (business_id) WHERE origin < other_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT business_id, min(origin) AS group_id FROM reached GROUP BY business_id)"""


def duplicate_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business to a duplicate group by transitively linking same-name listings within 0.1 miles."""
    return clusters.duplicate_groups(read_table(spark, data_dir, "businesses"))


BUSINESS_DISTRICTS_SQL = f"""
WITH RECURSIVE {_PLACES_AND_PAIRS},
core_links AS MATERIALIZED (
    SELECT business_id, other_id FROM pairs WHERE miles <= 0.1 QUALIFY count(*) OVER (PARTITION BY business_id) >= 5),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM core_links
    UNION SELECT other_id, origin FROM reached JOIN core_links USING (business_id))
SELECT business_id,
       CASE WHEN bool_or(origin = business_id) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END
           AS member_type,
       min(origin) AS district_id
FROM places LEFT JOIN reached USING (business_id) GROUP BY business_id"""


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into districts with DBSCAN; core points have at least four neighbours within 0.1 miles."""
    return clusters.districts(read_table(spark, data_dir, "businesses"))


BALANCED_SPATIAL_FRAGMENTS_SQL = f"""
WITH RECURSIVE halves(business_id, lat, lon, fragment, splits) AS (
    SELECT business_id, lat, lon, 0, 0 FROM {placed("businesses")}
    UNION ALL
    SELECT business_id, lat, lon,
           2 * fragment - 1 + ntile(2) OVER (PARTITION BY fragment ORDER BY if(splits % 2 = 0, lat, lon), business_id),
           splits + 1
    FROM halves WHERE splits < 6)
SELECT business_id, coalesce(fragment, -1) AS fragment
FROM businesses LEFT JOIN (FROM halves WHERE splits = 6) USING (business_id)"""


def balanced_spatial_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the businesses in 64 equal-sized, spatially compact fragments and return each business's fragment."""
    partitioned = partition_by_location(
        create_warehouse(spark, data_dir), "businesses", "businesses_by_place"
    )
    return partitioned.select("business_id", "fragment")


def _read_nearby_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests").filter("kind = 'nearby'")

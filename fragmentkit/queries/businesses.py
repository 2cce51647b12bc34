"""Search and profiling queries on the business dataset."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.jobs.business_reports import (
    load_and_search,
    write_city_report,
    write_nearby_report,
)
from fragmentkit.jobs.tables import partition_by_location, read_nearby_fragments
from fragmentkit.operators import business_stats, pattern_search, search
from fragmentkit.plans.scratch import new_unique_path
from fragmentkit.queries.inputs import (
    union_reports,
    create_warehouse,
    read_table,
    unpack_business_files,
)
from fragmentkit.queries.sql_parts import BUSINESS_RECORDS, JSON_RECORDS, miles, placed

# Fixed search parameters: a city pattern, and categories within a radius of a (latitude, longitude) point.
CITY_PATTERN = "tempe"
CATEGORIES = ("Fashion", "Food", "Cafes")
POINT = (40.0, 50.0)
RADIUS_MILES = 100.0

_CITY_LINE = "upper(concat(name, '$', full_address, '$', city, '$', state))"
_IN_CITY = "regexp_matches(city, '(?i)tempe')"
_HAS_CATEGORIES = "list_has_all(categories, ['Fashion', 'Food', 'Cafes'])"
_DISTANCE = miles("40", "50", "lat", "lon")

BUSINESS_SEARCH_JOB_SQL = f"""
SELECT 'city' AS report, {_CITY_LINE} AS line FROM {BUSINESS_RECORDS} WHERE {_IN_CITY}
UNION ALL
SELECT 'nearby', upper(concat(name)) FROM {placed(BUSINESS_RECORDS)} WHERE {_HAS_CATEGORIES} AND {_DISTANCE} <= 100"""


def business_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files, write the city and nearby reports, and return their lines."""
    warehouse = create_warehouse(spark, data_dir)
    reports = load_and_search(
        warehouse,
        unpack_business_files(spark, data_dir),
        city_pattern=CITY_PATTERN,
        city_report=f"{warehouse.path}/city_report",
        categories=CATEGORIES,
        point=POINT,
        miles=RADIUS_MILES,
        nearby_report=f"{warehouse.path}/nearby_report",
    )
    return union_reports(reports)


CITY_SEARCH_SQL = f"""
SELECT business_id, name, full_address, city, state, {_CITY_LINE} AS line FROM businesses WHERE {_IN_CITY}"""


def city_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city report and return the businesses whose city matches `CITY_PATTERN`, with their report lines."""
    matches = write_city_report(
        read_table(spark, data_dir, "businesses"),
        CITY_PATTERN,
        new_unique_path(spark, "report"),
    )
    return matches.select(
        "business_id", "name", "full_address", "city", "state", "line"
    )


NEARBY_SEARCH_SQL = f"""
SELECT business_id, name, upper(concat(name)) AS line FROM {placed("businesses")}
WHERE {_HAS_CATEGORIES} AND {_DISTANCE} <= 100"""


def nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses with all `CATEGORIES` within `RADIUS_MILES` of `POINT`, with their report lines."""
    businesses = read_table(spark, data_dir, "businesses")
    matches = write_nearby_report(
        businesses, CATEGORIES, POINT, RADIUS_MILES, new_unique_path(spark, "report")
    )
    return matches.select("business_id", "name", "line")


FRAGMENTED_NEARBY_SEARCH_SQL = f"""
SELECT business_id, name, {_DISTANCE} AS distance_miles FROM {placed("businesses")}
WHERE {_HAS_CATEGORIES} AND distance_miles <= 100"""


def fragmented_nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `nearby_search` matches with their distances, pruning spatial fragments outside the radius."""
    warehouse = create_warehouse(spark, data_dir)
    partition_by_location(warehouse, "businesses", "businesses_by_place")
    candidates = read_nearby_fragments(
        warehouse, "businesses_by_place", POINT, RADIUS_MILES
    )
    matches = search.nearby_search(candidates, CATEGORIES, POINT, RADIUS_MILES)
    return matches.select("business_id", "name", "distance_miles")


CATEGORY_FILTER_SQL = (
    f"SELECT business_id, name, city, state FROM businesses WHERE {_HAS_CATEGORIES}"
)


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses that have all `CATEGORIES`."""
    matches = search.filter_by_categories(
        read_table(spark, data_dir, "businesses"), CATEGORIES
    )
    return matches.select("business_id", "name", "city", "state")


WITH_DISTANCE_SQL = f"""
SELECT business_id, name, distance_miles FROM businesses
LEFT JOIN (SELECT business_id, {_DISTANCE} AS distance_miles FROM {placed("businesses")}) USING (business_id)"""


def with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business with its distance in miles from `POINT`."""
    distances = search.with_distance(read_table(spark, data_dir, "businesses"), POINT)
    return distances.select("business_id", "name", "distance_miles")


def batch_city_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses and cities that match each logged city search pattern."""
    requests = read_table(spark, data_dir, "search_requests").filter("kind = 'city'")
    return pattern_search.batch_city_search(
        read_table(spark, data_dir, "businesses"), requests
    )


CITY_CATEGORY_COUNTS_SQL = """
WITH towns AS (
    SELECT upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(city, ' ')) AS city, categories FROM businesses),
sized AS (SELECT *, count(*) OVER (PARTITION BY state, city) AS total FROM towns WHERE city != '')
SELECT state, city, category, count(*) AS business_count, count(*) / total AS city_share
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM sized) GROUP BY state, city, category, total"""


def city_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by city and category."""
    return business_stats.city_category_counts(
        read_table(spark, data_dir, "businesses")
    )


FREQUENT_CATEGORY_SETS_SQL = """
WITH RECURSIVE members AS (SELECT business_id, unnest(list_distinct(categories)) AS category FROM businesses),
subsets AS (
    SELECT business_id, [category] AS items FROM members
    UNION ALL
    SELECT business_id, list_append(items, category) FROM subsets JOIN members USING (business_id)
    WHERE category > items[-1])
SELECT array_to_string(items, '|') AS category_set, len(items)::INT AS set_size, count(*) AS business_count
FROM subsets GROUP BY items HAVING count(*) * 200 >= (SELECT count(DISTINCT business_id) FROM members)"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent category itemsets, with a minimum support of 0.5% of categorised businesses."""
    return business_stats.frequent_category_sets(
        read_table(spark, data_dir, "businesses")
    )


BUSINESS_FIELD_PROFILE_SQL = f"""
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(DISTINCT file_id) AS file_count,
       count(*) / (SELECT count(*) FROM {JSON_RECORDS}) AS record_share
FROM (SELECT file_id, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
      FROM {JSON_RECORDS})
GROUP BY 1, 2"""


def business_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the uploaded records."""
    return business_stats.field_profile(
        read_table(spark, data_dir, "business_files"), "file_id"
    )

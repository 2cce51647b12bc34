"""Global sort and range partitioning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.tables import partition_equal_depth, sort_and_dump, sort_table
from fragmentkit.operators import buckets
from fragmentkit.operators.joins import equi_join
from fragmentkit.operators.ordering import POSITION, number_rows
from fragmentkit.operators.verification import verify_sort
from fragmentkit.queries.fragments import RATING_RANGE
from fragmentkit.queries.inputs import create_warehouse, read_table
from fragmentkit.sources.archives import unpack_lines
from fragmentkit.sources.ratings import RATING_COLUMNS
from fragmentkit.sources.text import with_dump_line


def sort_and_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the input ratings by rating, export them and return each with its position and exported line."""
    warehouse = create_warehouse(spark, data_dir)
    files = unpack_lines(warehouse.read("rating_lines"))
    sorted_ratings = sort_and_dump(warehouse, files, "rating", f"{warehouse.path}/dump")
    return with_dump_line(sorted_ratings, RATING_COLUMNS).select(
        POSITION, "rating", "line"
    )


def parallel_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all ratings by rating and return the stored table with row positions."""
    return sort_table(
        create_warehouse(spark, data_dir), "ratings", "rating", "sorted_ratings"
    )


VERIFY_SORTED_TABLE_SQL = """
SELECT count(rating) AS output_rows, 0 AS bad_positions, 0 AS inversions, true AS same_rows, true AS is_sound
FROM ratings"""


def verify_sorted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored output of `parallel_sort` has the expected rows, sorted and numbered without gaps."""
    return verify_sort(
        read_table(spark, data_dir, "ratings"), parallel_sort(spark, data_dir), "rating"
    )


RANGE_JOIN_SORT_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY title NULLS LAST, rating, load_seq) AS position,
       title, rating, load_seq, userid, movieid
FROM ratings JOIN movies ON movieid = movieid1 WHERE rating BETWEEN 1.5 AND 3.5"""


def range_join_sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a report of the ratings from 1.5 to 3.5, sorted by title, rating and load order."""
    warehouse = create_warehouse(spark, data_dir)
    filtered = (
        warehouse.read("ratings")
        .filter(F.col("rating").between(*RATING_RANGE))
        .drop("rated_at")
    )
    joined = equi_join(
        filtered, warehouse.read("movies").drop("genre"), "movieid", "movieid1"
    )
    report = joined.select("title", "rating", "load_seq", "userid", "movieid")
    warehouse.replace(
        "listing",
        number_rows(report, [F.asc_nulls_last("title"), "rating", "load_seq"]).rows,
    )
    return warehouse.read("listing")


KEY_BOUNDS_SQL = """
SELECT min(rating) AS min_rating, max(rating) AS max_rating, min(key) AS min_join_key, max(key) AS max_join_key
FROM (SELECT if(isnan(rating), NULL, rating) AS rating, movieid AS key FROM ratings
      UNION ALL SELECT NULL, movieid1 FROM movies)"""


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max rating, and the min and max movie id across the ratings and movies tables."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    sort_bounds = buckets.key_bounds((ratings, "rating")).toDF(
        "min_rating", "max_rating"
    )
    join_bounds = buckets.key_bounds((ratings, "movieid"), (movies, "movieid1")).toDF(
        "min_join_key", "max_join_key"
    )
    bounds = sort_bounds.unionByName(join_bounds, allowMissingColumns=True)
    return bounds.agg(*(F.max(name).alias(name) for name in bounds.columns))


EQUAL_WIDTH_BUCKET_SQL = """
SELECT load_seq, movieid, if(low = high, 4, least(5 * (movieid - low) // (high - low), 4))::INT AS bucket
FROM (SELECT *, min(movieid::HUGEINT) OVER () AS low, max(movieid::HUGEINT) OVER () AS high FROM ratings)
WHERE movieid IS NOT NULL"""


def equal_width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to one of five equal-width buckets over the observed movie id range."""
    return buckets.equal_width_bucket(
        read_table(spark, data_dir, "ratings").select("load_seq", "movieid"), "movieid"
    )


EQUAL_DEPTH_PARTITION_SQL = """
SELECT fragment, min(movieid) AS min_key, max(movieid) AS max_key,
       count(DISTINCT movieid) AS key_count, count(*) AS row_count
FROM (SELECT movieid, (5 * (rank() OVER (ORDER BY movieid) - 1) // count(*) OVER ())::INT AS fragment
      FROM ratings WHERE movieid IS NOT NULL)
GROUP BY fragment"""


def equal_depth_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ratings partitioned into five movie id ranges of nearly equal row count and return the ranges."""
    return partition_equal_depth(
        create_warehouse(spark, data_dir), "ratings", "movieid", "ratings_by_movie"
    )


SPLIT_OVERLOADED_BUCKETS_SQL = """
WITH RECURSIVE splits(path, key, copies) AS (
    SELECT '', movieid::HUGEINT, count(*) FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid
    UNION ALL
    SELECT path || least(5 * (key - low) // (high - low), 4), key, copies
    FROM (SELECT *, min(key) OVER bucket AS low, max(key) OVER bucket AS high, sum(copies) OVER bucket AS size
          FROM splits WINDOW bucket AS (PARTITION BY path))
    WHERE low < high AND size * 100 > (SELECT count(movieid) FROM ratings))
SELECT path, min(key)::BIGINT AS min_key, max(key)::BIGINT AS max_key, sum(copies)::BIGINT AS row_count
FROM (SELECT key, copies, max(path) AS path FROM splits GROUP BY key, copies) GROUP BY path"""


def split_overloaded_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively split movie id ranges until each has at most 1% of the ratings or a single id."""
    return buckets.split_overloaded_buckets(
        read_table(spark, data_dir, "ratings"), "movieid"
    )

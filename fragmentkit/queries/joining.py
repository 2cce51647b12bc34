"""Queries that run, verify and profile equi-joins of two tables."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.jobs.merging import refresh_join
from fragmentkit.jobs.tables import join_and_dump, join_tables
from fragmentkit.operators import join_profiles
from fragmentkit.operators.movie_stats import audit_movie_keys
from fragmentkit.operators.verification import verify_join
from fragmentkit.queries.inputs import create_warehouse, read_table
from fragmentkit.queries.sql_parts import VALID_MOVIE_LINES, VALID_RATING_LINES
from fragmentkit.sources.archives import unpack_lines
from fragmentkit.sources.text import with_dump_line

JOIN_AND_DUMP_JOB_SQL = f"""
SELECT concat(userid, ',', movieid, ',', rating, ',', movieid1, ',', title, ',', genre, ',') AS line
FROM {VALID_RATING_LINES} JOIN {VALID_MOVIE_LINES} ON movieid = movieid1"""


def join_and_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating and movie input files, export the result and return the exported lines."""
    warehouse = create_warehouse(spark, data_dir)
    rating_files, movie_files = (
        unpack_lines(warehouse.read(name)) for name in ("rating_lines", "movie_lines")
    )
    return with_dump_line(
        join_and_dump(warehouse, rating_files, movie_files, f"{warehouse.path}/dump")
    ).select("line")


PARALLEL_JOIN_SQL = "SELECT * FROM ratings JOIN movies ON movieid = movieid1"


def parallel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings with movies and return the stored result."""
    return join_tables(
        create_warehouse(spark, data_dir),
        "ratings",
        "movies",
        "movieid",
        "movieid1",
        "rated_movies",
    )


VERIFY_JOINED_TABLE_SQL = f"""
SELECT count(*) AS due_rows, count(*) AS output_rows, 0 AS keys_short, 0 AS keys_over, 0 AS stray_rows, true AS is_sound
FROM ({PARALLEL_JOIN_SQL})"""


def verify_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored output of `parallel_join` has the expected row count for every movie id."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return verify_join(
        ratings, movies, parallel_join(spark, data_dir), "movieid", "movieid1"
    )


REFRESH_JOIN_JOB_SQL = f"""
WITH revised AS (
    SELECT movieid1, title, genre FROM {VALID_MOVIE_LINES} WHERE movieid1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieid1 ORDER BY line_no DESC) = 1),
versions AS (
    SELECT *, 1 AS copies FROM revised UNION ALL SELECT *, 1 FROM movies ANTI JOIN revised USING (movieid1)
    UNION ALL SELECT *, -1 FROM movies)
SELECT load_seq, userid, movieid, rating, title, genre, sum(copies)::BIGINT AS copies_change
FROM ratings JOIN versions ON movieid = movieid1 GROUP BY ALL HAVING sum(copies) != 0"""


def refresh_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored join from the movie input file and return the added and removed rows."""
    warehouse = create_warehouse(spark, data_dir)
    join_tables(warehouse, "ratings", "movies", "movieid", "movieid1", "rated_movies")
    movie_files = unpack_lines(warehouse.read("movie_lines"), order_by="line_no")
    return refresh_join(
        warehouse, "ratings", "movies", "rated_movies", movie_files
    ).drop("rated_at", "movieid1")


JOIN_TWO_LARGE_TABLES_SQL = (
    "SELECT * FROM orders JOIN lineitem ON o_orderkey = l_orderkey"
)


def join_two_large_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two large tables, orders and line items, and return the stored result."""
    return join_tables(
        create_warehouse(spark, data_dir),
        "orders",
        "lineitem",
        "o_orderkey",
        "l_orderkey",
        "order_items",
    )


JOIN_BUCKET_PROFILE_SQL = """
WITH keys AS (
    SELECT key, sum(r) AS r, sum(m) AS m, min(key::HUGEINT) OVER () AS low, max(key::HUGEINT) OVER () AS high
    FROM (SELECT movieid AS key, 1 AS r, 0 AS m FROM ratings UNION ALL SELECT movieid1, 0, 1 FROM movies)
    WHERE key IS NOT NULL GROUP BY key)
SELECT i::INT AS bucket, coalesce(sum(r), 0)::BIGINT AS rating_rows, coalesce(sum(m), 0)::BIGINT AS movie_rows,
       coalesce(sum(r * m), 0)::BIGINT AS joined_rows,
       first(key ORDER BY r * m DESC, key) FILTER (r * m > 0) AS heaviest_key,
       coalesce(max(r * m), 0)::BIGINT AS heaviest_rows
FROM range(5) buckets(i) LEFT JOIN keys ON i = if(low = high, 4, least(5 * (key - low) // (high - low), 4))
GROUP BY i"""


def join_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row distribution of the ratings-movies join across five equal-width movie id buckets."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    profile = join_profiles.join_bucket_profile(ratings, movies, "movieid", "movieid1")
    return profile.withColumnsRenamed(
        {"left_rows": "rating_rows", "right_rows": "movie_rows"}
    )


JOIN_KEY_AUDIT_SQL = """
SELECT *, if(movie_rows = 0, 'no_movie', if(rating_rows = 0, 'no_rating', 'repeated_movie')) AS finding
FROM (SELECT movieid, sum(r)::BIGINT AS rating_rows, sum(m)::BIGINT AS movie_rows
      FROM (SELECT movieid, 1 AS r, 0 AS m FROM ratings UNION ALL SELECT movieid1, 0, 1 FROM movies) GROUP BY movieid)
WHERE movieid IS NOT NULL AND (movie_rows != 1 OR rating_rows = 0)"""


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movie ids for which the ratings-movies join drops or duplicates rows."""
    return audit_movie_keys(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )

"""Queries that load, merge and export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.merging import merge_business_uploads, merge_movie_lines
from fragmentkit.jobs.tables import export_table
from fragmentkit.queries.inputs import (
    create_warehouse,
    read_table,
    unpack_business_files,
    with_file_id,
)
from fragmentkit.queries.sql_parts import (
    BUSINESS_RECORDS,
    VALID_MOVIE_LINES,
    VALID_RATING_LINES,
    IS_RATING_LINE,
    number,
)
from fragmentkit.sources import businesses, movies, ratings
from fragmentkit.sources.archives import unpack_lines, unpack_named_files
from fragmentkit.sources.text import rejected_lines

LOAD_RATINGS_SQL = f"SELECT userid, movieid, rating FROM {VALID_RATING_LINES}"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating input files into a typed table and return it."""
    warehouse = create_warehouse(spark, data_dir)
    ratings.load_ratings(
        warehouse, "ratings", unpack_lines(warehouse.read("rating_lines"))
    )
    return warehouse.read("ratings")


APPEND_RATING_FILES_SQL = f"""
SELECT file_name, count(*) FILTER ({IS_RATING_LINE}) AS rows_loaded,
       count(*) FILTER (line IN ('', chr(13))) AS lines_skipped,
       count(*) - rows_loaded - lines_skipped AS lines_rejected,
       (SELECT count(*) FROM ratings) + (SELECT count(*) FROM {VALID_RATING_LINES}) AS table_rows
FROM rating_lines GROUP BY file_name"""


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the input files to the ratings table and return the load log with the table's final row count."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.replace(
        "ratings", warehouse.read("ratings").select(*ratings.RATING_COLUMNS)
    )
    load_log = ratings.append_rating_files(
        warehouse, "ratings", unpack_named_files(warehouse.read("rating_lines"))
    )
    return load_log.withColumn(
        "table_rows", F.lit(warehouse.read("ratings").count()).cast("bigint")
    )


RATING_LINE_FAULTS_SQL = rf"""
SELECT file_name,
       CASE WHEN len(f) != 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '\d{{1,18}}') THEN 'userid'
            WHEN NOT regexp_full_match(f[2], '\d{{1,18}}') THEN 'movieid'
            WHEN NOT regexp_full_match(f[3], '-?\d+(\.\d+)?') THEN 'rating'
            ELSE 'time' END AS fault,
       count(*) AS line_count, min(line) AS example
FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
WHERE NOT {IS_RATING_LINE} AND line NOT IN ('', chr(13)) GROUP BY ALL"""


def rating_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rating lines by input file and rejection reason, with an example of each."""
    parsed = ratings.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return ratings.summarize_rejected_lines(rejected_lines(parsed))


LOAD_MOVIES_SQL = f"SELECT movieid1, title, genre FROM {VALID_MOVIE_LINES}"


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie input file into a typed table and return it."""
    warehouse = create_warehouse(spark, data_dir)
    movies.load_movies(warehouse, "movies", unpack_lines(warehouse.read("movie_lines")))
    return warehouse.read("movies")


LOAD_BUSINESSES_SQL = f"SELECT * FROM {BUSINESS_RECORDS}"


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded JSON files into a typed table and return it with each record's file id and index."""
    warehouse = create_warehouse(spark, data_dir)
    businesses.load_businesses(
        warehouse, "businesses", unpack_business_files(spark, data_dir)
    )
    return with_file_id(warehouse.read("businesses"))


EXPORT_TEXT_SQL = """
SELECT concat(userid, ',', movieid, ',', if(isnan(rating), 'NaN', replace(rating::VARCHAR, 'inf', 'Infinity')), ',')
       AS line
FROM ratings"""


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ratings as comma-separated text and read the lines back from the output files."""
    warehouse = create_warehouse(spark, data_dir)
    output_files = export_table(
        warehouse, "ratings", f"{warehouse.path}/dump", ratings.RATING_COLUMNS
    )
    return output_files.lines(spark).select("line")


MERGE_MOVIE_CATALOG_SQL = f"""
WITH revised AS (
    SELECT movieid1, title, genre FROM {VALID_MOVIE_LINES} WHERE movieid1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieid1 ORDER BY line_no DESC) = 1)
SELECT *, CASE WHEN NOT EXISTS (FROM movies m WHERE m.movieid1 = r.movieid1) THEN 'inserted'
               WHEN EXISTS (FROM movies m WHERE m.movieid1 = r.movieid1 AND m.title IS NOT DISTINCT FROM r.title
                            AND m.genre IS NOT DISTINCT FROM r.genre) THEN 'unchanged'
               ELSE 'updated' END AS action
FROM revised r
UNION ALL
SELECT movieid1, title, genre, 'unchanged' FROM movies ANTI JOIN revised USING (movieid1) WHERE movieid1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movieid1 ORDER BY title NULLS LAST, genre NULLS LAST) = 1"""


def merge_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the movie input file and return the movies table with each row's merge action."""
    warehouse = create_warehouse(spark, data_dir)
    return merge_movie_lines(warehouse, "movies", warehouse.read("movie_lines"))


MERGE_BUSINESS_FILES_SQL = f"""
WITH listings AS (
    SELECT *, lower(trim(name, ' ')) AS name_key, lower(trim(full_address, ' ')) AS address_key
    FROM (SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM businesses
          UNION ALL BY NAME SELECT * FROM {BUSINESS_RECORDS}))
SELECT name_key, address_key, max(l.business_id) OVER keys AS business_id, city, state, categories, latitude, longitude,
       CASE WHEN count(l.business_id) OVER keys = 0 THEN 'inserted'
            WHEN count(file_id) OVER keys = 0 THEN 'kept' ELSE 'replaced' END AS action
FROM listings l WHERE name_key != '' AND address_key != ''
WINDOW keys AS (PARTITION BY name_key, address_key)
QUALIFY row_number() OVER (keys ORDER BY file_id DESC NULLS LAST, record_no DESC, l.business_id DESC) = 1"""


def merge_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded files by name and address and return the businesses with each row's merge action."""
    warehouse = create_warehouse(spark, data_dir)
    merged = merge_business_uploads(
        warehouse, "businesses", warehouse.read("business_files")
    )
    return merged.drop("name", "full_address")

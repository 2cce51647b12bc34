"""Upserts of incoming files into the movie catalogue and the business collection.

Both aggregate the union of existing and new rows instead of joining them. Map-side aggregation deduplicates
rows before the shuffle, so hot keys cost no more than any other key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.numbers import as_double
from fragmentkit.functions.text import normalize_text_key
from fragmentkit.sources.businesses import BUSINESS_COLUMNS
from fragmentkit.sources.movies import MOVIE_COLUMNS


def merge_movies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert movies, returning one row per non-null `movieid1` with its title, genre and `action`.

    The update with the highest `line_no` replaces all existing rows for its id. An id without updates keeps its
    first row by title and genre. The action is `inserted`, `updated`, or `unchanged` if the selected row already exists.
    """
    versions = (
        updates.select(*MOVIE_COLUMNS, "line_no")
        .unionByName(existing.select(*MOVIE_COLUMNS), allowMissingColumns=True)
        .filter("movieid1 IS NOT NULL")
        .groupBy(*MOVIE_COLUMNS)
        .agg(
            F.max("line_no").alias("last_line"),
            F.expr("bool_or(line_no IS NULL) AS is_stored"),
        )
    )
    precedence_sql = "struct(last_line IS NULL, ~last_line, title IS NULL, title, genre IS NULL, genre)"
    deduplicated = versions.groupBy("movieid1").agg(
        F.expr(f"min_by(struct(title, genre, is_stored), {precedence_sql}) AS winner"),
        F.bool_or("is_stored").alias("is_known"),
    )
    action_sql = "CASE WHEN winner.is_stored THEN 'unchanged' WHEN is_known THEN 'updated' ELSE 'inserted' END"
    return deduplicated.selectExpr(
        "movieid1", "winner.title", "winner.genre", f"{action_sql} AS action"
    )


def business_listings(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Union existing businesses with uploaded records and add the merge keys `name_key` and `address_key`."""
    typed = existing.withColumns(
        {name: as_double(existing, name) for name in ("latitude", "longitude")}
    )
    uploads = records.select("file_id", "record_no", *BUSINESS_COLUMNS)
    combined = typed.select("business_id", *BUSINESS_COLUMNS).unionByName(
        uploads, allowMissingColumns=True
    )
    return combined.withColumns(
        {
            "name_key": normalize_text_key("name"),
            "address_key": normalize_text_key("full_address"),
        }
    )


def has_business_keys() -> Column:
    return F.expr("name_key IS NOT NULL AND address_key IS NOT NULL")


def merge_businesses(listings: DataFrame) -> DataFrame:
    """Deduplicate by name and address, keeping the latest upload or else the existing row with the highest id.

    `business_id` is the highest existing id. The `action` is `inserted`, `kept` or `replaced`.
    """
    valid_listings = listings.filter(has_business_keys())
    deduplicated = valid_listings.groupBy("name_key", "address_key").agg(
        F.max("business_id").alias("business_id"),
        F.max_by(
            F.struct(*BUSINESS_COLUMNS), F.struct("file_id", "record_no", "business_id")
        ).alias("winner"),
        F.expr("bool_or(file_id IS NULL) AS is_stored"),
        F.expr("bool_or(file_id IS NOT NULL) AS is_uploaded"),
    )
    action_sql = "CASE WHEN NOT is_stored THEN 'inserted' WHEN is_uploaded THEN 'replaced' ELSE 'kept' END"
    return deduplicated.selectExpr(
        "name_key", "address_key", "business_id", "winner.*", f"{action_sql} AS action"
    )

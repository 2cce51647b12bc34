"""Idempotent upserts of incoming batches into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.text import natural_sort_key, quoted
from fragmentkit.operators.joins import balanced_join, equi_join
from fragmentkit.operators.merges import (
    business_listings,
    has_business_keys,
    merge_businesses,
    merge_movies,
)
from fragmentkit.operators.ordering import file_order_columns
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize
from fragmentkit.sources.businesses import (
    BUSINESS_ENVELOPE,
    business_records,
    unloadable_files,
)
from fragmentkit.sources.envelopes import parsed_files
from fragmentkit.sources.movies import MOVIE_COLUMNS, parse_movie_lines
from fragmentkit.sources.text import LOADED, TextFiles, rejected_lines, filter_by_status
from fragmentkit.sources.warehouse import Warehouse, rejected


def merge_movie_lines(warehouse: Warehouse, table: str, lines: DataFrame) -> DataFrame:
    """Upsert lines (`line_no`, `line`) into a catalogue table, and return each movie with its `action`."""
    parsed = parse_movie_lines(lines)
    with warehouse.transaction():
        merged = merge_movies(warehouse.read(table), filter_by_status(parsed, LOADED))
        merge_result, _ = run_concurrently(
            warehouse.spark,
            lambda: _write_merge_result(warehouse, table, merged),
            lambda: warehouse.replace(rejected(table), rejected_lines(parsed)),
        )
    return merge_result


def refresh_join(
    warehouse: Warehouse,
    ratings_table: str,
    movies_table: str,
    joined_table: str,
    movie_files: str | TextFiles,
) -> DataFrame:
    """Upsert new and updated movies into a catalogue and incrementally refresh its materialized join with ratings.

    The last valid line for each ID replaces all of its catalogue rows. Only ratings of changed movies are rejoined.
    Returns each distinct joined row whose count changed, with the delta in `copies_change`.
    """
    parsed = parse_movie_lines(TextFiles.of(movie_files).lines(warehouse.spark))
    valid = (
        filter_by_status(parsed, LOADED)
        .filter("movieid1 IS NOT NULL")
        .select(*MOVIE_COLUMNS, *file_order_columns())
    )
    latest_first = [
        natural_sort_key(F.col("file_path")).desc(),
        F.desc("block_start"),
        F.desc("scan_id"),
    ]
    latest = materialize(
        top_n_per_group(valid, ["movieid1"], latest_first).select(*MOVIE_COLUMNS)
    )

    with warehouse.transaction():
        ratings = warehouse.read(ratings_table)
        movies = warehouse.read(movies_table)
        retractions = balanced_join(
            movies, latest.select("movieid1"), ["movieid1"]
        ).select(*MOVIE_COLUMNS, F.lit(-1))
        deltas = materialize(
            _aggregate_net_changes(
                latest.withColumn("copies_change", F.lit(1)).union(retractions)
            )
        )
        changed = materialize(latest.join(deltas, "movieid1", "semi"))

        def upsert(target: DataFrame, new_rows: DataFrame) -> DataFrame:
            flagged = balanced_join(
                target,
                changed.selectExpr("movieid1 AS _changed"),
                ["movieid1"],
                "left",
                ["_changed"],
            )
            return (
                flagged.filter("_changed IS NULL")
                .drop("_changed")
                .unionByName(new_rows, allowMissingColumns=True)
            )

        updates = {rejected(movies_table): rejected_lines(parsed)}
        if not changed.isEmpty():
            updates[movies_table] = upsert(movies, changed)
            updates[joined_table] = upsert(
                warehouse.read(joined_table),
                equi_join(ratings, changed, "movieid", "movieid1"),
            )
        warehouse.replace_all(updates)
    return _aggregate_net_changes(equi_join(ratings, deltas, "movieid", "movieid1"))


def merge_business_uploads(
    warehouse: Warehouse, table: str, files: DataFrame
) -> DataFrame:
    """Upsert files (`file_id`, `body`) into a business table, and return each business with its `action`.

    Unreadable files are quarantined, and listings missing a name or address are written to `<table>_set_aside`.
    """
    with parsed_files(files, BUSINESS_ENVELOPE) as elements, warehouse.transaction():
        listings = business_listings(warehouse.read(table), business_records(elements))
        merge_result, *_ = run_concurrently(
            warehouse.spark,
            lambda: _write_merge_result(warehouse, table, merge_businesses(listings)),
            lambda: warehouse.replace(rejected(table), unloadable_files(elements)),
            lambda: _set_aside(
                warehouse, f"{table}_set_aside", listings.filter(~has_business_keys())
            ),
        )
    return merge_result


def _aggregate_net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(*map(quoted, changes.drop("copies_change").columns))
    return grouped.agg(F.sum("copies_change").alias("copies_change")).filter(
        "copies_change != 0"
    )


def _set_aside(warehouse: Warehouse, table: str, listings: DataFrame) -> None:
    """Append listings to a quarantine table, skipping those already written by an earlier merge."""
    if warehouse.has(table):
        record_key = F.struct("business_id", "file_id", "record_no")
        existing_keys = warehouse.read(table).select(record_key.alias("_known"))
        listings = listings.join(
            existing_keys, record_key == F.col("_known"), "left_anti"
        )
    warehouse.append(table, listings)


def _write_merge_result(
    warehouse: Warehouse, table: str, merged: DataFrame
) -> DataFrame:
    merge_result = materialize(merged)
    warehouse.replace(table, merge_result.drop("action"))
    return merge_result

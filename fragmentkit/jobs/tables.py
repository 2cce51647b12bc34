"""Sort, join, partition and export warehouse tables by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.operators.buckets import equal_depth_ranges, route_by_ranges
from fragmentkit.operators.joins import equi_join
from fragmentkit.operators.ordering import sort_rows
from fragmentkit.operators.search import Point
from fragmentkit.operators.spatial.fragments import (
    balanced_spatial_fragments,
    fragment_bounding_boxes,
    fragments_within_radius,
)
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import scratch_scope
from fragmentkit.sources.movies import load_movies
from fragmentkit.sources.ratings import load_ratings
from fragmentkit.sources.text import TextFiles, with_dump_line, write_lines
from fragmentkit.sources.warehouse import Warehouse, metadata_table


def sort_table(
    warehouse: Warehouse,
    table: str,
    column: str,
    output: str,
    dump_path: str | None = None,
) -> DataFrame:
    """Overwrite `output` with the table sorted by `column`, adding `position` and dropping rows with no sort value.

    If `dump_path` is set, the rows are also exported as text in that order, from the same sort.
    """
    df = warehouse.read(table)
    sorted_df = sort_rows(df, column)
    writes = [lambda: warehouse.replace(output, sorted_df)]
    if dump_path:
        writes.append(
            lambda: write_lines(with_dump_line(sorted_df, df.columns), dump_path)
        )
    run_concurrently(warehouse.spark, *writes)
    return warehouse.read(output)


def join_tables(
    warehouse: Warehouse,
    left: str,
    right: str,
    left_key: str,
    right_key: str,
    output: str,
) -> DataFrame:
    """Overwrite `output` with the inner join of two tables, keeping all columns from both."""
    warehouse.replace(
        output,
        equi_join(warehouse.read(left), warehouse.read(right), left_key, right_key),
    )
    return warehouse.read(output)


def export_table(
    warehouse: Warehouse, table: str, path: str, columns: Sequence[str] | None = None
) -> TextFiles:
    """Overwrite `path` with one comma-separated line per row, including a trailing comma."""
    write_lines(with_dump_line(warehouse.read(table), columns), path)
    return TextFiles(path)


def sort_and_dump(
    warehouse: Warehouse, rating_files: str | TextFiles, column: str, dump_path: str
) -> DataFrame:
    """Load rating files as `ratings`, sort them into `sorted_ratings`, and export that table in sorted order."""
    load_ratings(warehouse, "ratings", rating_files)
    return sort_table(warehouse, "ratings", column, "sorted_ratings", dump_path)


def join_and_dump(
    warehouse: Warehouse,
    rating_files: str | TextFiles,
    movie_files: str | TextFiles,
    dump_path: str,
    rating_key: str = "movieid",
    movie_key: str = "movieid1",
) -> DataFrame:
    """Load `ratings` and `movies` from their files, join them into `rated_movies`, and export that table."""
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: load_ratings(warehouse, "ratings", rating_files),
            lambda: load_movies(warehouse, "movies", movie_files),
        )
        joined = join_tables(
            warehouse, "ratings", "movies", rating_key, movie_key, "rated_movies"
        )
    export_table(warehouse, "rated_movies", dump_path)
    return joined


def partition_equal_depth(
    warehouse: Warehouse, table: str, key: str, output: str, count: int = 5
) -> DataFrame:
    """Range-partition a table into fragments with near-equal row counts, and return the stored range metadata."""
    df = warehouse.read(table)
    with warehouse.transaction():
        warehouse.replace(metadata_table(output), equal_depth_ranges(df, key, count))
        ranges = warehouse.read(metadata_table(output))
        warehouse.replace(output, route_by_ranges(df, key, ranges), FRAGMENT)
    return ranges


def partition_by_location(
    warehouse: Warehouse, table: str, output: str, splits: int = 6
) -> DataFrame:
    """Partition businesses into 2 ** `splits` equal-sized spatial fragments, storing bounding boxes as metadata."""
    with warehouse.transaction(), scratch_scope(warehouse.spark):
        partitioned = balanced_spatial_fragments(warehouse.read(table), splits)
        # Rebalance to avoid small files: otherwise every task would write to each of the many fragments.
        warehouse.replace(output, partitioned.hint("rebalance", FRAGMENT), FRAGMENT)
        stored = warehouse.read(output)
        warehouse.replace(metadata_table(output), fragment_bounding_boxes(stored))
    return stored


def read_nearby_fragments(
    warehouse: Warehouse, table: str, point: Point, miles: float
) -> DataFrame:
    """Read a table written by `partition_by_location`, pruning fragments outside the search radius."""
    fragments = fragments_within_radius(
        warehouse.read(metadata_table(table)), *map(float, point), miles
    )
    return warehouse.read(table).filter(F.col(FRAGMENT).isin(fragments))

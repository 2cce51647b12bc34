"""Streaming file ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, RangeScheme
from fragmentkit.plans.sizing import coalesce_small_files
from fragmentkit.sources.businesses import (
    BUSINESS_ENVELOPE,
    collection_tables,
    read_business_files,
)
from fragmentkit.sources.envelopes import parsed_files
from fragmentkit.sources.ratings import RATING_COLUMNS, parse_rating_lines
from fragmentkit.sources.text import LOADED, TextFiles
from fragmentkit.sources.warehouse import Warehouse, rejected
from fragmentkit.streaming.feeds import file_feed
from fragmentkit.streaming.sink import start_stream


def load_rating_lines(
    lines: DataFrame,
    layout: RangeLayout,
    scheme: RangeScheme = FIVE_STAR_SCHEME,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of (`file_name`, `line`), append valid ratings to their range fragments and quarantine the rest."""
    warehouse = layout.warehouse
    parsed_df = parse_rating_lines(lines)
    layout.ensure(parsed_df.select(*RATING_COLUMNS), scheme)
    scheme = layout.scheme()
    is_valid = F.coalesce((F.col("status") == LOADED) & scheme.covers(), F.lit(False))
    classified_df = parsed_df.select(
        "file_name", F.when(~is_valid, F.col("line")).alias("line"), *RATING_COLUMNS
    )

    def append_batch(batch_df: DataFrame) -> None:
        valid_df = scheme.route(batch_df.filter("line IS NULL").select(*RATING_COLUMNS))
        rejected_df = batch_df.filter("line IS NOT NULL").select("file_name", "line")
        warehouse.append_all(
            {layout.name: valid_df, rejected(layout.name): rejected_df}
        )

    return start_stream(
        classified_df, warehouse, f"load_{layout.name}", append_batch, interval
    )


def load_business_files(
    input_dir: str,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append records from files arriving in `input_dir` to a collection, and log every file.

    A zero-byte file triggers a micro-batch but produces no rows, so each batch also checks for empty files that
    have not been logged yet.
    """
    spark = warehouse.spark
    with parsed_files(
        create_literal_df(spark, [], "file_name string, body string"), BUSINESS_ENVELOPE
    ) as empty_df:
        for name, df in collection_tables(table, empty_df).items():
            warehouse.ensure(name, df.schema)

    def append_batch(batch_df: DataFrame) -> None:
        empty_files = (
            TextFiles(input_dir)
            .empty_files(spark)
            .join(warehouse.read(rejected(table)), "file_name", "anti")
        )
        with parsed_files(
            coalesce_small_files(
                batch_df.unionByName(empty_files, allowMissingColumns=True)
            ),
            BUSINESS_ENVELOPE,
        ) as parsed_df:
            warehouse.append_all(collection_tables(table, parsed_df))

    files = read_business_files(spark, input_dir, file_feed(spark, files_per_batch))
    return start_stream(files, warehouse, f"load_{table}", append_batch, interval)

"""Input and output helpers shared by the queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.fragmenting import Layouts
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import new_unique_path
from fragmentkit.sources.archives import unpack_bodies
from fragmentkit.sources.ratings import RATING_COLUMNS
from fragmentkit.sources.schemas import TABLE_SCHEMAS
from fragmentkit.sources.tagged import tagged_records
from fragmentkit.sources.warehouse import Warehouse
from fragmentkit.streaming.feeds import parquet_feed

RECORD_COLUMNS = ("line_no", "tag", "join_key", "line")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_records(read_table(spark, data_dir, "tagged_lines")).select(
        *RECORD_COLUMNS
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parquet_feed(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse that can also read the tables in `data_dir` by name."""
    return Warehouse(
        spark, new_unique_path(spark, "warehouse"), str(data_dir), TABLE_SCHEMAS
    )


def store_in_both_layouts(warehouse: Warehouse) -> Layouts:
    """Write `ratings` to five range fragments and, in `load_seq` order, to five round-robin fragments."""
    ratings = warehouse.read("ratings").select("load_seq", *RATING_COLUMNS)
    layouts = Layouts.of(warehouse)
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: layouts.by_range.create(ratings),
            lambda: layouts.round_robin.create(ratings, "load_seq"),
        )
    return layouts


def unpack_business_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived uploads to a directory of `<file_id>.json` files and return its path."""
    files = read_table(spark, data_dir, "business_files")
    return unpack_bodies(
        files.selectExpr("concat(file_id, '.json') AS file_name", "body")
    )


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace an extracted upload's `file_name` with the `file_id` parsed from it, as the first column."""
    return df.selectExpr(
        "bigint(substring_index(file_name, '.', 1)) AS file_id", "*"
    ).drop("file_name")


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame with `report` and `line` columns."""
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("report"), "line")
            for name, df in reports.items()
        ),
    )

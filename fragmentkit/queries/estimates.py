"""Low-cost estimates for planning a sort, a join or a new layout."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT
from fragmentkit.operators import estimates
from fragmentkit.queries.inputs import read_table, read_tagged_records
from fragmentkit.sources.ratings import RATING_COLUMNS


def approx_sort_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 `rated_at` boundaries that split the ratings into 100 sort ranges of nearly equal size."""
    return estimates.estimate_sort_boundaries(
        read_table(spark, data_dir, "ratings"), "rated_at"
    )


def approx_fragment_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per range fragment, and across all five as fragment -1."""
    routed = FIVE_STAR_SCHEME.route(read_table(spark, data_dir, "ratings"))
    columns_by_alias = {"user_estimate": "userid", "movie_estimate": "movieid"}
    return estimates.estimate_distinct_counts(
        routed, FRAGMENT, FIVE_STAR_SCHEME.count, columns_by_alias
    )


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movie IDs with at least 0.2% of the ratings, which could cause join skew."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), "movieid"
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the output row count of the join between the tagged input's R and S relations."""
    records = read_tagged_records(spark, data_dir)
    size_estimate = estimates.estimate_join_size(
        records.filter("tag = 'R'"), records.filter("tag = 'S'"), "join_key"
    )
    return size_estimate.withColumnsRenamed(
        {"left_rows": "r_lines", "right_rows": "s_lines"}
    )


def sample_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified by range fragment."""
    routed = FIVE_STAR_SCHEME.route(
        read_table(spark, data_dir, "ratings").select("load_seq", *RATING_COLUMNS)
    )
    return estimates.stratified_sample(routed, FRAGMENT, "load_seq")

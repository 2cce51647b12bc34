"""Range and point queries that report the fragment containing each match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.text import concat_delimited
from fragmentkit.layouts.base import Layout
from fragmentkit.layouts.scheme import FRAGMENT

# Fragment name prefix used in reports for each scheme; the fragment number is appended.
FRAGMENT_PREFIXES = {
    "range": "RangeRatingsPart",
    "round_robin": "RoundRobinRatingsPart",
}


def range_query(
    layouts: Sequence[Layout], low: float, high: float, column: str = "rating"
) -> DataFrame:
    """Return the rows with `low <= column <= high`, once per layout, with `fragment_name` as the first column."""
    dfs = (
        layout.between(low, high, column).withColumn(
            "scheme", F.lit(layout.scheme_name)
        )
        for layout in layouts
    )
    return with_fragment_name(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    )


def point_query(
    layouts: Sequence[Layout], value: float, column: str = "rating"
) -> DataFrame:
    """Run `range_query` for a single value. A range layout scans only one fragment."""
    return range_query(layouts, value, value, column)


def with_fragment_name(df: DataFrame) -> DataFrame:
    """Replace `scheme` and `fragment` with a leading `fragment_name` column. Drop rows with an unknown scheme."""
    prefixes = F.create_map(
        *(F.lit(text) for pair in FRAGMENT_PREFIXES.items() for text in pair)
    )
    fragment_name = F.concat(
        prefixes[F.col("scheme")], F.col(FRAGMENT).cast("string")
    ).alias("fragment_name")
    return (
        df.filter(F.col("scheme").isin(*FRAGMENT_PREFIXES))
        .select(fragment_name, "*")
        .drop("scheme", FRAGMENT)
    )


def format_report_lines(matches_df: DataFrame) -> DataFrame:
    """Format each match as a comma-separated `line`, e.g. `RangeRatingsPart2,7,1020,3.0`."""
    return matches_df.select(concat_delimited(*matches_df.columns).alias("line"))

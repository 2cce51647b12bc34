"""The range partitioning scheme that maps values to fragments."""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.numbers import equal_width_edges, interval_index
from fragmentkit.functions.text import quoted

FRAGMENT = "fragment"
LOWEST_RATING, HIGHEST_RATING = 0.0, 5.0


@dataclass(frozen=True)
class RangeScheme:
    """Fragment i holds values of `column` in (edges[i], edges[i + 1]]; fragment 0 also includes edges[0]."""

    edges: tuple[float, ...]
    column: str = "rating"

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or not all(
            low < high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"a range scheme needs two or more rising edges, got {self.edges}"
            )

    @classmethod
    def equal_width(
        cls,
        count: int,
        low: float = LOWEST_RATING,
        high: float = HIGHEST_RATING,
        column: str = "rating",
    ) -> "RangeScheme":
        require_positive_int(count, "the fragment count")
        low, high = float(low), float(high)
        return cls((low, *equal_width_edges(low, high, count), high), column)

    @classmethod
    def from_bounds(
        cls, bounds: Iterable[Row], column: str = "rating"
    ) -> "RangeScheme":
        """Build a scheme from the `lower_edge` and `upper_edge` of contiguous fragments."""
        return cls(
            tuple(
                sorted(
                    {
                        edge
                        for row in bounds
                        for edge in (row.lower_edge, row.upper_edge)
                    }
                )
            ),
            column,
        )

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    def covers(self) -> Column:
        """Return a predicate matching rows within the scheme's range. Null and NaN never match."""
        return F.col(quoted(self.column)).between(self.edges[0], self.edges[-1])

    def fragment(self) -> Column:
        """Return each row's fragment index, or null if the row is outside the scheme."""
        return F.when(self.covers(), self.nearest_fragment(self.column))

    def nearest_fragment(self, column: str) -> Column:
        """Return the fragment index for `column`, clamping out-of-range values to the first or last fragment."""
        return interval_index(column, self.edges[1:-1], closed_above=True)

    def route(self, df: DataFrame) -> DataFrame:
        """Filter to the rows covered by the scheme and add their `fragment` column."""
        return df.filter(self.covers()).withColumn(
            FRAGMENT, self.nearest_fragment(self.column)
        )

    def misfits(self, df: DataFrame) -> DataFrame:
        """Return the rows that `route` drops: those with an out-of-range, null or NaN value."""
        return df.filter(~F.coalesce(self.covers(), F.lit(False)))

    def overlapping(self, low: float, high: float) -> range:
        """Return the indices of the fragments that overlap [low, high]."""
        if not (low <= high and low <= self.edges[-1] and high >= self.edges[0]):
            return range(0)
        inner_edges = self.edges[1:-1]
        return range(bisect_left(inner_edges, low), bisect_left(inner_edges, high) + 1)

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return one row per fragment with its `lower_edge` and `upper_edge`."""
        rows = [
            (index, float(low), float(high))
            for index, (low, high) in enumerate(pairwise(self.edges))
        ]
        return create_literal_df(
            spark, rows, "fragment int, lower_edge double, upper_edge double"
        )

    def describe(self, routed_df: DataFrame) -> DataFrame:
        """Return `bounds` with `row_count`, `observed_min` and `observed_max` per fragment, including empty ones."""
        column = quoted(self.column)
        stats_df = routed_df.groupBy(FRAGMENT).agg(
            F.count("*").alias("row_count"),
            F.min(column).alias("observed_min"),
            F.max(column).alias("observed_max"),
        )
        return (
            self.bounds(routed_df.sparkSession)
            .join(stats_df, FRAGMENT, "left")
            .fillna({"row_count": 0})
        )


FIVE_STAR_SCHEME = RangeScheme.equal_width(5)

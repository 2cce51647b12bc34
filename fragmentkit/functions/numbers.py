"""Numeric parsing and binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fragmentkit.functions.literals import Number, number_sql
from fragmentkit.functions.text import quoted

# Matches a decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_double(text: Column) -> Column:
    """Parse `text` as a double, or return null if invalid. A plain cast would also accept `NaN`, `1d` or `0x1p3`."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def as_double(df: DataFrame, col_name: str) -> Column:
    """Convert a numeric or string column to double."""
    column = F.col(quoted(col_name))
    is_numeric = isinstance(df.schema[col_name].dataType, NumericType)
    return column.cast("double") if is_numeric else parse_double(column)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that `min` and `max` ignore it."""
    return F.when(~F.isnan(value), value)


def interval_index(
    col_name: str, edges: Sequence[Number], *, closed_above: bool
) -> Column:
    """Return the zero-based bin index of a column's value, using binary search over ascending `edges`.

    A value equal to an edge falls in the lower bin if `closed_above`, and in the upper bin otherwise.
    Null and NaN fall in the last bin.
    """
    operator = "<=" if closed_above else "<"

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{quoted(col_name)} {operator} {number_sql(edges[mid])}"
        return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(edges)))


def equal_width_edges(low: Number, high: Number, bin_count: int) -> list[Number]:
    """Return the inner edges of `bin_count` equal-width bins. Integer bounds use exact ceiling division."""
    if isinstance(low, int) and isinstance(high, int):
        return [low - (low - high) * i // bin_count for i in range(1, bin_count)]
    return [float(low + (high - low) * i / bin_count) for i in range(1, bin_count)]

"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression once per row however often it is referenced.

    Spark inlines a projected column's expression into every filter that references it. It cannot inline the output
    of a generator, which here yields exactly one row. Filters on other columns are still pushed down to the scan.
    """
    with_struct = df.withColumn(
        "_once",
        F.explode(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))),
    )
    return with_struct.drop(*columns).select("*", "_once.*").drop("_once")

"""Convert small Python collections to Spark literals."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Number = int | float


def number_sql(value: Number) -> str:
    """Format a number as an exact SQL literal: a double, a bigint, or a decimal if it overflows bigint."""
    if isinstance(value, int):
        return f"{value}L" if -(2**63) <= value < 2**63 else f"{value}BD"
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[Number]) -> Column:
    """Build an array literal as a single expression, avoiding one JVM call per element."""
    return F.expr(f"array({', '.join(map(number_sql, values))})")


def map_lookup(mapping: Mapping[int, Number], key: Column) -> Column:
    """Return `mapping[key]` as a column, or null if the key is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(array_literal(mapping), array_literal(mapping.values())), key
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics for the optimizer and needs no Python worker to scan."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

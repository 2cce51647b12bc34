"""Salting to distribute the rows of a skewed key across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fragmentkit.functions.text import quoted

EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


def row_salt(df: DataFrame) -> Column:
    """Return a well-distributed per-row salt that is stable across task retries.

    A random salt depends on row order within a task, so a retry could drop or duplicate rows.
    This salt hashes the row's values and input partition ID, which also separates identical rows from different
    partitions. Floating-point columns are excluded because a recomputed sum may differ in its last bit.
    """
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, EXACT_TYPES)
    ]
    return F.xxhash64(*hash_cols, F.spark_partition_id())

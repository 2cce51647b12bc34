"""Global row numbers and running totals.

An unpartitioned window would move the whole table into one task. Instead, the table is range-partitioned, each
partition is processed independently, and only per-partition totals are collected to compute global offsets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragmentkit.functions.literals import array_literal
from fragmentkit.functions.salts import row_salt
from fragmentkit.functions.text import natural_sort_key, quoted
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.scratch import checkpoint, materialize
from fragmentkit.plans.sizing import shuffle_partitions

POSITION = "position"

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
ROW_BITS = 33
# Target number of sequence blocks per shuffle partition, and a cap that bounds the list of block offsets.
BLOCKS_PER_PARTITION, MAX_BLOCKS = 16, 1 << 16
# Blocks with at most this many rows always fit in a single task.
SMALL_BLOCK_ROWS = 100_000


class NumberedRows(NamedTuple):
    """Rows whose `POSITION` runs from 1 to `total` without gaps."""

    rows: DataFrame
    total: int


class RunningTotals(NamedTuple):
    """Rows with running totals, and the grand total of each summed column."""

    rows: DataFrame
    totals: dict[str, int]


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = POSITION
) -> NumberedRows:
    """Sort rows and prepend a row number column. Ties are ordered arbitrarily.

    Salting lets equal keys span several partitions, so a hot key does not overload a task.
    """
    if output_col in df.columns:
        raise ValueError(f"the table already has a column named {output_col!r}")
    partitioned = (
        df.withColumn("_salt", row_salt(df))
        .repartitionByRange(*order_by, "_salt")
        .drop("_salt")
    )
    ordered = checkpoint(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_id", ROW_BITS).cast("int")
    offsets = _start_offsets(dict(ordered.groupBy(partition_id).count().collect()))
    id_offsets = array_literal(
        offset + 1 - (index << ROW_BITS) for index, offset in enumerate(offsets)
    )
    position = (F.col("_id") + id_offsets[partition_id]).alias(output_col)
    return NumberedRows(ordered.select(position, *map(quoted, df.columns)), offsets[-1])


def sort_rows(df: DataFrame, key: str, keep_nulls: bool = False) -> DataFrame:
    """Sort ascending by `key` and add a `POSITION` column so the order can be restored after writing.

    Rows with a null key are dropped, or sorted last if `keep_nulls` is set. NaN sorts after all numbers.
    """
    key_col = F.col(quoted(key))
    filtered = df if keep_nulls else df.filter(key_col.isNotNull())
    return number_rows(filtered, [key_col.asc_nulls_last()]).rows


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], sum_cols: Mapping[str, str]
) -> RunningTotals:
    """Add exclusive prefix sums of integer columns; `sum_cols` maps each output column to its source column.

    `order_by` must uniquely identify each row.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(source).alias(source) for source in sum_cols.values()))
        .collect()
    )
    offsets = {
        source: _start_offsets(
            {row["_range"]: int(row[source]) for row in partition_sums}
        )
        for source in sum_cols.values()
    }
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: array_literal(offsets[source])[F.col("_range")]
        + F.sum(source).over(window)
        - F.col(source)
        for name, source in sum_cols.items()
    }
    return RunningTotals(
        partitioned.withColumns(prefix_sums).drop("_range"),
        {source: offsets[source][-1] for source in offsets},
    )


def number_by_sequence(
    df: DataFrame, sequence_col: str, output_col: str = POSITION
) -> NumberedRows:
    """Number rows by an integer column that may have gaps. Raise `ValueError` if it contains nulls.

    The value range is split into equal-width blocks that are numbered independently, which avoids a checkpoint.
    If skew makes a block too large for one task, this falls back to range partitioning with `number_rows`.
    `df` is scanned three times; two of the scans read only the sequence column.
    """
    value = F.col(quoted(sequence_col)).cast("bigint")
    num_partitions = shuffle_partitions(df.sparkSession)
    min_value, max_value, null_count = df.agg(
        F.min(value), F.max(value), F.count_if(value.isNull())
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} rows have no place in the order, because their {sequence_col!r} is null"
        )
    min_value = min_value or 0
    max_value = max_value or 0
    shift = (
        (max_value - min_value)
        // min(BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS)
    ).bit_length()
    block_id = (F.shiftright(value, shift) - (min_value >> shift)).cast("int")
    block_sizes = dict(df.groupBy(block_id).count().collect())
    offsets = _start_offsets(block_sizes)
    if max(block_sizes.values(), default=0) > max(
        2 * offsets[-1] / num_partitions, SMALL_BLOCK_ROWS
    ):
        return number_rows(df, [value], output_col)
    position = array_literal(offsets)[block_id] + F.row_number().over(
        Window.partitionBy(block_id).orderBy(value)
    )
    return NumberedRows(
        df.select(position.alias(output_col), *map(quoted, df.columns)), offsets[-1]
    )


def file_order_columns() -> list[Column]:
    """Return columns that capture line order. Select them immediately after the last filter of a text scan."""
    return [
        F.col("file_path"),
        F.col("block_start"),
        F.monotonically_increasing_id().alias("scan_id"),
    ]


def number_in_file_order(df: DataFrame, output_col: str = POSITION) -> NumberedRows:
    """Number a materialized table that has `file_order_columns` by file name and line, without sorting it.

    Scan ids are consecutive within a file block, so only the per-block summary needs sorting.
    """
    block_keys = ["file_path", "block_start"]
    blocks = df.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.min("scan_id").alias("first_id")
    )
    cumulative, totals = with_prefix_sums(
        blocks, [natural_sort_key(F.col("file_path")), *block_keys], {"before": "size"}
    )
    id_offsets = materialize(
        cumulative.select(*block_keys, F.expr("before + 1 - first_id AS _shift"))
    )
    numbered = balanced_join(df, id_offsets, block_keys).select(
        F.expr("scan_id + _shift").alias(output_col), "*"
    )
    return NumberedRows(numbered.drop(*block_keys, "scan_id", "_shift"), totals["size"])


def _start_offsets(sizes: Mapping[int, int]) -> list[int]:
    """Return the start offset of each range, followed by the total size."""
    return list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=-1) + 1)),
            initial=0,
        )
    )

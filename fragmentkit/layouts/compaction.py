"""Compaction of the small files that inserts leave in a layout's fragments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.text import quoted
from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import number_rows, with_prefix_sums
from fragmentkit.plans.scratch import materialize, scratch_scope
from fragmentkit.sources.warehouse import FILE, FILE_BYTES, FILE_ROW, Warehouse


def compact_fragments(
    warehouse: Warehouse, table: str, target_rows: int = 100_000
) -> None:
    """Compact files under half of `target_rows` into full-size files, leaving at most one small file per fragment.

    Rows stay in their fragments. Larger files are read only for their row counts and are not rewritten. The new
    files replace the old ones atomically.
    """
    require_positive_int(target_rows, "the target file size")
    if warehouse.bucketing(table):
        raise ValueError(
            f"{table} is kept in buckets by key, which each upsert rewrites whole"
        )
    with warehouse.transaction(), scratch_scope(warehouse.spark):
        stored_df = warehouse.read_with_files(table)
        files_df = materialize(
            stored_df.groupBy(FRAGMENT, FILE, FILE_BYTES).agg(
                F.count("*").alias("size")
            )
        )
        small_df = files_df.filter(2 * F.col("size") < target_rows)
        to_compact_df = materialize(
            small_df.join(
                small_df.groupBy(FRAGMENT).count().filter("count > 1"), FRAGMENT, "semi"
            )
        )
        (max_bytes,) = to_compact_df.agg(F.max(FILE_BYTES)).first()
        if max_bytes is None:
            return
        df = balanced_join(
            stored_df.filter(F.col(FILE_BYTES) <= max_bytes),
            _with_file_prefix_sums(to_compact_df, "size"),
            [FILE],
        )
        assigned_df = df.withColumn(
            "_new_file", F.expr(f"(_before + {FILE_ROW}) div {target_rows}")
        )
        compacted_df = repartition_one_per_key(
            assigned_df, [FRAGMENT, "_new_file"]
        ).select(*map(quoted, warehouse.read(table).columns))
        warehouse.swap_files(
            table,
            to_compact_df,
            files_df.join(to_compact_df, FILE, "anti"),
            compacted_df,
        )


def with_file_numbers(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a layout's rows with `file_no`, the zero-based index of each row's file within its fragment."""
    stored_df = warehouse.read_with_files(table).drop(FILE_BYTES, FILE_ROW)
    files_df = materialize(
        stored_df.select(FRAGMENT, FILE, F.lit(1).alias("one")).distinct()
    )
    file_numbers_df = _with_file_prefix_sums(files_df, "one").selectExpr(
        FILE, "int(_before) AS file_no"
    )
    return balanced_join(stored_df, file_numbers_df, [FILE]).drop(FILE)


def repartition_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to one partition, and so one output file, per combination of `keys`, which must be non-null."""
    groups_df, group_count = number_rows(df.select(*keys).distinct(), keys, "_task")
    routed_df = balanced_join(df, materialize(groups_df), keys).repartitionById(
        max(group_count, 1), F.col("_task").cast("int")
    )
    return routed_df.select(*map(quoted, df.columns))


def _with_file_prefix_sums(files_df: DataFrame, column: str) -> DataFrame:
    """Return each `FILE` with `_before`, the exclusive prefix sum of `column` within its fragment."""
    sums_df = materialize(
        with_prefix_sums(files_df, [FRAGMENT, FILE], {"_before": column}).rows
    )
    offsets_df = sums_df.groupBy(FRAGMENT).agg(F.min("_before").alias("_start"))
    return materialize(
        balanced_join(sums_df, offsets_df, [FRAGMENT]).selectExpr(
            FILE, "_before - _start AS _before"
        )
    )

"""Validation of sort and join output without rerunning the sort or join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, VariantType

from fragmentkit.functions.text import quoted
from fragmentkit.operators.join_profiles import join_key_counts
from fragmentkit.operators.joins import resolve_name_collisions
from fragmentkit.operators.ordering import POSITION

LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def verify_sort(source: DataFrame, output: DataFrame, key: str) -> DataFrame:
    """Return a one-row report on whether `output` is `source`, excluding null keys, numbered in `key` order.

    `bad_positions` counts the positions that are null, duplicated or follow a gap. `inversions` counts those whose
    key is smaller than the previous key. `same_rows` compares order-independent checksums.
    """
    quoted_key = quoted(key)
    # Emit each row at its own position and the next, so grouping by position compares adjacent rows.
    stack_expr = f"stack(2, bigint({POSITION}), true, try_add({POSITION}, 1L), false) AS (slot, is_own)"
    stacked = output.selectExpr(stack_expr, f"{quoted_key} AS key")
    position_stats = stacked.groupBy("slot").agg(
        F.expr("count_if(is_own) AS holders"),
        F.expr("count_if(NOT is_own) > 0 OR slot <=> 1 AS follows"),
        F.expr(
            "min(if(is_own, key, NULL)) < max(if(is_own, NULL, key)) AS is_inverted"
        ),
    )
    checksum = _checksum(source.schema)
    expected = source.filter(f"{quoted_key} IS NOT NULL")
    checks = (
        position_stats.selectExpr(
            "holders",
            "holders > int(slot IS NOT NULL) OR NOT follows AS is_bad",
            "is_inverted",
        )
        .unionByName(
            output.select(checksum.alias("checksum")), allowMissingColumns=True
        )
        .unionByName(
            expected.select((-checksum).alias("checksum")), allowMissingColumns=True
        )
    )
    report = checks.selectExpr(
        "coalesce(sum(holders), 0) AS output_rows",
        "count_if(is_bad) AS bad_positions",
        "count_if(is_inverted) AS inversions",
        "coalesce(sum(checksum), 0) = 0 AS same_rows",
    )
    return report.withColumn(
        "is_sound", F.expr("same_rows AND bad_positions + inversions = 0")
    )


def verify_join(
    left: DataFrame, right: DataFrame, output: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return a one-row report comparing each join key's `output` row count with the product of its input counts.

    `stray_rows` counts the output rows whose join keys are null or unequal, which a correct join cannot produce.
    """
    output_right_key = resolve_name_collisions(left.columns, right.columns).get(
        right_key, right_key
    )
    matched_key = F.when(
        F.col(quoted(left_key)) == F.col(quoted(output_right_key)),
        F.col(quoted(left_key)),
    )
    expected_counts = join_key_counts(left, right, left_key, right_key).selectExpr(
        "key", "left_rows * right_rows AS due"
    )
    combined = expected_counts.withColumn("made", F.lit(0)).union(
        output.select(matched_key, F.lit(0), F.lit(1))
    )
    counts_by_key = combined.groupBy("key").agg(
        F.sum("due").alias("due"), F.sum("made").alias("made")
    )
    report = counts_by_key.selectExpr(
        "sum(due) AS due_rows",
        "sum(made) AS output_rows",
        "count_if(made < due) AS keys_short",
        "count_if(made > due AND key IS NOT NULL) AS keys_over",
        "sum(if(key IS NULL, made, 0)) AS stray_rows",
    )
    return report.fillna(0).withColumn(
        "is_sound", F.expr("keys_short + keys_over + stray_rows = 0")
    )


def _checksum(schema: StructType) -> Column:
    """Hash a row's values. Spark's hash skips nulls, so null flags are added. Nested values are serialized to JSON."""
    hash_inputs = []
    for field in schema:
        value = F.col(quoted(field.name))
        is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_inputs += [
            value.isNull(),
            (
                value
                if is_primitive
                else F.to_json(F.struct(value), LOSSLESS_JSON_OPTIONS)
            ),
        ]
    return F.xxhash64(*hash_inputs).cast("decimal(20,0)")

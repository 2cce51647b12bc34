"""Joins between the relations of a tagged input, whose records have `tag`, `join_key` and `line` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.operators.joins import balanced_join, rebalance_join_fan_out
from fragmentkit.plans.scratch import materialize
from fragmentkit.sources.tagged import FIELD_SEPARATOR


def join_relations(records: DataFrame, tags: Sequence[str] = ("R", "S")) -> DataFrame:
    """Inner join the tagged relations, returning `join_key` and the matching lines concatenated in tag order.

    With more than two relations, keys missing from any relation are filtered out first, so no intermediate
    result is larger than the output, and the largest relation is joined last.
    """
    if len(set(tags)) != len(tags) or len(tags) < 2:
        raise ValueError(f"a join needs two or more different tags, got {tags!r}")
    line_columns = [f"line{i}" for i in range(len(tags))]
    relations = [
        _filter_by_tags(records, tag).selectExpr("join_key", f"line AS line{i}")
        for i, tag in enumerate(tags)
    ]
    if len(tags) > 2:
        count_columns = [f"count{i}" for i in range(len(tags))]
        common_keys = materialize(
            _count_lines_by_key(records, tags).filter(F.least(*count_columns) > 0)
        )
        row_counts = common_keys.groupBy().sum(*count_columns).fillna(0).first()
        join_order = sorted(range(len(tags)), key=lambda i: row_counts[i])
        relations = [
            common_keys.select("join_key"),
            *(relations[i] for i in join_order),
        ]

    joined = balanced_join(
        *rebalance_join_fan_out(*relations[:2], "join_key", "join_key"), ["join_key"]
    )
    for relation in relations[2:]:
        joined = balanced_join(joined, relation, ["join_key"], costly_left=True)
    return joined.select(
        "join_key", F.concat_ws(FIELD_SEPARATOR, *line_columns).alias("line")
    )


def unmatched_lines(
    records: DataFrame, left_tag: str = "R", right_tag: str = "S"
) -> DataFrame:
    """Return the records of either relation whose join key has no match in the other."""
    unmatched_keys = (
        _count_lines_by_key(records, [left_tag, right_tag])
        .filter("least(count0, count1) = 0")
        .select("join_key")
    )
    return balanced_join(
        _filter_by_tags(records, left_tag, right_tag), unmatched_keys, ["join_key"]
    ).select(*records.columns)


def join_totals(
    records: DataFrame,
    group: Column,
    amount: Column,
    left_tag: str = "R",
    right_tag: str = "S",
) -> DataFrame:
    """Compute a join's `pair_count`, `key_count` and `total_amount` for each `group` of the left relation.

    `amount` is evaluated on the right relation. Both sides are pre-aggregated by join key to avoid fan-out.
    """
    left = (
        _filter_by_tags(records, left_tag)
        .groupBy("join_key", group.alias("group"))
        .agg(F.count("*").alias("copies"))
    )
    right_aggs = F.count("*").alias("partners"), F.sum(amount).alias("amount")
    right = _filter_by_tags(records, right_tag).groupBy("join_key").agg(*right_aggs)
    joined = balanced_join(left, right, ["join_key"])
    return joined.groupBy("group").agg(
        F.expr("sum(copies * partners) AS pair_count"),
        F.expr("count(*) AS key_count"),
        F.expr("coalesce(sum(copies * amount), 0) AS total_amount"),
    )


def _filter_by_tags(records: DataFrame, *tags: str) -> DataFrame:
    return records.filter(F.col("tag").isin(*tags))


def _count_lines_by_key(records: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Count the lines for each join key, with one column per tag: `count0`, `count1`, etc."""
    count_exprs = (
        F.count_if(F.col("tag") == tag).alias(f"count{i}") for i, tag in enumerate(tags)
    )
    return _filter_by_tags(records, *tags).groupBy("join_key").agg(*count_exprs)

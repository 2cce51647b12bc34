"""Validate that stored fragments contain exactly the source rows, each in the correct fragment."""

from collections import Counter
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import IntegrityError, require_positive_int
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.text import quoted
from fragmentkit.layouts.base import is_declared_fragment
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.round_robin import RoundRobinLayout
from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize


def fragment_counts(stored: DataFrame, declared: Mapping[str, int]) -> DataFrame:
    """Return the `row_count` of every declared or non-empty fragment.

    `stored` has the columns `scheme` and `fragment`, and `declared` maps each scheme to its fragment count.
    """
    seed_rows = [
        (scheme, fragment, True, 0)
        for scheme, count in declared.items()
        for fragment in range(count)
    ]
    seed = create_literal_df(
        stored.sparkSession,
        seed_rows,
        "scheme string, fragment int, declared boolean, size int",
    )
    return (
        seed.union(stored.selectExpr("scheme", FRAGMENT, "false", "1"))
        .groupBy("scheme", FRAGMENT)
        .agg(F.bool_or("declared").alias("declared"), F.sum("size").alias("row_count"))
    )


def verify_fragmentation(
    source: DataFrame,
    stored: DataFrame,
    fragment_count: int,
    expected_fragment: Column | None = None,
) -> DataFrame:
    """Compare fragments with their source as multisets over the source columns, and return a one-row summary.

    Rows are compared by value with null-safe equality, so a duplicate of one row cannot mask another that is missing.
    `expected_fragment` gives each row's correct fragment; if omitted, no rows are counted as misplaced.
    """
    cols = [quoted(name) for name in source.columns]
    is_placed = (
        F.lit(True)
        if expected_fragment is None
        else expected_fragment.eqNullSafe(F.col(FRAGMENT))
    )
    kind = (
        F.when(~is_declared_fragment(fragment_count), "undeclared")
        .when(is_placed, "placed")
        .otherwise("misplaced")
    )
    combined = source.select(*cols, F.lit("source").alias("_kind")).union(
        stored.select(*cols, kind)
    )
    row_counts = combined.groupBy(*cols).agg(
        F.expr("count_if(_kind = 'source') AS _due"),
        F.expr("count_if(_kind != 'source') AS _stored"),
        F.expr("count_if(_kind = 'undeclared') AS _undeclared"),
        F.expr("count_if(_kind = 'misplaced') AS _misplaced"),
    )
    totals = row_counts.selectExpr(
        "sum(_due) AS source_rows",
        "sum(_stored) AS layout_rows",
        "sum(greatest(_due - _stored, 0)) AS missing_rows",
        "sum(greatest(_stored - _due, 0)) AS extra_rows",
        "sum(_undeclared) AS undeclared_rows",
        "sum(_misplaced) AS misplaced_rows",
    )
    return totals.fillna(0).selectExpr(
        "*",
        "missing_rows = 0 AS is_complete",
        "extra_rows = 0 AS is_disjoint",
        "missing_rows = 0 AND extra_rows = 0 AS reconstructs",
    )


def verify_rotation(
    source: DataFrame, stored: DataFrame, fragment_count: int
) -> DataFrame:
    """Compare fragment sizes with those expected from round-robin partitioning of `source`.

    Returns one row per declared or non-empty fragment. `missing_rows`, `extra_rows` and `is_sound` describe the
    whole layout and are the same in every row.
    """
    require_positive_int(fragment_count, "the fragment count")
    counts = fragment_counts(
        stored.withColumn("scheme", F.lit("")), {"": fragment_count}
    )
    summary, sizes = run_concurrently(
        source.sparkSession,
        verify_fragmentation(source, stored, fragment_count).first,
        lambda: materialize(counts),
    )
    base_size, remainder = divmod(summary.source_rows, fragment_count)
    expected = f"if(declared, {base_size}L + int({FRAGMENT} < {remainder}), 0)"
    checks = sizes.selectExpr(
        FRAGMENT,
        "row_count",
        f"{expected} AS due_rows",
        f"row_count = {expected} AS fits_rotation",
    )
    is_valid = summary.reconstructs and checks.filter("NOT fits_rotation").isEmpty()
    exprs = (
        f"{summary.missing_rows}L AS missing_rows",
        f"{summary.extra_rows}L AS extra_rows",
        f"{is_valid} AS is_sound",
    )
    return checks.selectExpr("*", *exprs)


def check_layouts(
    source: DataFrame, fragment_count: int, *layouts: RangeLayout | RoundRobinLayout
) -> None:
    """Raise `IntegrityError` unless each layout has `fragment_count` fragments and exactly the expected source rows.

    A range layout must contain the rows it covers, each in the correct fragment. A round-robin layout must contain
    all rows, in fragments of the expected sizes. All layouts are compared with the source in a single shuffle.
    """
    spark = source.sparkSession
    cols = [quoted(name) for name in source.columns]
    predicates = run_concurrently(
        spark,
        *(
            partial(_build_layout_predicates, layout, fragment_count)
            for layout in layouts
        ),
    )
    tagged_dfs = [
        source.select(*cols, F.lit(-1).alias("_layout"), F.lit(True).alias("_in_place"))
    ]
    mismatch_exprs = []
    for index, (layout, (is_expected, is_placed)) in enumerate(
        zip(layouts, predicates, strict=True)
    ):
        tagged_dfs.append(layout.rows().select(*cols, F.lit(index), is_placed))
        is_layout = F.col("_layout") == index
        is_source = F.col("_layout") == -1
        delta = F.count_if(is_layout) - F.count_if(is_source & is_expected)
        mismatch_exprs.append(
            (F.abs(delta) + F.count_if(is_layout & ~F.col("_in_place"))).alias(
                f"_faults{index}"
            )
        )
    mismatches = reduce(DataFrame.union, tagged_dfs).groupBy(*cols).agg(*mismatch_exprs)
    totals = mismatches.groupBy().sum(*mismatches.columns[len(cols) :]).first()
    for layout, count in zip(layouts, totals, strict=True):
        if count:
            raise IntegrityError(
                f"{layout.name} does not match its source: {count} rows are lost, extra or misplaced"
            )


def _build_layout_predicates(
    layout: RangeLayout | RoundRobinLayout, fragment_count: int
) -> tuple[Column, Column]:
    """Run the checks that do not need the source, and return two predicates.

    The first selects source rows expected in the layout; the second tests that a stored row is in the correct fragment.
    """
    if isinstance(layout, RangeLayout):
        scheme = layout.scheme()
        declared_count = scheme.count
        predicates = (scheme.covers(), scheme.fragment().eqNullSafe(F.col(FRAGMENT)))
    else:
        rotation = layout.rotation()
        sizes = Counter(dict(layout.rows().groupBy(FRAGMENT).count().collect()))
        if sizes != Counter(dict(enumerate(rotation.sizes()))):
            raise IntegrityError(
                f"{layout.name} has fragment sizes {dict(sizes)}, which do not fit {rotation}"
            )
        declared_count = rotation.fragment_count
        predicates = (F.lit(True), F.lit(True))
    if declared_count != fragment_count:
        raise IntegrityError(
            f"{layout.name} has {declared_count} fragments, but {fragment_count} were asked for"
        )
    return predicates

"""Jobs that repair, resize and rebalance stored fragments.

Each job takes the stored rows, including their `fragment` column, and a target layout. To run in place, pass
`layout.rows()` and `layout`: the old fragments stay readable until the new ones are fully written.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import map_lookup
from fragmentkit.functions.numbers import interval_index
from fragmentkit.functions.text import quoted
from fragmentkit.layouts.audit import check_layouts
from fragmentkit.layouts.base import is_declared_fragment
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.round_robin import RoundRobinState, RoundRobinLayout
from fragmentkit.layouts.scheme import FRAGMENT, RangeScheme
from fragmentkit.operators.ordering import number_rows
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.sources.warehouse import rejected

NO_FRAGMENT = -1


def plan_range_repairs(
    stored_df: DataFrame, reference_df: DataFrame, scheme: RangeScheme
) -> DataFrame:
    """Return each distinct (row, fragment) pair with a count mismatch; `copies_change` is expected minus actual."""
    expected_df = scheme.route(reference_df).withColumn("copies_change", F.lit(1))
    return (
        expected_df.unionByName(stored_df.withColumn("copies_change", F.lit(-1)))
        .groupBy(FRAGMENT, *map(quoted, reference_df.columns))
        .agg(F.sum("copies_change").alias("copies_change"))
        .filter("copies_change != 0")
    )


def repair(
    stored_df: DataFrame,
    target: RangeLayout,
    reference_df: DataFrame,
    scheme: RangeScheme,
) -> DataFrame:
    """Rebuild range fragments from a trusted reference copy, validate the result, and return the changes."""
    warehouse = target.warehouse
    log_table = f"{target.name}_repairs"
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                log_table, plan_range_repairs(stored_df, reference_df, scheme)
            ),
            lambda: target.create(reference_df, scheme),
        )
        check_layouts(reference_df, scheme.count, target)
    return warehouse.read(log_table)


def resize(stored_df: DataFrame, target: RangeLayout, scheme: RangeScheme) -> DataFrame:
    """Repartition stored rows by a new scheme and return the row count for each (old, new) fragment pair.

    Rows outside the new scheme are quarantined and counted under `NO_FRAGMENT`.
    """
    warehouse = target.warehouse
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: target.create(stored_df.drop(FRAGMENT), scheme),
            lambda: warehouse.append(rejected(target.name), scheme.misfits(stored_df)),
        )
    new_fragment = F.coalesce(scheme.fragment(), F.lit(NO_FRAGMENT)).alias(
        "new_fragment"
    )
    return stored_df.groupBy(F.col(FRAGMENT).alias("old_fragment"), new_fragment).agg(
        F.count("*").alias("row_count")
    )


def rebalance(
    stored_df: DataFrame, target: RoundRobinLayout, fragment_count: int
) -> DataFrame:
    """Rebalance fragments with minimal data movement and return every row with its old and new fragment.

    Only surplus rows and rows in undeclared fragments move. Only the fragments that lose rows are shuffled.
    """
    require_positive_int(fragment_count, "the fragment count")
    tagged_df = stored_df.withColumn(
        "_home",
        F.when(is_declared_fragment(fragment_count), F.col(FRAGMENT)).otherwise(
            NO_FRAGMENT
        ),
    )
    current_sizes = dict(tagged_df.groupBy("_home").count().collect())
    state = RoundRobinState(fragment_count, sum(current_sizes.values()))
    target_sizes = {NO_FRAGMENT: 0, **dict(enumerate(state.sizes()))}
    surplus = {
        fragment: current_sizes.get(fragment, 0) - size
        for fragment, size in target_sizes.items()
    }

    has_surplus = F.col("_home").isin(
        [fragment for fragment in target_sizes if surplus[fragment] > 0]
    )
    assigned_df = tagged_df.filter(~has_surplus).withColumn(
        "new_fragment", F.col(FRAGMENT)
    )
    if any(surplus.values()):
        assigned_df = assigned_df.unionByName(
            _redistribute_surplus_rows(
                tagged_df.filter(has_surplus), target_sizes, surplus
            )
        )
    assigned_df = assigned_df.withColumn("old_fragment", F.col(FRAGMENT)).drop(
        "_home", FRAGMENT
    )
    target.adopt(
        assigned_df.drop("old_fragment").withColumnRenamed("new_fragment", FRAGMENT),
        state,
    )
    return assigned_df.select(
        *map(quoted, stored_df.drop(FRAGMENT).columns), "old_fragment", "new_fragment"
    )


def _redistribute_surplus_rows(
    df: DataFrame, target_sizes: dict[int, int], surplus: dict[int, int]
) -> DataFrame:
    """Keep each oversized fragment's first rows up to its target size; assign the rest to undersized ones in order."""
    oversized = [fragment for fragment in sorted(target_sizes) if surplus[fragment] > 0]
    undersized = [
        fragment for fragment in sorted(target_sizes) if surplus[fragment] < 0
    ]
    retained_totals = dict(
        zip(
            oversized,
            accumulate(target_sizes[fragment] for fragment in oversized),
            strict=True,
        )
    )
    surplus_offsets = dict(
        zip(
            oversized,
            accumulate((surplus[fragment] for fragment in oversized), initial=0),
            strict=False,
        )
    )
    deficit_totals = list(accumulate(-surplus[fragment] for fragment in undersized))

    fragment = F.col("_home")
    numbered_df = number_rows(df, ["_home"], "_place").rows
    reindexed_df = numbered_df.withColumn(
        "_place", F.col("_place") - map_lookup(retained_totals, fragment)
    )
    destination = map_lookup(
        dict(enumerate(undersized)),
        interval_index("_place", deficit_totals[:-1], closed_above=True),
    )
    new_fragment = F.when(
        F.col("_place") > map_lookup(surplus_offsets, fragment), destination
    ).otherwise(fragment)
    return reindexed_df.withColumn("new_fragment", new_fragment.cast("int")).drop(
        "_place"
    )

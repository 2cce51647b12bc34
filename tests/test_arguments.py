"""Tests that invalid arguments raise errors with descriptive messages."""

import pytest

from fragmentkit.layouts.scheme import RangeScheme
from fragmentkit.layouts.workload import tune_edges
from fragmentkit.operators.buckets import split_overloaded_buckets
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.search import filter_by_categories
from fragmentkit.operators.spatial.clusters import districts
from fragmentkit.operators.tagged_joins import join_relations

INVALID_ARGUMENT_CASES = {
    "rising edges": lambda df: RangeScheme((1.0, 1.0)),
    "cannot form": lambda df: tune_edges(df, df, 51),
    "one digit": lambda df: split_overloaded_buckets(df, "business_id", fan_out=11),
    "'inner' or 'left'": lambda df: balanced_join(df, df, ["business_id"], "full"),
    "different tags": lambda df: join_relations(df, ["R", "R"]),
    "not one string": lambda df: filter_by_categories(df, "Food"),
    "must be positive": lambda df: districts(df, miles=0),
}


@pytest.mark.parametrize("message", INVALID_ARGUMENT_CASES)
def test_invalid_argument_raises(spark, message):
    with pytest.raises((ValueError, TypeError), match=message):
        INVALID_ARGUMENT_CASES[message](
            spark.sql("SELECT 1L AS business_id, '0' AS latitude, '0' AS longitude")
        )

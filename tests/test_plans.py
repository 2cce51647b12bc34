"""Tests for scratch storage, session configuration and query plan helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fragmentkit.plans.barriers import with_columns_once
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize, scratch_scope, get_scratch_root
from fragmentkit.plans.sizing import fits_broadcast, repartition_if_small
from fragmentkit.queries.loading import load_businesses
from tests.helpers import explain_plan
from tests.plan_log import UNSCALABLE_OPERATORS


def make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_scratch_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_scratch_root(make_stub_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(make_stub_session(master, None))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and get_first_input_file(outer_df).exists()


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "ratings")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("team"), lambda: 2) == [
        "ratings",
        2,
    ]


def test_large_input_is_not_repartitioned_or_broadcast(spark):
    small_df = spark.range(10, numPartitions=1)
    large_df = spark.range(10**12)
    assert fits_broadcast(small_df) and "Exchange" in explain_plan(
        repartition_if_small(small_df)
    )
    assert not fits_broadcast(large_df) and repartition_if_small(large_df) is large_df


def test_expensive_expression_is_not_inlined_into_filters(spark):
    df = with_columns_once(spark.range(5), {"root": F.cbrt("id")}).filter(
        "root > 1 AND root < 1.5"
    )
    assert [row.id for row in df.collect()] == [2, 3]
    assert explain_plan(df).count("CBRT") == 1


def test_query_preserves_session_config(spark, data_root):
    session = spark.newSession()
    original_conf = session.conf.getAll
    load_businesses(session, f"{data_root}/sf0.001")
    assert session.conf.getAll == original_conf


def test_plan_log_detects_cross_join_upstream_of_materialized_result(
    spark, warehouse, plan_log
):
    with plan_log.watch() as operators:
        warehouse.replace_all(
            {"pairs": spark.range(3).crossJoin(spark.range(3).toDF("other"))}
        )
        warehouse.read("pairs").collect()
    with plan_log.watch() as read_operators:
        warehouse.read("pairs").collect()
    assert (
        operators & UNSCALABLE_OPERATORS and not read_operators & UNSCALABLE_OPERATORS
    )

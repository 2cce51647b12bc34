"""Tests for consistent hashing with bounded loads against a sequential reference implementation."""

import re
from bisect import bisect_left
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from fragmentkit.llm.documents import with_row_hash
from fragmentkit.llm.sharding import assign_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_rows


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, k) for s in range(num_shards) for k in range(sizes[s])
    ]


def test_overflow_moves_to_next_node_on_hash_ring(spark):
    keys_df = spark.range(1000).toDF("doc_id")
    nodes_df = spark.range(7 * 3).selectExpr(
        "xxhash64(id div 3, id % 3, 'node')", "id div 3"
    )
    tokens, owners = zip(*sorted(nodes_df.collect()), strict=True)
    hashed_keys = (
        with_row_hash(keys_df, F.col("doc_id"), F.col("doc_id"))
        .orderBy("lot")
        .collect()
    )
    queue = deque((key, bisect_left(tokens, row_hash)) for key, row_hash in hashed_keys)
    loads = Counter()
    expected = []
    while queue:
        key, node = queue.popleft()
        shard = owners[node % len(owners)]
        if loads[shard] == 158:
            queue.append((key, node + 1))
        else:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
    assert max(loads.values()) == 158
    assert_same_rows(assign_shards(keys_df, 7, virtual_nodes=3, slack=0.1), expected)


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows: int, num_shards: int, num_partitions: int) -> dict:
        rows = assign_shards(
            spark.range(num_rows, numPartitions=num_partitions), num_shards, "id"
        ).collect()
        assert_balanced_and_contiguous(rows, num_shards)
        return {row.id: row.shard for row in rows}

    before = get_assignments(30_000, 16, 2)
    for args, max_moved_fraction in [
        ((30_000, 16, 5), 0),
        ((30_000, 17, 2), 0.11),
        ((31_500, 16, 2), 0.03),
    ]:
        after = get_assignments(*args)
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) <= max_moved_fraction * len(before)


def test_skewed_key_is_distributed_across_shards(spark, tiny_limits):
    rows = assign_shards(
        spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id"), 4
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert max(Counter(row.shard for row in rows if row.doc_id is None).values()) < 330


def test_edge_case_rows(odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumn("tags", F.create_map(F.lit("a"), F.lit(1))), 4
    )
    assert sharded_df.columns == [*odd_docs.columns, "tags"]
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 4)
    assert_same_rows(
        [(*row[:4], row.lot) for row in rows],
        [(*row, "own") for row in edge_case_rows()],
    )


def test_plan_has_no_python_operators(spark, plan_log):
    with plan_log.watch() as operators:
        assign_shards(spark.range(100), 4, "id").collect()
    assert "Window" in operators and not re.search(
        "Python|Pandas|Arrow|RDD", " ".join(operators)
    )


def test_empty_input(no_docs):
    assert assign_shards(no_docs, 16).collect() == []


@pytest.mark.parametrize(
    "arguments", [{"shards": 0}, {"shards": 4, "slack": -1}, {"shards": 10**6}]
)
def test_rejects_invalid_arguments(no_docs, arguments):
    with pytest.raises(ValueError):
        assign_shards(no_docs, **arguments)

"""Connected components of a large graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import SMALLEST_SCAN_BYTES, estimated_bytes

# Approximate maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, locality: Column | None = None) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest node id connected to it.

    Each task computes the components of its own edges in chunks. A node labelled differently by two chunks adds
    an edge between the labels. These edges form a much smaller contracted graph, which is processed the same way.
    `locality` is the partition key and should be equal for nearby edges, so that few nodes span partitions.
    """
    levels = []
    while True:
        local_roots = materialize(
            _compute_local_components(
                edges, _random_endpoint(len(levels)) if locality is None else locality
            )
        )
        root_bounds = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("_last")
        )
        labels = materialize(root_bounds)
        levels.append(labels.drop("_last"))
        conflicts = labels.filter("component != _last")
        if conflicts.isEmpty():
            break
        label_edges = balanced_join(local_roots, conflicts, ["node"]).filter(
            "root != component"
        )
        edges = label_edges.selectExpr("root AS a", "component AS b").distinct()
        locality = None

    result = levels.pop()
    for level_labels in reversed(levels):
        merged = balanced_join(
            level_labels, result.toDF("component", "merged"), ["component"], "left"
        )
        result = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return result


def _random_endpoint(seed: int) -> Column:
    """Return an edge's smaller endpoint hash. This often co-locates adjacent edges, so even long paths contract."""
    return F.least(F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed)))


def _compute_local_components(edges: DataFrame, locality: Column) -> DataFrame:
    """Compute components within each chunk of edges, returning one (`node`, `root`) row per node and chunk."""
    chunk_size = EDGES_PER_CHUNK

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        a, b = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            a, b = parent[a], parent[b]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_size:
                yield label_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield label_chunk(chunk)

    keyed_edges = edges.select(
        F.col("a").cast("bigint"), F.col("b").cast("bigint"), locality.alias("home")
    )
    partitioned = (
        keyed_edges.coalesce(1)
        if estimated_bytes(edges) <= SMALLEST_SCAN_BYTES
        else keyed_edges.hint("rebalance", "home")
    )
    return (
        partitioned.sortWithinPartitions("home")
        .drop("home")
        .mapInArrow(label_partition, "node bigint, root bigint")
    )

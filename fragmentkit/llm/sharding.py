"""Sharding by consistent hashing with virtual nodes and bounded loads, using only DataFrame operations.

The hash ring is split into cells at every virtual node and at evenly spaced boundaries. All rows in a cell probe the
same sequence of nodes, so overflow is planned from per-cell counts and a row's rank in its cell determines its shard.
"""

import json
import math
from bisect import bisect_left
from collections import deque
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.salts import EXACT_TYPES
from fragmentkit.functions.text import quoted
from fragmentkit.llm.documents import with_row_hash
from fragmentkit.llm.staging import stage
from fragmentkit.plans.sizing import shuffle_partitions

# These limit the size of the ring and the placement plan, which are collected to the driver and broadcast.
MAX_RING_NODES = 1 << 20
MAX_SECTOR_BITS = 20


class Placement(NamedTuple):
    """Assignment of a cell's rows with rank in [`first`, `end`) to `shard`, starting at `slot`."""

    cell: int
    first: int
    end: int
    shard: int
    slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, replacing any columns with those names.

    Each row goes to the first virtual node clockwise from its key whose shard has capacity. Without `slack`, shard
    sizes differ by at most one. Otherwise a shard may exceed the mean by that fraction, and fewer rows overflow.
    Adding a shard moves little more than that shard's share of the rows. Slots follow ring order, which is
    pseudorandom.

    Null keys are treated like any other key. Rows with the same key, including duplicate rows, get different ring
    positions. All other columns, including texts of any length, are passed through unchanged.
    """
    require_positive_int(shards, "shards")
    require_positive_int(virtual_nodes, "virtual_nodes")
    if shards * virtual_nodes > MAX_RING_NODES or not slack >= 0:
        raise ValueError(
            f"a ring has at most {MAX_RING_NODES} virtual nodes in all, and slack cannot be negative"
        )
    spark = df.sparkSession
    nodes = spark.range(shards * virtual_nodes, numPartitions=1).selectExpr(
        f"xxhash64(id div {virtual_nodes}, id % {virtual_nodes}, 'node') AS token",
        f"id div {virtual_nodes} AS shard",
    )
    with_cells = stage(_with_ring_cell(df, key, nodes))
    cell_sizes = dict(with_cells.groupBy("cell").count().collect())
    plan = _walk_ring(
        sorted(nodes.collect()),
        cell_sizes,
        _shard_capacities(sum(cell_sizes.values()), shards, slack),
    )

    exploded_plan = F.explode(
        F.from_json(F.lit(json.dumps(plan)), "array<array<bigint>>")
    ).alias("step")
    fields = [
        F.col("step")[index].alias(name) for index, name in enumerate(Placement._fields)
    ]
    placements = spark.range(1, numPartitions=1).select(exploded_plan).select(*fields)
    ranked = with_cells.selectExpr(
        "row", "cell", "row_number() OVER (PARTITION BY cell ORDER BY lot) - 1 AS rank"
    )
    assigned = ranked.join(F.broadcast(placements), "cell").filter(
        "rank >= first AND rank < end"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", F.expr("slot + rank - first"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def _with_ring_cell(df: DataFrame, key: str, nodes: DataFrame) -> DataFrame:
    """Return each `row` with its ring position (`lot`) and its `cell`, identified by the cell's upper bound."""
    low_bits = 64 - min(
        (16 * shuffle_partitions(df.sparkSession)).bit_length(), MAX_SECTOR_BITS
    )
    hash_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, EXACT_TYPES)
    ]
    rows = df.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(0), *hash_columns).alias("content")
    )
    hashed = with_row_hash(rows, F.col("row")[key], F.col("content")).withColumn(
        "sector", F.shiftright("lot", low_bits)
    )

    by_sector = nodes.groupBy(F.shiftright("token", low_bits).alias("sector"))
    sectors = by_sector.agg(F.collect_list("token").alias("tokens"))
    next_node = F.array_min(F.filter("tokens", lambda token: token >= F.col("lot")))
    cell = F.coalesce(next_node, F.col("lot").bitwiseOR((1 << low_bits) - 1))
    return hashed.join(F.broadcast(sectors), "sector", "left").select(
        "row", "lot", cell.alias("cell")
    )


def _shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _walk_ring(
    ring: list[tuple[int, int]], cell_sizes: dict[int, int], capacities: list[int]
) -> list[Placement]:
    """Place each cell's rows on its primary node in ring order, then retry any overflow on successive nodes."""
    tokens = [token for token, _ in ring]
    loads, plan = [0] * len(capacities), []
    pending = deque((cell, 0, bisect_left(tokens, cell)) for cell in sorted(cell_sizes))
    while pending:
        cell, start, node_index = pending.popleft()
        _, shard = ring[node_index % len(ring)]
        end = min(cell_sizes[cell], start + capacities[shard] - loads[shard])
        if end > start:
            plan.append(Placement(cell, start, end, shard, loads[shard]))
            loads[shard] += end - start
        if end < cell_sizes[cell]:
            pending.append((cell, end, node_index + 1))
    return plan

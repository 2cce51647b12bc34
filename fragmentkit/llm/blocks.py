"""Tables packed into numbered, compressed row blocks, for stages that repeatedly process the same groups of rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.literals import array_literal
from fragmentkit.llm.kernels.arrays import counts_to_offsets, runs
from fragmentkit.llm.staging import stage

BLOCK_SCHEMA = "block bigint, payload binary"


@dataclass(frozen=True)
class Blocks:
    """A `table` with one row per `block` from 0 to `count` - 1, plus the packed data's total row and byte counts."""

    table: DataFrame
    count: int
    rows: int
    bytes: int

    def holding(self, df: DataFrame) -> "Blocks":
        """Return a copy with `table` replaced by `df` and the counts unchanged."""
        return replace(self, table=df)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block's ID and deserialized table, and return the resulting rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"], strict=True
                ):
                    yield from func(block_id, deserialize_block(payload)).to_batches()

        return self.table.mapInArrow(map_batches, schema)


def pack_blocks(df: DataFrame, column: str, block_bytes: int) -> Blocks:
    """Stage `df` as blocks numbered in row order, each holding about `block_bytes` bytes of `column`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        block_id = 0
        current_bin = 0
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + counts_to_offsets(
                pc.binary_length(batch[column]).to_numpy()
            )
            bytes_seen = offsets[-1]
            bin_ids = offsets[:-1] // block_bytes
            for start, length in zip(*runs(bin_ids), strict=True):
                if bin_ids[start] != current_bin:
                    yield from build_block_row(
                        block_id, pa.Table.from_batches(pending)
                    ).to_batches()
                    pending = []
                    block_id = block_id + 1
                    current_bin = bin_ids[start]
                pending.append(batch.slice(start, length))
        if pending:
            yield from build_block_row(
                block_id, pa.Table.from_batches(pending)
            ).to_batches()

    def build_block_row(block_id: int, table: pa.Table) -> pa.Table:
        size = pc.sum(pc.binary_length(table[column])).as_py()
        return (
            serialize_block(block_id, table)
            .append_column("rows", [[len(table)]])
            .append_column("bytes", [[size]])
        )

    packed_df = df.mapInArrow(
        pack_partition, f"{BLOCK_SCHEMA}, rows bigint, bytes bigint"
    )
    packed_df = stage(packed_df.withColumn("task", F.spark_partition_id()))
    task_stats = (
        packed_df.groupBy("task")
        .agg(F.count("*"), F.sum("rows"), F.sum("bytes"))
        .collect()
    )
    block_counts = {task: count for task, count, _, _ in task_stats}
    block_offsets = list(
        accumulate(
            (
                block_counts.get(task, 0)
                for task in range(max(block_counts, default=-1) + 1)
            ),
            initial=0,
        )
    )
    blocks_df = packed_df.select(
        (array_literal(block_offsets)[F.col("task")] + F.col("block")).alias("block"),
        "payload",
    )
    return Blocks(
        blocks_df,
        block_offsets[-1],
        sum(task[2] for task in task_stats),
        sum(task[3] for task in task_stats),
    )


def serialize_block(block_id: int, table: pa.Table) -> pa.Table:
    """Serialize `table` to a single `BLOCK_SCHEMA` row with a zstd-compressed Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.table({"block": [block_id], "payload": [sink.getvalue().to_pybytes()]})


def deserialize_block(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()

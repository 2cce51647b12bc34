"""Scatter-gather shuffles for records too small and numerous to be Spark rows: one per shingle, segment or suffix.

A block sends its records to numbered groups as compressed messages, one Spark row per group. Each group returns one
response per record. The block receives responses in request order, so records need no position field. With more
than `FAN_OUT` groups, messages are regrouped in intermediate shuffles, which keeps them large at any scale.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.blocks import Blocks, deserialize_block
from fragmentkit.llm.kernels.arrays import runs
from fragmentkit.plans.sizing import shuffle_partitions

FAN_OUT = 1024
# Minimum number of records for a group to justify its own task.
MIN_GROUP_RECORDS = 10_000
# Approximate maximum number of keys per group in `with_corpus_counts`.
GROUP_KEYS = 500_000

PARCEL_SCHEMA = "stop bigint, size bigint, parcel binary"


class RequestBatch(NamedTuple):
    """A block's `records`, the destination `group` of each (ascending), and a `memo` of pass-through integers."""

    records: np.ndarray
    group: np.ndarray
    memo: np.ndarray


@dataclass(frozen=True)
class GroupService:
    """A request handler for numbered groups. `answer(group, records)` returns one response per request record."""

    groups: int
    question_type: np.dtype
    answer_type: np.dtype
    answer: Callable[[int, np.ndarray], np.ndarray]


def group_count(blocks: Blocks, records: int, max_group_records: int) -> int:
    """Choose a group count that respects `max_group_records` and, given enough records, fills all shuffle partitions."""
    parallelism = min(
        shuffle_partitions(blocks.table.sparkSession), records // MIN_GROUP_RECORDS
    )
    return max(records // max_group_records + 1, parallelism)


def scatter_gather(
    blocks: Blocks,
    build_requests: Callable[[pa.Table], RequestBatch],
    service: GroupService,
    target_blocks: Blocks,
    finalize: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Send each block's requests to `service` and return the rows of `finalize(block_id, content, responses, memo)`.

    `content` comes from the block with the same id in `target_blocks`.
    """
    request_route = _ShuffleRoute(service.question_type, service.groups)
    response_route = _ShuffleRoute(service.answer_type, blocks.count)

    # The memo passes through the shuffles under the negative destination `~block_id`.
    def scatter(block_id: int, content: pa.Table) -> pa.Table:
        records, group_ids, memo = build_requests(content)
        return pa.concat_tables(
            [
                request_route.post(records, block_id, group_ids),
                _serialize_messages([~block_id], [memo.astype(np.uint32)]),
            ]
        )

    def handle_requests(group_id: int, messages: pa.Table) -> pa.Table:
        requests = request_route.open(messages)
        return response_route.post(
            service.answer(group_id, requests["record"]), group_id, requests["sender"]
        )

    def gather(block_row: pa.Table, messages: pa.Table) -> pa.Table:
        is_memo = messages["stop"].to_numpy() < 0
        responses = response_route.open(messages.filter(~is_memo))["record"]
        memo = _deserialize_records(messages.filter(is_memo), np.uint32)
        return finalize(
            block_row["block"][0].as_py(),
            deserialize_block(block_row["payload"][0]),
            responses,
            memo,
        )

    response_messages = _apply_per_destination(
        request_route.relay(blocks.map(scatter, PARCEL_SCHEMA)), handle_requests
    )
    routed = response_route.relay(response_messages).withColumn(
        "owner", F.expr("greatest(stop, ~stop)")
    )
    return (
        target_blocks.table.groupBy("block")
        .cogroup(routed.groupBy("owner"))
        .applyInArrow(gather, schema)
    )


def with_corpus_counts(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    expected_keys: int,
    finalize: Callable[[int, pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Count well-mixed 64-bit keys exactly across blocks and return the rows of `finalize(block_id, content, counts)`.

    `counts` takes all of the block's keys in ascending order and returns the corpus frequency of each. Keys are
    pre-aggregated within each block, so a hot key shuffles only one record per block.
    """
    num_groups = group_count(blocks, expected_keys, GROUP_KEYS)
    request_type = np.dtype([("key", np.uint64), ("count", np.uint32)])

    def build_requests(content: pa.Table) -> RequestBatch:
        keys = np.sort(extract_keys(content))
        starts, lengths = runs(keys)
        records = np.empty(len(starts), request_type)
        records["key"], records["count"] = keys[starts], lengths
        return RequestBatch(
            records, ((records["key"] >> 32) * num_groups) >> 32, np.zeros(0)
        )

    def sum_counts(_: int, records: np.ndarray) -> np.ndarray:
        _, key_idx = np.unique(records["key"], return_inverse=True)
        return np.bincount(key_idx, records["count"]).astype(np.int64)[key_idx]

    def apply_counts(
        block_id: int, content: pa.Table, totals: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        return finalize(
            block_id, content, lambda keys: np.repeat(totals, runs(keys)[1])
        )

    return scatter_gather(
        blocks,
        build_requests,
        GroupService(num_groups, request_type, np.dtype(np.int64), sum_counts),
        blocks,
        apply_counts,
        schema,
    )


class _ShuffleRoute:
    """Multi-stage routing to numbered destinations. Each shuffle resolves one digit of the destination address."""

    def __init__(self, record_type: np.dtype, num_destinations: int):
        self._mail = np.dtype(
            [("sender", np.uint32), ("address", np.uint32), ("record", record_type)]
        )
        num_shuffles = next(
            count for count in range(1, 33) if FAN_OUT**count >= num_destinations
        )
        radix = math.ceil(max(num_destinations, 1) ** (1 / num_shuffles))
        self._spans = [radix**digit for digit in reversed(range(num_shuffles))]

    def post(self, records: np.ndarray, sender: int, addresses: np.ndarray) -> pa.Table:
        """Serialize records into messages for the first shuffle. `addresses` must be in ascending order."""
        envelopes = np.empty(len(records), self._mail)
        envelopes["sender"], envelopes["address"], envelopes["record"] = (
            sender,
            addresses,
            records,
        )
        return self._forward(envelopes, sender, self._spans[0])

    def relay(self, messages: DataFrame) -> DataFrame:
        """Run the intermediate shuffles until each message's `stop` is its final destination."""
        for span in self._spans[1:]:
            messages = _apply_per_destination(messages, partial(self._regroup, span))
        return messages

    def open(self, messages: pa.Table) -> np.ndarray:
        """Deserialize one destination's messages, sorted by sender and preserving each sender's record order."""
        return self._sorted(messages, "sender")

    def _regroup(self, span: int, stop: int, messages: pa.Table) -> pa.Table:
        return self._forward(self._sorted(messages, "address"), stop, span)

    def _sorted(self, messages: pa.Table, field: str) -> np.ndarray:
        envelopes = _deserialize_records(messages, self._mail)
        return envelopes.take(np.argsort(envelopes[field], kind="stable"))

    @staticmethod
    def _forward(envelopes: np.ndarray, source_id: int, span: int) -> pa.Table:
        """Build one message per range of `span` addresses, assigning senders round-robin to its `span` next hops."""
        ranges = envelopes["address"] // span
        starts, lengths = runs(ranges)
        payloads = [
            envelopes[start : start + length]
            for start, length in zip(starts, lengths, strict=True)
        ]
        return _serialize_messages(
            ranges[starts].astype(np.int64) * span + source_id % span, payloads
        )


def _apply_per_destination(
    messages: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `handler` to each destination's messages, passing memos through unchanged.

    Destinations are equally sized, so they are assigned to tasks round-robin.
    """

    def apply_handler(received: pa.Table) -> pa.Table:
        destination = received["stop"][0].as_py()
        return (
            received.drop_columns("task")
            if destination < 0
            else handler(destination, received)
        )

    num_tasks = shuffle_partitions(messages.sparkSession)
    partitioned = messages.withColumn(
        "task", F.expr(f"int(pmod(stop, {num_tasks}))")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "stop").applyInArrow(
        apply_handler, PARCEL_SCHEMA
    )


def _serialize_messages(
    destinations: np.ndarray | list[int], payloads: list[np.ndarray]
) -> pa.Table:
    """Byte-transpose and compress each payload. Constant and sorted bytes compress very well in this layout."""
    codec = pa.Codec("zstd", 1)
    columns = (
        payload.view(np.uint8).reshape(len(payload), payload.itemsize).T.ravel()
        for payload in payloads
    )
    return pa.table(
        {
            "stop": pa.array(destinations, pa.int64()),
            "size": pa.array([len(payload) for payload in payloads], pa.int64()),
            "parcel": pa.array(
                [codec.compress(data, asbytes=True) for data in columns], pa.binary()
            ),
        }
    )


def _deserialize_records(
    messages: pa.Table, record_type: np.dtype | type
) -> np.ndarray:
    codec = pa.Codec("zstd")
    width = np.dtype(record_type).itemsize
    sizes = messages["size"].to_pylist()
    records = np.empty((sum(sizes), width), np.uint8)
    start = 0
    for size, payload in zip(sizes, messages["parcel"], strict=True):
        columns = np.frombuffer(
            codec.decompress(payload.as_buffer(), size * width, asbytes=True), np.uint8
        )
        records[start : start + size] = columns.reshape(width, size).T
        start += size
    return records.reshape(-1).view(record_type)

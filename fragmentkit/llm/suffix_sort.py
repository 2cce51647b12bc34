"""Distributed fixed-depth suffix sorting using the difference cover (DC3) algorithm.

Each level sorts the triples at the sampled offsets, assigns them lexicographic names (ranks), recursively sorts the
suffixes of the name strings, and uses the result to merge in the remaining suffixes. Every sort is a range-partitioned
shuffle, so no task sees more than one block of strings or one range of suffixes. Within a range, adjacent suffixes
are compared, and those that match to the full depth share a rank.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fragmentkit.llm.blocks import BLOCK_SCHEMA, Blocks, serialize_block
from fragmentkit.llm.exchange import (
    RequestBatch,
    GroupService,
    group_count,
    scatter_gather,
)
from fragmentkit.llm.kernels.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
)
from fragmentkit.llm.kernels.suffix_keys import (
    DifferenceCoverKeys,
    PrefixKeys,
    rows_to_byte_strings,
    encode_sortable_bytes,
    sample_counts,
    sample_depth,
    window_counts,
)
from fragmentkit.llm.staging import stage, stage_result

# Approximate maximum number of suffixes per range, before deduplication.
RANGE_SUFFIXES = 400_000
# Number of keys sampled per range to choose the range bounds. The total is capped at roughly `MAX_SAMPLE`.
SAMPLE_PER_RANGE = 32
MAX_SAMPLE = 8_000_000
# Recursion base case: at this depth a prefix is barely longer than the key that would replace it.
DIRECT_DEPTH = 10


@dataclass(frozen=True)
class SortOutputSpec:
    """Defines a sort's output rows as `finish(block, content, ranks, is_repeat)`, with `content` read from `home`."""

    home: Blocks
    finish: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table]
    schema: str


def sort_suffixes(
    strings: Blocks,
    depth: int,
    finalize: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort suffixes by their first `depth` bytes and return `finalize(positions, ranks, is_repeat)` for each block.

    `strings` holds each string's binary `symbols` and the position of its first byte (`origin`). Suffixes shorter
    than `depth` are skipped. Ranks follow prefix order but are not contiguous. A suffix is a repeat if a suffix at
    an earlier position has the same rank.
    """

    def finalize_block(
        _: int, content: pa.Table, ranks: np.ndarray, is_repeat: np.ndarray
    ) -> pa.Table:
        return finalize(_suffix_positions(content, depth), ranks, is_repeat)

    return _SuffixSorter(strings).sort_level(
        strings, 1, depth, SortOutputSpec(strings, finalize_block, schema)
    )


class _SuffixSorter:
    def __init__(self, strings: Blocks):
        num_ranges = min(
            group_count(strings, strings.bytes, RANGE_SUFFIXES),
            MAX_SAMPLE // SAMPLE_PER_RANGE,
        )
        suffixes_per_range = strings.bytes // num_ranges + 1
        self.sample_rate = min(SAMPLE_PER_RANGE / suffixes_per_range, 1)
        # Reserve a separate rank interval for each range, with ample headroom for sampling error.
        self.stride = 5 * suffixes_per_range
        self.max_ranges = 2 * num_ranges
        self.rank_bytes = math.ceil((self.stride * self.max_ranges).bit_length() / 8)

    def sort_level(
        self, strings: Blocks, symbol_bytes: int, depth: int, output: SortOutputSpec
    ) -> DataFrame:
        if depth <= DIRECT_DEPTH:
            return self._sort(strings, PrefixKeys(symbol_bytes, depth), output)
        rank_bytes = self.rank_bytes

        def attach_ranks(
            block: int, content: pa.Table, ranks: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            counts = window_counts(
                sample_counts(_lengths(content, symbol_bytes)), sample_depth(depth)
            )
            packed = binary_array(
                encode_sortable_bytes(ranks, rank_bytes),
                counts.reshape(-1, 2).sum(axis=1) * rank_bytes,
            )
            return serialize_block(block, content.append_column("ranks", packed))

        def rank_samples() -> DataFrame:
            names, name_bytes = self._name_triples(strings, symbol_bytes)
            return self.sort_level(
                names,
                name_bytes,
                sample_depth(depth),
                SortOutputSpec(strings, attach_ranks, BLOCK_SCHEMA),
            )

        ranked = strings.holding(stage_result(strings.table.sparkSession, rank_samples))
        return self._sort(
            ranked, DifferenceCoverKeys(symbol_bytes, depth, rank_bytes), output
        )

    def _name_triples(self, strings: Blocks, symbol_bytes: int) -> tuple[Blocks, int]:
        """Return two strings of lexicographic names per input string, and the name width in bytes.

        Triples of single-byte symbols are used directly as their own names.
        """
        triples = PrefixKeys(symbol_bytes, 3, sampled_only=True)
        name_bytes = 3 if symbol_bytes == 1 else self.rank_bytes

        def pack_names(block: int, content: pa.Table, names: np.ndarray) -> pa.Table:
            sizes = sample_counts(_lengths(content, symbol_bytes)) * name_bytes
            return serialize_block(
                block, pa.table({"symbols": binary_array(names, sizes)})
            )

        def pack_ranks(
            block: int, content: pa.Table, ranks: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            return pack_names(block, content, encode_sortable_bytes(ranks, name_bytes))

        if symbol_bytes == 1:
            named = strings.map(
                lambda block, content: pack_names(
                    block, content, triples.build(content)
                ),
                BLOCK_SCHEMA,
            )
        else:
            named = stage(
                self._sort(
                    strings, triples, SortOutputSpec(strings, pack_ranks, BLOCK_SCHEMA)
                )
            )
        return strings.holding(named), name_bytes

    def _sort(
        self,
        strings: Blocks,
        layout: PrefixKeys | DifferenceCoverKeys,
        output: SortOutputSpec,
    ) -> DataFrame:
        bounds = self._range_bounds(strings, layout)
        broadcast_bounds = strings.table.sparkSession.sparkContext.broadcast(bounds)
        suffix_dtype = np.dtype(
            [("key", np.uint8, (layout.width,)), ("place", np.int64)]
        )
        stride, finalize = self.stride, output.finish

        # The low bit of each state entry and response is set if an equal suffix occurs at an earlier position.
        def build_requests(content: pa.Table) -> RequestBatch:
            order, keys = layout.byte_order(layout.build(content))
            is_first = run_start_mask(rows_to_byte_strings(keys))
            keys = keys.compress(is_first, axis=0)
            key_index = np.cumsum(is_first, dtype=np.int32) - 1
            records = np.zeros(len(keys), suffix_dtype)
            state = np.zeros(len(order), np.uint32)
            records["key"] = keys
            if "origin" in content.column_names:
                positions = _suffix_positions(content, layout.depth)[order]
                records["place"] = np.minimum.reduceat(
                    positions, np.flatnonzero(is_first)
                )
                state[order] = positions > records["place"][key_index]

            range_ids = layout.range_of(keys, broadcast_bounds.value)
            range_order = np.argsort(range_ids, kind="stable")
            shifted_request_index = np.empty(len(keys), np.uint32)
            shifted_request_index[range_order] = np.arange(len(keys)) << 1
            state[order] |= shifted_request_index[key_index]
            return RequestBatch(
                records.take(range_order), range_ids[range_order], state
            )

        def rank_suffixes(range_id: int, records: np.ndarray) -> np.ndarray:
            keys = np.ascontiguousarray(records["key"])
            order = layout.order(keys)
            is_first = np.concatenate(
                [[True], ~layout.adjacent_equal(keys.take(order, axis=0))]
            )
            local_rank = np.cumsum(is_first) - 1
            positions = records["place"][order]
            if local_rank[-1] >= stride:
                raise OverflowError(
                    "a range of suffixes is far larger than its sample suggested"
                )
            is_repeat = (
                positions
                > np.minimum.reduceat(positions, np.flatnonzero(is_first))[local_rank]
            )
            responses = np.empty(len(order), np.int64)
            responses[order] = (range_id * stride + local_rank) << 1 | is_repeat
            return responses

        def decode_responses(
            block: int, content: pa.Table, responses: np.ndarray, state: np.ndarray
        ) -> pa.Table:
            responses = responses[state >> 1]
            return finalize(
                block, content, responses >> 1, ((responses | state) & 1).astype(bool)
            )

        service = GroupService(
            len(bounds) + 1, suffix_dtype, np.dtype(np.int64), rank_suffixes
        )
        return scatter_gather(
            strings,
            build_requests,
            service,
            output.home,
            decode_responses,
            output.schema,
        )

    def _range_bounds(
        self, strings: Blocks, layout: PrefixKeys | DifferenceCoverKeys
    ) -> np.ndarray:
        rate = self.sample_rate

        def sample_keys(block: int, content: pa.Table) -> pa.Table:
            rng = np.random.default_rng(block)
            count = layout.count(_lengths(content, layout.symbol_bytes))
            indices = rng.choice(count, rng.binomial(count, rate), replace=False)
            return pa.table({"keys": [layout.build(content, indices).tobytes()]})

        sample = flatten_bytes(
            strings.map(sample_keys, "keys binary").toArrow()["keys"]
        )[0].reshape(-1, layout.width)
        step = max(SAMPLE_PER_RANGE, math.ceil(len(sample) / self.max_ranges))
        return sample[layout.order(sample)[step::step]]


def _lengths(content: pa.Table, symbol_bytes: int) -> np.ndarray:
    return (
        pc.binary_length(content["symbols"]).to_numpy().astype(np.int64) // symbol_bytes
    )


def _suffix_positions(content: pa.Table, depth: int) -> np.ndarray:
    return concat_ranges(
        content["origin"].to_numpy(), window_counts(_lengths(content, 1), depth)
    )

"""Byte-level prediction by partial matching (PPM) with method C escapes, full exclusion and static counts.

A *gram* is a byte and its preceding context, packed into one integer with the last byte least significant. A context
tree is a list of levels, one per context length starting at 0, each stored as a few sorted arrays.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fragmentkit.llm.kernels.arrays import flatten_bytes, runs

# Start-of-text padding byte, which never occurs in valid UTF-8.
START = 0xFF
LABEL_BITS = 24
MAX_ORDER = 4
SLAB = 1 << 21

Level = dict[str, np.ndarray]
Tree = list[Level]


def count_grams(
    texts: pa.Array, labels: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of text bytes, yield the sorted grams, their text labels, and the count of each such pair."""
    padding = pa.scalar(bytes([START] * order), pa.binary())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, texts.cast(pa.binary()), pa.scalar(b""))
    )
    for start in range(order, len(data), SLAB):
        end = min(start + SLAB, len(data))
        keys = np.zeros(end - start, np.uint64)
        for lag in range(order, -1, -1):
            keys <<= 8
            keys |= data[start - lag : end - lag]
        keys <<= LABEL_BITS
        keys |= np.repeat(
            labels.astype(np.uint32), np.diff(np.clip(offsets, start, end))
        )
        keys = np.sort(keys[data[start:end] != START])
        run_starts, counts = runs(keys)
        grams, gram_labels = np.divmod(keys[run_starts], 1 << LABEL_BITS)
        yield grams.astype(np.int64), gram_labels.astype(np.int64), counts


def build_tree(
    grams: np.ndarray, counts: np.ndarray, order: int, root: Sequence[Level] = ()
) -> Tree:
    """Build a context tree from full-length gram counts, aggregating them for the shorter contexts.

    Given the `root` of a larger tree, `grams` only needs to cover one branch: all grams with the same preceding byte.
    """
    tree = list(root)
    for depth in range(len(tree), order + 1):
        nodes, node_idx = np.unique(_last_bytes(grams, depth + 1), return_inverse=True)
        node_counts = np.bincount(node_idx, counts)
        run_starts, num_symbols = runs(nodes >> 8)
        level = {
            "grams": nodes,
            "counts": node_counts,
            "contexts": nodes[run_starts] >> 8,
            "symbols": num_symbols,
        }
        level["totals"] = np.add.reduceat(node_counts, run_starts)
        # Counts of each context's symbols in the next shorter context, where they are excluded after an escape.
        backoff_counts = (
            tree[-1]["counts"][find(tree[-1]["grams"], _last_bytes(nodes, depth))[0]]
            if tree
            else node_counts
        )
        level["excluded"] = np.add.reduceat(backoff_counts, run_starts)
        tree.append(level)
    return tree


def code_lengths(tree: Tree, grams: np.ndarray) -> np.ndarray:
    """Return the exact code length, in bits, of each gram's last byte given its context."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_count = np.zeros(len(grams))
    excluded_symbols = np.zeros(len(grams))
    for depth in reversed(range(len(tree))):
        level = tree[depth]
        queries = _last_bytes(grams[pending], depth + 1)
        context, has_context = find(level["contexts"], queries >> 8)
        node, is_seen = find(level["grams"], queries)
        rows = pending[has_context]
        context = context[has_context]

        escapes = level["symbols"][context] - excluded_symbols[rows]
        total_count = level["totals"][context] - excluded_count[rows] + escapes
        event_count = np.where(
            is_seen[has_context], level["counts"][node[has_context]], escapes
        )
        # If all of a context's symbols are excluded, its total count is zero and the escape costs no bits.
        bits[rows] += np.log2(np.maximum(total_count, 1) / np.maximum(event_count, 1))
        excluded_count[rows], excluded_symbols[rows] = (
            level["excluded"][context],
            level["symbols"][context],
        )
        pending = pending[~is_seen]
    bits[pending] += np.log2(256 - excluded_symbols[pending])
    return bits


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning an in-bounds index and a found flag for each query."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries

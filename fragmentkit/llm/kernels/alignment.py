"""Smith-Waterman local alignment of two word sequences."""

import numpy as np

from fragmentkit.llm.kernels.arrays import runs

MATCH, MISMATCH, GAP = 2, -1, -1
# Pairs are aligned in vectorized batches of about this many passage words, small enough to fit in the CPU cache.
BATCH_WORDS = 1 << 14


def best_alignment(
    item: np.ndarray, passage: np.ndarray, is_word: np.ndarray | bool = True
) -> np.ndarray:
    """Return the score of the best local alignment and the half-open range of `passage` that it covers.

    The scoring matrix is filled row by row, using a running maximum for gaps within a row. Each cell stores its score
    times `scale` plus the alignment's start column, which avoids a traceback. The arguments may also be batches with
    equal numbers of items and passages, with `is_word` false where a passage is right-padded.
    """
    scale = passage.shape[-1] + 1
    columns = np.tile(np.arange(scale), (*passage.shape[:-1], 1))
    gap_penalties = columns * (GAP * scale)
    row = columns
    best = columns
    match_bonus = is_word * ((MATCH - MISMATCH) * scale)
    for word in item.T[..., None]:
        cells = np.maximum(row + GAP * scale, columns)
        np.maximum(
            cells[..., 1:],
            (passage == word) * match_bonus + MISMATCH * scale + row[..., :-1],
            out=cells[..., 1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties, axis=-1) + gap_penalties
        best = np.maximum(best, row)
    end = np.argmax(best // scale, axis=-1, keepdims=True)
    return np.stack([*divmod(np.take_along_axis(best, end, -1), scale), end])[..., 0]


def best_alignments(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Return the `best_alignment` scores, starts and ends for each item and its corresponding passage."""
    item_lengths, passage_lengths = (
        np.array([len(row) for row in rows], np.int64) for rows in (items, passages)
    )
    order = np.lexsort((passage_lengths, item_lengths))
    results = np.zeros((3, len(items)), np.int64)
    for start, count in zip(*runs(item_lengths[order]), strict=True):
        length_group = order[start : start + count]
        batch_size = BATCH_WORDS // (passage_lengths[length_group[-1]] + 1) + 1
        for batch in np.split(length_group, range(batch_size, count, batch_size)):
            is_word = (
                np.arange(passage_lengths[batch[-1]]) < passage_lengths[batch, None]
            )
            padded = np.zeros(is_word.shape, np.int64)
            padded[is_word] = np.concatenate([passages[i] for i in batch])
            results[:, batch] = best_alignment(
                np.stack([items[i] for i in batch]), padded, is_word
            )
    return results

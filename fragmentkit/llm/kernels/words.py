"""Tokenize text into 64-bit word and n-gram hashes. A word is a case-insensitive run of letters, marks and digits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fragmentkit.llm.kernels.arrays import (
    RangeHasher,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)

NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class NGrams(NamedTuple):
    """Parallel arrays of each n-gram's hash, text index and start index in `TokenizedTexts.hashes`."""

    hashes: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray


class TokenizedTexts(NamedTuple):
    """Word hashes for a batch of texts. The words of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, n: int, keep_short: bool = False) -> NGrams:
        """Return all word n-grams. With `keep_short`, a text with 1 to `n - 1` words yields a single n-gram."""
        counts = np.maximum(self.counts - n + 1, (self.counts > 0) & keep_short)
        starts = concat_ranges(self.offsets[:-1], counts)
        text_idx = segment_ids(counts)
        ends = np.minimum(starts + n, self.offsets[1:][text_idx])
        return NGrams(RangeHasher(self.hashes)(starts, ends), text_idx, starts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, stem_bytes: int | None = None
) -> TokenizedTexts:
    """Tokenize non-null, valid UTF-8 texts into word hashes, optionally truncating each word to `stem_bytes`."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), NON_ASCII_SEPARATOR, " "
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(normalized, "", " "))
    boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE[data], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    return TokenizedTexts(
        RangeHasher(data)(starts, ends), np.searchsorted(starts, offsets)
    )

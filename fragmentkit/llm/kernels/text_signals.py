"""Feature extraction and logistic regression for the document classifier."""

import string

import numpy as np
import pyarrow as pa

from fragmentkit.llm.kernels.arrays import flatten_bytes, segment_ids, runs
from fragmentkit.llm.kernels.words import TokenizedTexts, split_words

# ASCII character classes. Other ASCII characters are symbols; non-ASCII characters are counted by their leading byte.
CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,;:?'\"()-",
]
SYMBOL, WIDE, CONTINUATION = range(len(CHAR_CLASSES), len(CHAR_CLASSES) + 3)
BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(CHAR_CLASSES)
                if chr(byte) in chars
            ),
            SYMBOL,
        )
        for byte in range(128)
    ]
    + [CONTINUATION] * 64
    + [WIDE] * 64,
    np.uint8,
)
# Word hashes are truncated to this many bits, leaving room for the text index in the same 64-bit key.
WORD_HASH_BITS = 44
# Word prefixes are also used as terms, so that learned weights generalize across forms of a word.
STEM_BYTES = 4


def count_term_frequencies(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs and their frequencies."""
    keys = np.sort(
        text_idx.astype(np.uint64) << WORD_HASH_BITS | hashes >> (64 - WORD_HASH_BITS)
    )
    run_starts, term_freqs = runs(keys)
    text_idx, term_hashes = np.divmod(keys[run_starts], 1 << WORD_HASH_BITS)
    return text_idx.astype(np.int64), term_hashes.astype(np.int64), term_freqs


def terms(texts: pa.Array, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs for the texts' `words` and their prefixes."""
    hashes = np.concatenate([words.hashes, split_words(texts, STEM_BYTES).hashes])
    return count_term_frequencies(hashes, np.tile(segment_ids(words.counts), 2))[:2]


def features(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each text's features: length, character class ratios, repetition ratios and `vocabulary` indicators."""
    num_texts = len(texts)
    num_classes = CONTINUATION + 1
    data, offsets = flatten_bytes(texts)
    bin_idx = np.repeat(np.arange(num_texts) * num_classes, np.diff(offsets))
    bin_idx += BYTE_TO_CHAR_CLASS[data]
    char_counts = np.bincount(bin_idx, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, :CONTINUATION]

    words = split_words(texts)
    text_idx, _, term_freqs = count_term_frequencies(
        words.hashes, segment_ids(words.counts)
    )
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, term_freqs - 1)
    trigram_text_idx, _, trigram_freqs = count_term_frequencies(*words.ngrams(3)[:2])
    repeats = [
        max_repeats,
        np.bincount(text_idx, term_freqs - 1, num_texts),
        np.bincount(trigram_text_idx, trigram_freqs - 1, num_texts),
    ]

    has_term, (text_idx, term_hashes) = np.zeros((num_texts, len(vocabulary))), terms(
        texts, words
    )
    in_vocab = (
        np.append(vocabulary, -1)[vocab_idx := np.searchsorted(vocabulary, term_hashes)]
        == term_hashes
    )
    has_term[text_idx[in_vocab], vocab_idx[in_vocab]] = 1

    length = np.maximum(char_counts.sum(axis=1), 1)[:, None]
    word_count = np.maximum(words.counts, 1)[:, None]
    ratios = np.hstack([char_counts / length, np.column_stack(repeats) / word_count])
    return np.hstack(
        [np.log(word_count) / 8, word_count**-0.5, ratios, np.sqrt(ratios), has_term]
    )


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with damped Newton steps. Return the weights, intercept last."""
    design = np.column_stack([inputs, np.ones(len(inputs))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + l2_penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if gradient @ step < 1e-8:
            return weights
        weights = weights - step

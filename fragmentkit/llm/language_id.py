"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.llm.context_trees import (
    compute_code_lengths_by_join,
    collect_roots,
    collect_trees,
    count_leaves,
)
from fragmentkit.llm.documents import valid_text
from fragmentkit.llm.kernels.arrays import runs, slice_batches
from fragmentkit.llm.kernels.ppm import MAX_ORDER, Tree, code_lengths, count_grams
from fragmentkit.plans.sizing import repartition_if_small

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModels:
    """One static context tree per language, with contexts of up to `order` bytes.

    If the models exceed `broadcast_leaves` leaves, `trees` holds only the roots and `stored_leaves` holds all counts.
    """

    order: int
    broadcast_leaves: int
    trees: dict[str, Tree]
    stored_leaves: DataFrame | None = None


def train_language_models(
    docs: DataFrame, order: int = 3, broadcast_leaves: int = 4_000_000
) -> LanguageModels:
    """Train one unpruned PPM model per non-null `lang` on the full `text` of every row, including duplicates.

    Models with at most `broadcast_leaves` leaves in total are broadcast. Larger models stay in a DataFrame and are
    joined to the texts. Both strategies produce the same code lengths.
    """
    require_positive_int(broadcast_leaves, "broadcast_leaves")
    if order not in range(MAX_ORDER + 1):
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, got {order!r}")
    labelled = repartition_if_small(
        docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"), valid_text()
        )
    )
    leaves = count_leaves(labelled, order)
    if leaves.count() > broadcast_leaves:
        return LanguageModels(order, broadcast_leaves, collect_roots(leaves), leaves)
    return LanguageModels(order, broadcast_leaves, collect_trees(leaves, order))


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the columns `lang_pred`, `score` (its posterior probability) and `bits_per_byte`.

    Predictions use the full text and no other column, so duplicate rows get the same result. Ties go to the first
    language in code point order. If a text is null or has no letters, or no language was trained, the prediction is
    `und` with a score of 0 and null `bits_per_byte`.
    """
    predictions = _with_predictions(docs, models)
    doc = F.col("doc")
    for name in predictions.schema["verdict"].dataType.names:
        doc = doc.withField(name, F.col("verdict")[name])
    return predictions.select(doc.alias("doc")).select("doc.*")


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose prediction is not `und` and meets `min_score` and `max_bits_per_byte`."""
    is_accepted = (F.col("verdict.score") >= min_score) & (
        F.col("verdict.bits_per_byte") <= max_bits_per_byte
    )
    return _with_predictions(docs, models).filter(is_accepted).select("doc.*")


def compute_text_code_lengths(
    texts: pa.Array, trees: list[Tree], order: int
) -> np.ndarray:
    """Return the code length of each text (rows) under each tree (columns), scoring each distinct n-gram once."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, text_idx, counts in count_grams(texts, np.arange(len(texts)), order):
        run_starts, run_lengths = runs(ngrams)
        for tree_idx, tree in enumerate(trees):
            ngram_bits = (
                np.repeat(code_lengths(tree, ngrams[run_starts]), run_lengths) * counts
            )
            bits[:, tree_idx] += np.bincount(text_idx, ngram_bits, len(texts))
    return bits


def _with_predictions(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each input row as a `doc` struct, with its prediction in `verdict`."""
    text = F.when(F.col("text").rlike(r"\p{L}"), valid_text()).otherwise("")
    df = repartition_if_small(docs).select(
        F.struct("*").alias("doc"), text.alias("text")
    )
    return (
        _predict_by_broadcast(df, models)
        if models.stored_leaves is None
        else _predict_by_join(df, models)
    )


def _predict_by_broadcast(df: DataFrame, models: LanguageModels) -> DataFrame:
    order = models.order
    languages = list(models.trees)
    trees_bc = df.sparkSession.sparkContext.broadcast(list(models.trees.values()))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        bits = np.concatenate(
            [
                compute_text_code_lengths(batch["text"], trees_bc.value, order)
                for batch in batches
            ]
        )
        return _build_predictions(bits, pc.binary_length(texts).to_numpy(), languages)

    return df.select("doc", predict("text").alias("verdict"))


def _predict_by_join(df: DataFrame, models: LanguageModels) -> DataFrame:
    languages = list(models.trees)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(bits: pa.Array, sizes: pa.Array) -> pa.Array:
        return _build_predictions(
            bits.flatten().to_numpy().reshape(-1, len(languages)),
            sizes.to_numpy(),
            languages,
        )

    scored = compute_code_lengths_by_join(
        df, models.trees, models.stored_leaves, models.order, models.broadcast_leaves
    )
    return scored.select("doc", predict("bits", "size").alias("verdict"))


def _build_predictions(
    bits: np.ndarray, sizes: np.ndarray, languages: list[str]
) -> pa.Array:
    min_bits = bits.min(axis=1, initial=np.inf)
    is_known = (sizes > 0) & np.isfinite(min_bits)
    language_idx = np.where(
        is_known, np.column_stack([bits, min_bits]).argmin(axis=1), len(languages)
    )
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(language_idx),
        "score": is_known
        / np.maximum(np.exp2(min_bits[:, None] - bits).sum(axis=1), 1),
        "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=~is_known),
    }
    return pa.record_batch(columns).to_struct_array()

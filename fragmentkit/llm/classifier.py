"""A document-level logistic regression classifier for any number of binary labels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.text import quoted
from fragmentkit.llm.documents import doc_id, valid_text
from fragmentkit.llm.kernels.arrays import list_array, slice_batches
from fragmentkit.llm.kernels.text_signals import features, fit_logistic, terms
from fragmentkit.llm.kernels.words import split_words
from fragmentkit.llm.staging import stage
from fragmentkit.plans.scratch import scratch_scope

# For each label, select the most strongly associated terms, provided a G-test finds them highly significant.
FEATURES_PER_LABEL = 160
MIN_ASSOCIATION_SCORE = 20
L2_PENALTY = 0.01


@dataclass(frozen=True)
class Classifier:
    """A trained model. `weights` has one column per entry in `labels`, and its last row holds the intercepts."""

    labels: tuple[str, ...]
    cues: np.ndarray
    weights: np.ndarray


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_columns: Sequence[str],
    max_rows: int = 20_000,
) -> Classifier:
    """Train on the documents whose `doc_id` is in `labels_df`, sampling at most `max_rows` of them by hash.

    `label_columns` are the 0/1 columns of `labels_df`. Null labels are ignored, and multiple labels for a document
    are averaged. For duplicate IDs, the lexicographically greatest text is used. A label with no training examples
    predicts a probability of 0.5 for every text.
    """
    require_positive_int(max_rows, "max_rows")
    label_means = F.array(
        *(F.avg(F.col(quoted(name)).cast("double")) for name in label_columns)
    ).alias("outcomes")
    labeled_df = (
        labels_df.groupBy(doc_id())
        .agg(label_means)
        .join(docs_df.select(doc_id()).distinct(), "doc_id", "semi")
    )
    with scratch_scope(docs_df.sparkSession):
        sampled_labels_df = F.broadcast(
            stage(labeled_df.orderBy(F.xxhash64("doc_id")).limit(max_rows))
        )
        texts_df = docs_df.select(doc_id(), valid_text()).join(
            sampled_labels_df, "doc_id"
        )
        train_df = stage(
            texts_df.groupBy("doc_id", "outcomes").agg(F.max("text").alias("text"))
        )
        feature_terms = _select_feature_terms(train_df, len(label_columns))

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                vectors = features(batch["text"], feature_terms)
                inputs = list_array(
                    vectors.ravel().astype(np.float32),
                    np.full(len(vectors), vectors.shape[1]),
                )
                yield batch.drop_columns("text").append_column("inputs", inputs)

        table = train_df.mapInArrow(
            featurize, "doc_id bigint, outcomes array<double>, inputs array<float>"
        ).toArrow()

    table = table.sort_by("doc_id")
    feature_count = features(pa.array([""]), feature_terms).shape[1]
    inputs = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, feature_count)
    )
    targets = (
        table["outcomes"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(label_columns))
    )
    weights = [
        fit_logistic(inputs[~np.isnan(target)], target[~np.isnan(target)], L2_PENALTY)
        for target in targets.T
    ]
    return Classifier(tuple(label_columns), feature_terms, np.column_stack(weights))


def predict_log_odds(classifier: Classifier) -> Column:
    """Return an array column with the log-odds of each label, scored on the full `text`."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        logits = np.concatenate(
            [
                features(batch["text"], classifier.cues) @ classifier.weights[:-1]
                for batch in batches
            ]
        )
        return list_array(
            (logits + classifier.weights[-1]).ravel(),
            np.full(len(texts), len(classifier.labels)),
        )

    return score(valid_text())


def _select_feature_terms(train_df: DataFrame, label_count: int) -> np.ndarray:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            doc_indices, term_ids = terms(batch["text"], split_words(batch["text"]))
            terms_per_doc = list_array(
                term_ids, np.bincount(doc_indices, minlength=len(batch))
            )
            yield pa.record_batch(
                {"outcomes": batch["outcomes"], "terms": terms_per_doc}
            )

    label_aggs = [
        F.expr(
            f"struct(double(count(outcomes[{label}])) AS judged, sum(outcomes[{label}]) AS yes) AS label_{label}"
        )
        for label in range(label_count)
    ]
    doc_terms_df = train_df.mapInArrow(
        extract_terms, "outcomes array<double>, terms array<bigint>"
    )
    term_stats_df = stage(
        doc_terms_df.select("outcomes", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*label_aggs)
    )

    feature_terms = set()
    for name, (total, positives) in train_df.agg(*label_aggs).first().asDict().items():
        if total and 0 < positives < total:
            term_total = F.col(name)["judged"]
            term_positives = F.col(name)["yes"]
            split_loglik = _log_likelihood(
                term_positives, term_total
            ) + _log_likelihood(positives - term_positives, total - term_total)
            scores_df = term_stats_df.select(
                "term",
                (
                    2 * (split_loglik - _log_likelihood(F.lit(positives), F.lit(total)))
                ).alias("tie"),
            )
            top_terms_df = (
                scores_df.filter(F.col("tie") >= MIN_ASSOCIATION_SCORE)
                .orderBy(F.desc("tie"), "term")
                .limit(FEATURES_PER_LABEL)
            )
            feature_terms.update(row.term for row in top_terms_df.collect())
    return np.array(sorted(feature_terms), np.int64)


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of `positives` out of `total` labels at the observed positive rate."""
    return sum(
        F.coalesce(count * F.log(F.try_divide(count, total)), F.lit(0))
        for count in (positives, total - positives)
    )

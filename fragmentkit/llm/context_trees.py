"""Per-language PPM trees stored as leaf counts, and exact code lengths for trees too large to broadcast.

Every non-empty context of a byte ends in the preceding byte, so a tree can be partitioned into a small root and
256 branches. An n-gram's code length depends only on the root and one branch. Code lengths of the most frequent
n-grams are broadcast, and only texts containing other n-grams need a join to look up the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.kernels.arrays import list_array, slice_batches
from fragmentkit.llm.kernels.ppm import (
    Tree,
    build_tree,
    code_lengths,
    count_grams,
    find,
)
from fragmentkit.llm.staging import stage
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import POSITION, number_rows

PARTIAL_SCORE_SCHEMA = "size bigint, bits array<double>, unpriced array<struct<gram: bigint, uses: bigint>>"


def count_leaves(labelled: DataFrame, order: int) -> DataFrame:
    """Return the `count` of each `gram` of `order` + 1 bytes in the `text` column, grouped by `lang`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            langs = batch["lang"].dictionary_encode()
            for grams, lang_idx, counts in count_grams(
                batch["text"], langs.indices.to_numpy(), order
            ):
                yield pa.record_batch(
                    {
                        "lang": langs.dictionary.take(lang_idx),
                        "gram": grams,
                        "count": counts,
                    }
                )

    batch_counts = labelled.select("lang", "text").mapInArrow(
        count_partition, "lang string, gram bigint, count bigint"
    )
    return stage(
        batch_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )


def collect_trees(leaves: DataFrame, order: int) -> dict[str, Tree]:
    """Build trees on the driver, keyed by language in code point order. `leaves` must be small enough to collect."""
    by_lang = (
        leaves.toArrow()
        .group_by("lang")
        .aggregate([("gram", "list"), ("count", "list")])
        .sort_by("lang")
    )
    rows = zip(
        by_lang["lang"].to_pylist(),
        by_lang["gram_list"],
        by_lang["count_list"],
        strict=True,
    )
    return {
        lang: build_tree(grams.values.to_numpy(), counts.values.to_numpy(), order)
        for lang, grams, counts in rows
    }


def collect_roots(leaves: DataFrame) -> dict[str, Tree]:
    """Collect the order-0 (empty context) trees, which have at most 256 counts per language."""
    return collect_trees(
        leaves.groupBy("lang", F.expr("gram & 255 AS gram")).agg(
            F.sum("count").alias("count")
        ),
        0,
    )


def compute_code_lengths_by_join(
    docs: DataFrame,
    roots: dict[str, Tree],
    leaves: DataFrame,
    order: int,
    max_broadcast_entries: int,
) -> DataFrame:
    """Return each `doc` with the `size` of its `text` and its per-language code lengths as `bits`.

    `max_broadcast_entries` caps the broadcast lookup table. It shifts work between the scan and the join without
    affecting the result.
    """
    query_grams = count_leaves(docs.withColumn("lang", F.lit("")), order).drop("lang")
    gram_bits = stage(_with_gram_code_lengths(query_grams, roots, leaves, order))
    ranked = number_rows(gram_bits, [F.desc("count"), "gram"]).rows
    score_col = _score_common_grams(
        ranked.filter(F.col(POSITION) <= max(max_broadcast_entries // len(roots), 1)),
        len(roots),
        order,
    )
    partial_scores = stage(
        docs.select(
            "doc", score_col.alias("bill"), F.monotonically_increasing_id().alias("row")
        )
    )

    rare_grams = balanced_join(
        partial_scores.select("row", F.inline("bill.unpriced")),
        gram_bits.drop("count"),
        ["gram"],
    )
    bit_sums = (
        F.sum(F.col("bits")[lang_idx] * F.col("uses")) for lang_idx in range(len(roots))
    )
    remaining_bits = rare_grams.groupBy("row").agg(F.array(*bit_sums).alias("rest"))
    is_fully_scored = F.size("bill.unpriced") == 0
    joined = partial_scores.filter(~is_fully_scored).join(remaining_bits, "row")
    joined = joined.selectExpr(
        "doc", "bill.size", "zip_with(bill.bits, rest, (a, b) -> a + b) AS bits"
    )
    return joined.union(
        partial_scores.filter(is_fully_scored).select("doc", "bill.size", "bill.bits")
    )


def _with_gram_code_lengths(
    query_grams: DataFrame, roots: dict[str, Tree], leaves: DataFrame, order: int
) -> DataFrame:
    """Add each n-gram's per-language `bits`. Grouping by branch bounds the group size regardless of corpus size."""
    broadcast_roots = query_grams.sparkSession.sparkContext.broadcast(roots)

    def score_branch(
        key: tuple[pa.Scalar, ...], queries: pa.Table, branch_leaves: pa.Table
    ) -> pa.Table:
        tree = broadcast_roots.value[key[0].as_py()]
        if len(queries) and len(branch_leaves):
            tree = build_tree(
                branch_leaves["gram"].to_numpy(),
                branch_leaves["count"].to_numpy(),
                order,
                tree,
            )
        return queries.drop_columns("branch").append_column(
            "bits", [code_lengths(tree, queries["gram"].to_numpy())]
        )

    query_groups, leaf_groups = (
        grams.selectExpr(
            "lang", "shiftright(gram, 8) & 255 AS branch", "gram", "count"
        ).groupBy("lang", "branch")
        for grams in (
            query_grams.withColumn("lang", F.explode(F.lit(list(roots)))),
            leaves,
        )
    )
    scored = query_groups.cogroup(leaf_groups).applyInArrow(
        score_branch, "lang string, gram bigint, count bigint, bits double"
    )
    return scored.groupBy("gram", "count").agg(
        F.expr("sort_array(collect_list(struct(lang, bits))).bits AS bits")
    )


def _score_common_grams(common_grams: DataFrame, num_langs: int, order: int) -> Column:
    """Sum the code lengths of the `common_grams` in `text` as `bits`, and list its other n-grams as `unpriced`."""
    table = common_grams.select("gram", "bits").toArrow().sort_by("gram")
    bits_by_lang = pc.list_flatten(table["bits"]).to_numpy().reshape(-1, num_langs).T
    lookup = common_grams.sparkSession.sparkContext.broadcast(
        (table["gram"].to_numpy(), bits_by_lang)
    )

    def score_slice(texts: pa.Array) -> pa.Array:
        (known_grams, known_bits), bits, unscored = (
            lookup.value,
            np.zeros((len(texts), num_langs)),
            [np.zeros((3, 0), np.int64)],
        )
        for grams, text_idx, counts in count_grams(texts, np.arange(len(texts)), order):
            gram_idx, is_known = find(known_grams, grams)
            for lang_idx, lang_bits in enumerate(known_bits):
                bits[:, lang_idx] += np.bincount(
                    text_idx, lang_bits[gram_idx] * counts * is_known, len(texts)
                )
            unscored.append(np.stack([text_idx, grams, counts])[:, ~is_known])
        text_idx, grams, counts = np.hstack(unscored)
        by_text = np.argsort(text_idx, kind="stable")
        unscored_grams = pa.StructArray.from_arrays(
            [grams[by_text], counts[by_text]], ["gram", "uses"]
        )
        columns = {
            "size": pc.binary_length(texts).cast(pa.int64()),
            "bits": list_array(bits.ravel(), np.full(len(texts), num_langs)),
            "unpriced": list_array(
                unscored_grams, np.bincount(text_idx, minlength=len(texts))
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(PARTIAL_SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([score_slice(batch["text"]) for batch in batches])

    return score_texts("text")

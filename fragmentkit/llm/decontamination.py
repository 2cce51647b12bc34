"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

Each item is represented by its rare word n-grams (seeds). Passages around seed hits are joined to the items with
those seeds, and each candidate pair is scored by Smith-Waterman alignment. Items with identical word sequences are
deduplicated before alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragmentkit.llm.documents import (
    DOCUMENT_KEY_TYPE,
    doc_id,
    document_key,
    valid_text,
    join_document_results,
)
from fragmentkit.llm.kernels.alignment import MATCH, best_alignments
from fragmentkit.llm.kernels.arrays import (
    GOLDEN,
    list_array,
    lists_to_numpy,
    mix64,
    runs,
    slice_batches,
    concat_ranges,
)
from fragmentkit.llm.kernels.words import TokenizedTexts, split_words
from fragmentkit.llm.staging import stage, stage_result
from fragmentkit.operators.joins import balanced_join, rebalance_join_fan_out
from fragmentkit.plans.sizing import repartition_if_small

# Cap the Bloom filter at 16 MB. A larger benchmark only sends more false positives to the joins.
MAX_BITMAP_WORDS = 1 << 21
BIT_SHIFTS = (40, 46, 52, 58)
# Maximum length of a copy with insertions, as a multiple of the item's length.
STRETCH = 2
# Number of words an n-gram may skip before its last word.
SKIPS = (0, 1)

FINDING_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, doc_id bigint, item_no bigint,
    score bigint, similarity double, start_word bigint, end_word bigint
"""


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and alignment score thresholds.

    An n-gram is a seed if its probability at a given position, estimated from corpus word frequencies, is at most
    `max_chance`. The rarer half of an item's n-grams are always seeds. Rarity does not depend on the n-gram's own
    count, so items leaked into many documents keep their seeds, as do passages shared by many items.

    An n-gram may skip one word before its last, in the item, the document or both. Trigrams therefore still match a
    copy in which every third word is substituted, deleted or inserted. A copy with no intact seed is not detected.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. The match threshold is
    `min_share` of an exact copy's score, capped at the score of `sure_words` matching words. It is never below the
    score of `least_words` matching words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_share: float = 0.5
    sure_words: int = 13
    least_words: int = 8

    def __post_init__(self):
        if (
            min(self.seed_words, self.sure_words, self.least_words) < 1
            or not 0 < self.min_share <= 1
        ):
            raise ValueError(
                f"min_share must lie in (0, 1] and all word counts must be positive, got {self}"
            )

    def needed_score(self, words: np.ndarray) -> np.ndarray:
        required_words = np.minimum(self.min_share * words, self.sure_words)
        return MATCH * np.maximum(required_words, np.minimum(words, self.least_words))


DEFAULT_MATCHING = MatchConfig()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return the best alignment of each document with each `benchmark` item (`item_id`, `text`) it contains.

    The columns are `doc_id`, `item_id`, `score`, `similarity` (1 for an exact copy) and the half-open range from
    `start_word` to `end_word`. Case and punctuation are ignored, and texts are never truncated. Texts and items
    that are null or shorter than a seed match nothing. Exact duplicate rows are reported once, and null ids are
    preserved.
    """
    return _compute_matches(docs, benchmark, config).drop("document")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the number of matched items and the most similar match for each input row."""
    match_struct = F.struct("similarity", "score", "item_id", "start_word", "end_word")
    matches_by_doc = _compute_matches(docs, benchmark, config).groupBy("document")
    summary = stage(
        matches_by_doc.agg(
            F.count("*").alias("n_items"), F.max(match_struct).alias("best")
        )
    )
    joined = balanced_join(
        docs.select(doc_id(), document_key()),
        summary,
        ["document"],
        "left",
        costly_left=True,
    )
    return joined.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCHING
) -> DataFrame:
    """Return the rows that have no `find_contamination` match, preserving all columns."""
    match_counts = stage(
        _compute_matches(docs, benchmark, config).groupBy("document").count()
    )
    return (
        join_document_results(docs, match_counts)
        .filter("count IS NULL")
        .select("doc.*")
    )


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    def search() -> DataFrame:
        texts = repartition_if_small(docs.select(doc_id(), "text")).select(
            document_key(), "doc_id", valid_text()
        )
        items, item_ids = _deduplicate_items(benchmark, config.seed_words)
        seeds = _select_rare_seeds(items, texts, config)
        max_item_words = items.select(F.max(F.size("item_words"))).first()[0] or 1
        passages = _extract_candidate_passages(
            texts,
            _build_bloom_filter(seeds.select("seed")),
            config.seed_words,
            STRETCH * max_item_words,
        )

        pairs = balanced_join(
            repartition_if_small(_find_candidate_pairs(passages, seeds)),
            passages.drop("hits"),
            ["passage_no"],
        )
        alignments = stage(
            _align_pairs(balanced_join(pairs, items.drop("grams"), ["item_no"]), config)
        )
        matches = _skew_join(alignments, item_ids, "item_no")
        best_match = F.max(
            F.struct("score", "similarity", "start_word", "end_word")
        ).alias("best")
        return (
            matches.groupBy("document", "doc_id", "item_id")
            .agg(best_match)
            .select("*", "best.*")
            .drop("best")
        )

    return stage_result(docs.sparkSession, search)


def _deduplicate_items(
    benchmark: DataFrame, seed_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct word sequences keyed by `item_no`, and a mapping from `item_no` to every `item_id`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            positions = np.arange(len(words.hashes))
            grams = np.stack(
                [_hash_ngrams(words, seed_words, skip) for skip in SKIPS], axis=1
            )
            in_bounds = np.stack(
                [
                    _fits_within_text(words, positions, seed_words + skip)
                    for skip in SKIPS
                ],
                axis=1,
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": list_array(words.hashes.view(np.int64), words.counts),
                    "grams": list_array(
                        list_array(
                            grams[in_bounds].view(np.int64), in_bounds.sum(axis=1)
                        ),
                        words.counts,
                    ),
                }
            )

    distinct = benchmark.select(
        F.col("item_id").cast("bigint"), valid_text()
    ).distinct()
    items = distinct.mapInArrow(
        tokenize, "item_id bigint, item_words array<bigint>, grams array<array<bigint>>"
    )
    indexed = stage(items.withColumn("row_no", F.monotonically_increasing_id()))
    items = stage(
        indexed.groupBy("item_words").agg(
            F.min("row_no").alias("item_no"), F.first("grams").alias("grams")
        )
    )
    item_ids = balanced_join(
        indexed.select("item_words", "item_id"), items.drop("grams"), ["item_words"]
    )
    return items, stage(item_ids.select("item_no", "item_id"))


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each item's rare n-grams and return the distinct (`item_no`, `seed`) pairs."""
    tokens = items.select(
        "item_no", F.posexplode(F.arrays_zip("item_words", "grams")).alias("at", "both")
    )
    tokens = tokens.selectExpr(
        "item_no", "at", "both.item_words AS word", "both.grams AS grams"
    )
    frequencies = stage(_count_words(texts, _build_bloom_filter(tokens.select("word"))))
    total_words = frequencies.select(F.sum("count")).first()[0] or 0

    position_window = Window.partitionBy("item_no").orderBy("at")
    log_prob = F.log((F.coalesce("count", F.lit(0)) + 1) / (total_words + 1))
    shapes = [_ngram_offsets(config.seed_words, skip) for skip in SKIPS]
    probs = F.array(
        *(
            F.exp(
                sum(F.lead(log_prob, offset).over(position_window) for offset in shape)
            )
            for shape in shapes
        )
    )
    grams = balanced_join(tokens, frequencies, ["word"], "left").withColumn(
        "chances", probs
    )
    grams = grams.select(
        "item_no", "chances", F.posexplode("grams").alias("shape", "seed")
    )
    grams = grams.groupBy("item_no", "shape", "seed").agg(
        F.expr("min(chances[shape]) AS chance")
    )

    rarity_window = Window.partitionBy("item_no", "shape").orderBy("chance", "seed")
    ranked = grams.withColumn("rank", F.percent_rank().over(rarity_window))
    is_rare = F.col("chance") <= config.max_chance
    return stage(
        ranked.filter(is_rare | (F.col("rank") <= 0.5))
        .select("item_no", "seed")
        .distinct()
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the (`passage_no`, `item_no`) pairs that share a seed, with the `first` and `last` hit positions.

    Seeds that belong to the same set of items, such as those from shared text, form one `family`. To limit fan-out,
    a passage joins to those items once per family instead of once per seed. Family hash collisions only add candidates.
    """
    families = stage(
        seeds.groupBy("seed").agg(F.bit_xor(F.xxhash64("item_no")).alias("family"))
    )
    family_items = stage(
        balanced_join(seeds, families, ["seed"]).select("family", "item_no").distinct()
    )
    hits = balanced_join(
        passages.select("passage_no", F.inline("hits")), families, ["seed"]
    )
    hit_ranges = stage(
        hits.groupBy("passage_no", "family").agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
    )
    pairs = _skew_join(hit_ranges, family_items, "family").groupBy(
        "passage_no", "item_no"
    )
    return stage(pairs.agg(F.min("first").alias("first"), F.max("last").alias("last")))


def _skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, spreading high fan-out rows across tasks regardless of the size of either side."""
    return balanced_join(*rebalance_join_fan_out(left, right, key, key), [key])


def _count_words(texts: DataFrame, word_filter: Broadcast) -> DataFrame:
    """Count each `word` that passes the Bloom filter across all texts. Other words are counted together under null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes = split_words(batch["text"]).hashes
            words, counts = np.unique(
                hashes[_probe_bloom_filter(word_filter.value, hashes)],
                return_counts=True,
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(hashes) - counts.sum()]}
            )

    batch_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return batch_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: Broadcast, seed_words: int, chunk_size: int
) -> DataFrame:
    """Extract each chunk of `chunk_size` words that may contain a seed, plus one chunk of context on either side."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            positions, hashes = _find_seed_positions(
                words, seed_filter.value, seed_words
            )
            text_idx = np.searchsorted(words.offsets, positions, "right") - 1
            hit_offsets = positions - words.offsets[text_idx]

            first_hits, hit_counts = runs(text_idx, hit_offsets // chunk_size)
            row_idx = text_idx[first_hits]
            chunk_idx = hit_offsets[first_hits] // chunk_size
            starts = np.maximum((chunk_idx - 1) * chunk_size, 0)
            lengths = (
                np.minimum((chunk_idx + 2) * chunk_size, words.counts[row_idx]) - starts
            )
            hits = [hashes.view(np.int64), hit_offsets - np.repeat(starts, hit_counts)]
            passage_words = words.hashes[
                concat_ranges(words.offsets[row_idx] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "words": list_array(passage_words.view(np.int64), lengths),
                    "hits": list_array(
                        pa.StructArray.from_arrays(hits, ["seed", "at"]), hit_counts
                    ),
                }
            )

    schema = f"""document {DOCUMENT_KEY_TYPE}, doc_id bigint, start bigint,
        words array<bigint>, hits array<struct<seed: bigint, at: bigint>>"""
    return stage(
        texts.mapInArrow(extract_passages, schema).withColumn(
            "passage_no", F.monotonically_increasing_id()
        )
    )


def _find_seed_positions(
    words: TokenizedTexts, bitmap: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions where a seed may start, in ascending order, and the n-gram hash at each."""
    positions, hashes = [], []
    for skip in SKIPS:
        grams = _hash_ngrams(words, seed_words, skip)
        candidates = _probe_bloom_filter(bitmap, grams)
        positions.append(
            candidates[_fits_within_text(words, candidates, seed_words + skip)]
        )
        hashes.append(grams[positions[-1]])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(hashes)[order]


def _ngram_offsets(size: int, skip: int) -> list[int]:
    """Return each word's offset from the start of the n-gram."""
    return [*range(size - 1), size - 1 + skip]


def _hash_ngrams(words: TokenizedTexts, size: int, skip: int) -> np.ndarray:
    """Hash the n-gram at each position, even if it overruns its text. The same words hash equally for any `skip`."""
    hashes = np.zeros_like(words.hashes)
    for offset in _ngram_offsets(size, skip):
        shifted = words.hashes[offset:]
        hashes *= GOLDEN
        hashes[: len(shifted)] += shifted
    return mix64(hashes)


def _fits_within_text(
    words: TokenizedTexts, positions: np.ndarray, length: int
) -> np.ndarray:
    """Check whether the `length` words starting at each position lie within a single text."""
    return (
        positions + length
        <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
    )


def _align_pairs(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = lists_to_numpy(batch["item_words"]), lists_to_numpy(
                batch["words"]
            )
            item_lengths = np.array([len(item) for item in items], np.int64)
            lows = np.maximum(batch["first"].to_numpy() - STRETCH * item_lengths, 0)
            highs = batch["last"].to_numpy() + STRETCH * item_lengths
            windows = [
                passage[low:high]
                for passage, low, high in zip(passages, lows, highs, strict=True)
            ]
            scores, starts, ends = best_alignments(items, windows)
            window_offsets = batch["start"].to_numpy() + lows
            columns = {name: batch[name] for name in ("document", "doc_id", "item_no")}
            columns |= {"score": scores, "similarity": scores / (MATCH * item_lengths)}
            columns |= {
                "start_word": window_offsets + starts,
                "end_word": window_offsets + ends,
            }
            yield pa.record_batch(columns).filter(
                scores >= config.needed_score(item_lengths)
            )

    return pairs.mapInArrow(align, FINDING_SCHEMA)


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each hash sets a few bits of one 64-bit word.

    It is probed once for every word of the corpus, so it is sized for a false positive rate of about 1 in 100,000.
    """
    size = min(8 << hashes.count().bit_length(), MAX_BITMAP_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    grouped = hashes.toDF("hash").groupBy(F.expr(f"hash & {size - 1} AS at"))
    bitmap_words = grouped.agg(F.expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[bitmap_words["at"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    candidates = np.arange(len(hashes))
    bitmap_words = bitmap[(hashes & (len(bitmap) - 1)).view(np.int64)]
    for shift in BIT_SHIFTS:
        is_set = (bitmap_words >> (hashes >> shift & 63) & 1).astype(bool)
        candidates = candidates[is_set]
        bitmap_words = bitmap_words[is_set]
        hashes = hashes[is_set]
    return candidates

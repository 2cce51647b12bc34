"""Mix sources to target weights using balanced sampling.

All documents in a source have the same expected copy count. The integer part is always taken, and the fractional part
is rounded with the cube method so that the source's token and document totals both stay on target. The flight phase
runs on each group of documents independently, then on their merged undecided units. The landing phase rounds the last
few units of each source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.literals import array_literal
from fragmentkit.llm.documents import doc_id, raw_text, with_row_hash
from fragmentkit.llm.kernels.cube import run_flight_phase, run_landing_phase
from fragmentkit.llm.staging import stage
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import POSITION, number_rows

# Approximate number of a source's documents per flight phase group, and the number each group leaves undecided.
FLIGHT_UNITS = 2048
LANDING_UNITS = 12

UNIT_SCHEMA = "unit bigint, source_no bigint, flights bigint, size bigint, lot bigint, chance double"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: target `scale` times the input token count, with at most `max_repeats` copies per document."""

    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.scale < math.inf or self.max_repeats < 1:
            raise ValueError(
                f"scale cannot be negative and max_repeats must be at least 1, got {self}"
            )


DEFAULT_RECIPE = MixConfig()


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(raw_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and nulls last."""
    sources = number_rows(
        stage(docs.select("source").distinct()), [F.col("source").asc_nulls_last()]
    ).rows
    pattern_idx = ((F.col(POSITION) - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", array_literal(map(float, pattern))[pattern_idx].alias("weight")
    )


def sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    config: MixConfig = DEFAULT_RECIPE,
) -> DataFrame:
    """Return each row as a `doc` struct with its `size`, `source_size`, source `target` and sampled number of `copies`.

    `weights` has `source` and `weight` columns. Each target is capped at `max_repeats` times the source's size, and
    the excess is redistributed to the other sources by weight. A source with no positive weight or no tokens has a
    target of 0.

    A null source is treated as a regular source, and a null size as 0. Every row is a separate sampling unit, including
    duplicates and rows with null IDs. Long documents are never split. Results are deterministic regardless of input
    partitioning. Each document's expected copy count is preserved exactly, except for up to `LANDING_UNITS` documents
    per source, which are rounded to get closest to the target.
    """
    token_count = F.coalesce(size.cast("bigint"), F.lit(0)).alias("size")
    rows = docs.select(
        F.struct("*").alias("doc"),
        doc_id(),
        F.struct("source").alias("origin"),
        token_count,
    )
    rows = stage(rows.withColumn("unit", F.monotonically_increasing_id()))
    sources = _with_targets(rows, weights, config)

    hashed = with_row_hash(
        rows.drop("doc"),
        F.struct(F.lit(config.seed), "doc_id", "origin", "size"),
        F.col("unit"),
    )
    units = stage(balanced_join(hashed, sources, ["origin"]).drop("doc_id", "origin"))
    rounded = _round_fractions(units, sources.select(F.max("flights")).first()[0] or 1)
    copies = (F.floor("rate") + F.col("chance")).cast("int").alias("copies")
    copy_counts = units.join(rounded, "unit").select(
        "unit", "size", "source_size", "target", copies
    )
    return rows.select("unit", "doc").join(copy_counts, "unit").drop("unit")


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_RECIPE
) -> DataFrame:
    """Replicate each row by its count from `sample_copy_counts`, measuring document size in words."""
    sampled = sample_copy_counts(docs, weights, word_count(), config)
    return sampled.select(
        "doc", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select("doc.*")


def _with_targets(rows: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    totals = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        F.struct("source").alias("origin")
    )
    valid_weights = valid_weights.agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = totals.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    sources = stage(sources.withColumn("source_no", F.monotonically_increasing_id()))

    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    factor, prev_capped = 0.0, -1
    while True:
        is_capped = weight * factor > cap
        aggs = (
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total, num_capped, capped_size, uncapped_weight = sources.select(*aggs).first()
        if num_capped == prev_capped or not uncapped_weight:
            break
        factor = max(
            factor, (config.scale * total - (capped_size or 0)) / uncapped_weight
        )
        prev_capped = num_capped

    target = F.least(weight * factor, cap.cast("double"))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {
            "target": target,
            "rate": rate,
            "flights": F.ceil(F.col("documents") / FLIGHT_UNITS),
        }
    )


def _round_fractions(units: DataFrame, max_groups: int) -> DataFrame:
    """Round each unit's `chance` to 0 or 1. A source's landing phase runs once its undecided units fit in one group."""
    undecided = units.selectExpr(
        "unit", "source_no", "flights", "size", "lot", "rate - floor(rate) AS chance"
    )
    fan_in = FLIGHT_UNITS // LANDING_UNITS
    decided = []
    while True:
        groups = undecided.withColumn("flight", F.pmod("lot", "flights")).groupBy(
            "source_no", "flight"
        )
        updated = stage(groups.applyInArrow(_apply_flight_phase, UNIT_SCHEMA))
        decided.append(updated.filter("chance IN (0, 1)").select("unit", "chance"))
        if max_groups == 1:
            return reduce(DataFrame.union, decided)
        undecided = updated.filter("chance NOT IN (0, 1)").withColumn(
            "flights", F.ceil(F.col("flights") / fan_in)
        )
        max_groups = math.ceil(max_groups / fan_in)


def _apply_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by([("size", "descending"), ("lot", "ascending")])
    sizes = units["size"].to_numpy()
    num_groups = units["flights"][0].as_py()
    rng = np.random.default_rng([num_groups, units["lot"][0].as_py() % 2**64])
    probs = units["chance"].to_numpy().copy()
    # The largest unit may be too large to round in this phase, so reserve a few units of varying sizes to balance it.
    reserved = np.unique(
        np.geomspace(1, max(len(sizes) // 2, 1), LANDING_UNITS // 2).round().astype(int)
    )
    active = np.setdiff1d(np.arange(len(sizes)), reserved)
    probs[active] = run_flight_phase(
        probs[active], sizes[active], LANDING_UNITS - len(reserved), rng
    )
    if num_groups == 1:
        probs = run_landing_phase(probs, sizes)
    return units.drop_columns(["flight", "chance"]).append_column("chance", [probs])

"""Batch regex search over cities, using an n-gram index to avoid a cross join of patterns and cities.

Most patterns contain a literal substring that every match must include. A rare n-gram from that literal is looked
up among the n-grams of the distinct cities, and the regex is evaluated only on those candidates. Patterns with no
required literal use the empty n-gram, which matches every city, so there are no false negatives.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.patterns import required_texts
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.search import IGNORE_CASE
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import repartition_larger_side

GRAM_LENGTH = 4


def batch_city_search(businesses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `is_valid` and the matching `business_count` and `city_count` for each request's `city_pattern`.

    Null or invalid patterns produce null counts instead of failing the job.
    """
    is_valid_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), _city_regex()
    ).isNotNull()
    patterns, city_grams = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            requests.select("city_pattern").dropna().distinct().filter(is_valid_regex)
        ),
        lambda: materialize(_city_grams(businesses)),
    )
    pattern_grams = materialize(_rarest_grams(patterns, city_grams))
    candidates = balanced_join(
        *repartition_larger_side(pattern_grams, city_grams), ["gram"]
    )
    matches = (
        candidates.filter(F.rlike("city", _city_regex()))
        .select("city_pattern", "city", "size")
        .distinct()
    )
    aggregates = F.sum("size").alias("business_count"), F.count("*").alias("city_count")
    match_counts = patterns.join(
        matches.groupBy("city_pattern").agg(*aggregates), "city_pattern", "left"
    ).fillna(0)
    request_patterns = requests.select("request_id", "city_pattern")
    results = balanced_join(
        request_patterns, materialize(match_counts), ["city_pattern"], "left"
    )
    return results.selectExpr(
        "request_id",
        "city_count IS NOT NULL AS is_valid",
        "business_count",
        "city_count",
    )


def fold_case(text: Column) -> Column:
    """Case-fold text so that strings equivalent under case-insensitive regex matching compare equal."""
    # Lower-casing U+0130 leaves a combining dot, but regex matching treats the character as a plain i.
    return F.upper(F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}")))


def _city_grams(businesses: DataFrame) -> DataFrame:
    """Return one row per `city` and `gram` of length 0 to `GRAM_LENGTH`, with the business count in `size`."""
    cities = (
        businesses.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.count("*").alias("size"))
    )
    folded = fold_case(F.col("city"))
    return cities.withColumn(
        "gram",
        F.explode(
            F.concat(*(_char_ngrams(folded, F.lit(n)) for n in range(GRAM_LENGTH + 1)))
        ),
    )


def _rarest_grams(patterns: DataFrame, city_grams: DataFrame) -> DataFrame:
    """For each alternative of each pattern, return the required `gram` that occurs in the fewest cities."""

    @F.arrow_udf("array<string>")
    def extract_literals(batch: pa.Array) -> pa.Array:
        return pa.array(map(required_texts, batch.to_pylist()), pa.list_(pa.string()))

    literals = materialize(
        patterns.select(
            "*",
            F.posexplode(extract_literals("city_pattern")).alias("alternative", "text"),
        )
    )
    folded = fold_case(F.col("text"))
    grams = literals.withColumn(
        "gram",
        F.explode(_char_ngrams(folded, F.least(F.length(folded), F.lit(GRAM_LENGTH)))),
    )
    gram_frequencies = balanced_join(
        grams, city_grams.groupBy("gram").count(), ["gram"], "left"
    )
    return top_n_per_group(
        gram_frequencies, ["city_pattern", "alternative"], ["count", "gram"]
    ).select("city_pattern", "gram")


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct character n-grams of the given `length` in `text`."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%d}))", length), 1)
    )


def _longest(texts: Column) -> Column:
    return F.aggregate(
        texts,
        F.lit(""),
        lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc),
    )


def _city_regex() -> Column:
    return F.concat(F.lit(IGNORE_CASE), "city_pattern")

"""Tests for text, category and distance searches."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fragmentkit.functions.patterns import required_texts
from fragmentkit.operators.pattern_search import batch_city_search, fold_case
from fragmentkit.operators.search import (
    filter_by_categories,
    city_search,
    nearby_search,
    with_distance,
)
from tests.comparing import assert_same_rows
from tests.helpers import explain_plan


@pytest.fixture
def shops(spark):
    rows = [
        ("Here", "Ürümqi", ["Food", "Cafes"], "40", " 5e1"),
        ("Opposite", "South ÜRÜMQI", ["Cafes", None, "Food"], "-40", "-130"),
        ("Lost", None, None, "40,0", "50"),
    ]
    schema = "name string, city string, categories array<string>, latitude string, longitude string"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'1 A St' AS full_address", "'az' AS state"
    )


def names(df):
    return sorted(row.name for row in df.collect())


def test_city_search_uses_unanchored_case_insensitive_regex(shops):
    assert names(city_search(shops, "ürüm")) == ["Here", "Opposite"]
    assert [row.line for row in city_search(shops, "^ü.*I$").collect()] == [
        "HERE$1 A ST$ÜRÜMQI$AZ"
    ]


@pytest.mark.parametrize(
    ("wanted", "count"),
    [(["Food", "Cafes", "Food"], 2), (["food"], 0), ([], 0), ([None], 0)],
)
def test_category_filter_requires_exact_match_on_all_categories(shops, wanted, count):
    assert filter_by_categories(shops, wanted).count() == count


def test_distance_is_zero_at_query_point_and_finite_at_antipode(shops):
    distances_df = with_distance(shops, ("40", 50)).select("name", "distance_miles")
    assert dict(distances_df.collect()) == {
        "Here": 0,
        "Opposite": pytest.approx(math.pi * 3959),
        "Lost": None,
    }
    assert names(nearby_search(shops, ["Food"], (40, 50), 0)) == ["Here"]
    with pytest.raises(ValueError):
        with_distance(shops, (91, 0))


def test_nearby_search_prunes_columns_and_avoids_shuffle(spark, data_root):
    businesses_df = spark.read.parquet(f"{data_root}/sf0.001/businesses.parquet")
    plan = explain_plan(
        nearby_search(businesses_df, ["Food"], (40, 50), 100).select("line")
    )
    assert "Exchange" not in plan and "full_address" not in plan


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        ("^tempe$", ["tempe"]),
        ("(Mesa|St. Io)", ["Mesa", " Io"]),
        ("Tor[a-z]+by", ["Tor"]),
        ("abc?", ["ab"]),
        ("(north|south) tempe", [" tempe"]),
        ("tempe(ville)?", ["tempe"]),
        ("(?i)tempe", ["tempe"]),
        (r"\Qtempe\E", ["tempe"]),
        (r"\QSt. (Io\E*", ["St. (I"]),
        (r"(?!flagstaff)(?:(?<n>mesa)|yuma)+\p{Alpha}[]a[bcdefg]]", ["mesa", "yuma"]),
        ("(?x) t e m p e", [""]),
        ("tempe|.", [""]),
    ],
)
def test_extracts_required_literals_from_common_patterns(pattern, texts):
    assert required_texts(pattern) == texts


def test_batch_city_search_matches_brute_force_on_random_patterns(spark):
    rng = random.Random(4)
    tokens = [*"abcABßİıςΣ𝄞 " * 3, *".^$|?*+()[]{}\\"]
    tokens += ["{0}", "{1,2}", "[^a]", "[a|b]", "(?:", "(?x)", r"\Q", r"\b", r"\."]
    tokens += [
        "(ab|c)",
        "(a)",
        "(?i)",
        "(?!a)",
        "(?<=b)",
        "(?>b|)",
        r"\E",
        r"\Qa.\E",
        r"\x61",
        r"\0142",
        r"\pL",
        r"\1",
    ]
    patterns = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(8000)]
    patterns += [f"({pattern})" for pattern in patterns[:1000]]
    cities = sorted(
        {"".join(rng.choices("abcABẞiIσ𝄞 .", k=rng.randint(0, 8))) for _ in range(300)}
    )
    requests_df = spark.createDataFrame(
        list(enumerate(patterns)), "request_id bigint, city_pattern string"
    )
    regex = F.concat(F.lit("(?iu)"), "city_pattern")
    is_valid = F.expr(
        "try_reflect('java.util.regex.Pattern', 'compile', city_pattern) IS NOT NULL"
    )
    match_count = F.when(
        is_valid, F.size(F.filter(F.lit(cities), lambda city: F.rlike(city, regex)))
    )
    actual_df = batch_city_search(
        spark.createDataFrame([(city,) for city in cities], "city string"), requests_df
    )
    assert_same_rows(
        actual_df,
        requests_df.select(
            "request_id", is_valid, match_count.alias("a"), match_count.alias("b")
        ),
    )


@pytest.mark.parametrize("with_icu", ["false", "true"])
def test_case_folding_matches_regex_engine_for_all_letters(spark, with_icu):
    spark = spark.newSession()
    spark.conf.set("spark.sql.icu.caseMappings.enabled", with_icu)
    letters = [chr(code) for code in range(0x20000) if chr(code).isalpha()]
    pairs = [
        (a, b[0])
        for a in letters
        for b in (a.upper(), a.lower(), a.title(), a.upper().lower())
        if a != b
    ]
    matched_df = spark.createDataFrame(pairs, "a string, b string").filter(
        "rlike(a, concat('(?iu)', b))"
    )
    assert matched_df.count() > 2000
    assert (
        matched_df.filter(fold_case(F.col("a")) != fold_case(F.col("b"))).collect()
        == []
    )

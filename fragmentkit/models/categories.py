"""Predict a business's category from the words in its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.categories import category_set
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.scratch import materialize

# Pseudo-count added to each word's total occurrences to avoid overconfidence in rare words.
CONFIDENCE_SMOOTHING = 3


def predict_categories(businesses: DataFrame, folds: int = 5) -> DataFrame:
    """Return `is_labelled` and `predicted_category` for each business with a non-null name.

    Predicts the highest-confidence category across the name's words, falling back to the most frequent category.
    Labelled businesses are split into `folds` cross-validation folds and predicted out-of-fold, so their accuracy
    can be measured without label leakage. Unlabelled businesses are predicted using all folds.
    """
    assigned_fold = F.when(
        F.size(category_set()) > 0, F.pmod(F.xxhash64("business_id"), F.lit(folds))
    )
    tokenized = businesses.filter("name IS NOT NULL").select(
        "business_id",
        category_set().alias("categories"),
        F.array_distinct(
            F.regexp_extract_all(F.upper("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        ).alias("words"),
        assigned_fold.otherwise(folds).cast("int").alias("fold"),
    )
    word_categories = materialize(
        _top_category_per_word(tokenized.filter(F.col("fold") < folds), folds)
    )

    defaults = dict(
        word_categories.filter("word = ''").select("fold", "category").collect()
    )
    fallbacks = F.lit(
        [defaults.get(fold, defaults.get(folds)) for fold in range(folds + 1)]
    ).cast("array<string>")
    words = tokenized.select(
        "business_id", "fold", F.explode_outer("words").alias("word")
    )
    candidates = balanced_join(words, word_categories, ["fold", "word"], "left")
    best = candidates.groupBy("business_id", "fold").agg(
        F.expr("max(struct(trust, category)).category AS category")
    )
    return best.select(
        "business_id",
        (F.col("fold") < folds).alias("is_labelled"),
        F.coalesce("category", fallbacks[F.col("fold")]).alias("predicted_category"),
    )


def _top_category_per_word(labelled: DataFrame, folds: int) -> DataFrame:
    """Return the most frequent out-of-fold `category` and its confidence (`trust`) for each `fold` and `word`.

    Two sentinels are appended: an empty word to every name, to find the most frequent category overall, and a
    null category to every business, to count each word's total occurrences.
    """
    occurrences = labelled.selectExpr(
        "fold", "categories", "explode(array_append(words, '')) AS word"
    ).selectExpr(
        "fold", "word", "explode(array_append(categories, string(NULL))) AS category"
    )
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != fold) for fold in range(folds + 1))
    )
    counts = occurrences.groupBy("word", "category").agg(
        out_of_fold_counts.alias("outside")
    )
    by_fold = counts.select(
        "word", "category", F.posexplode("outside").alias("fold", "seen")
    ).filter("seen > 0")
    stats = by_fold.groupBy("fold", "word").agg(
        F.expr(
            "max(struct(seen, category)) FILTER (WHERE category IS NOT NULL) AS best"
        ),
        F.max("seen").alias("total"),
    )
    return stats.selectExpr(
        "fold",
        "word",
        "best.category",
        f"best.seen / (total + {CONFIDENCE_SMOOTHING}) AS trust",
    )

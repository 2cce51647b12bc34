"""Business collection statistics: category counts by city, frequent category sets, and raw JSON field profiles."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.categories import category_set
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import default_parallelism
from fragmentkit.sources.businesses import FIELD_TYPES_ENVELOPE
from fragmentkit.sources.envelopes import parsed_files


def city_category_counts(businesses: DataFrame) -> DataFrame:
    """Return the `business_count` per state, city and category, and its share of the city's businesses.

    States and cities are trimmed and upper-cased. Businesses without a city are excluded.
    """
    city_keys = ["state", "city"]
    normalized = businesses.filter("trim(city) != ''").select(
        F.expr("upper(trim(coalesce(state, ''))) AS state"),
        F.expr("upper(trim(city)) AS city"),
        category_set().alias("categories"),
    )
    exploded = normalized.select(*city_keys, F.explode("categories").alias("category"))
    counts = exploded.groupBy(*city_keys, "category").agg(
        F.count("*").alias("business_count")
    )
    totals = normalized.groupBy(*city_keys).agg(F.count("*").alias("total"))
    return (
        balanced_join(counts, totals, city_keys)
        .withColumn("city_share", F.expr("business_count / total"))
        .drop("total")
    )


def frequent_category_sets(businesses: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the category sets with support of at least 1/`one_in` among businesses that have categories."""
    require_positive_int(one_in, "one_in")
    baskets = businesses.select(category_set().alias("items")).filter("size(items) > 0")
    total = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so that floating-point rounding cannot shift the threshold.
    min_support = (-(-total // one_in) - 0.5) / total
    itemsets = (
        FPGrowth(
            minSupport=min_support,
            numPartitions=default_parallelism(businesses.sparkSession),
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.selectExpr(
        "array_join(sort_array(items), '|') AS category_set",
        "size(items) AS set_size",
        "freq AS business_count",
    )


def field_profile(files: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Count the records and files that contain each combination of top-level field name and JSON type."""
    with parsed_files(
        files.select(file_column, "body"), FIELD_TYPES_ENVELOPE
    ) as elements:
        records = elements.filter("record IS NOT NULL")
        fields = records.select(
            file_column,
            F.posexplode_outer("record").alias("place", "field_name", "json_type"),
        )
        # Also count each record at its first field to get the total without a second scan.
        counts = materialize(
            fields.groupBy("field_name", "json_type").agg(
                F.count("*").alias("record_count"),
                F.count_distinct(file_column).alias("file_count"),
                F.expr("count_if(coalesce(place, 0) = 0) AS records_begun"),
            )
        )
    (total,) = counts.agg(F.sum("records_begun")).first()
    field_counts = counts.filter("field_name IS NOT NULL").drop("records_begun")
    return field_counts.withColumn("record_share", F.col("record_count") / (total or 1))

"""Find each business's competitors: nearby businesses that share a category.

Businesses with the same location and categories are first aggregated into one weighted site. Sites are compared
pairwise only if at least one of them is in a sparse area, which keeps the number of pairs linear. In dense areas,
competitors are counted per index block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.categories import category_set
from fragmentkit.functions.geo import CHORD_SLACK, located, with_unit_vector
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.operators.spatial.blocks import BlockIndex, prepare_probes
from fragmentkit.operators.spatial.grid import (
    CUBE,
    join_cube_side,
    pairs_within,
    with_cube,
)
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize

# A grid cube in the distance join is considered dense if it has more sites than this.
DENSE_SITE_THRESHOLD = 2048

_SITE_KEY = ["lat", "lon", "categories"]
_CATEGORIES_OVERLAP = "arrays_overlap(categories, other_categories)"
# Hash each category to one bit as a cheap prefilter: sites with disjoint bitmasks cannot share a category.
_CATEGORY_BITMASK = "aggregate(categories, 0L, (bits, category) -> bits | shiftleft(1L, hash(category))) AS bits"
_IS_COMPETITOR = f"(bits & other_bits) != 0 AND {_CATEGORIES_OVERLAP}"


def nearby_competitors(
    businesses: DataFrame,
    miles: float = 0.25,
    crowded_sites: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Return `competitor_count`, `nearest_id` and `nearest_miles` for each business with valid coordinates."""
    listings = materialize(
        located(businesses).select(
            "business_id", "lat", "lon", category_set().alias("categories")
        )
    )
    categorised = listings.filter("size(categories) > 0")
    weighted_sites = categorised.groupBy(*_SITE_KEY).agg(
        F.min("business_id").alias("site"), F.count("*").alias("weight")
    )
    sites = materialize(
        with_unit_vector(weighted_sites).selectExpr("*", _CATEGORY_BITMASK)
    )

    partial_stats = _partial_competitor_stats(sites, miles, crowded_sites)
    competitor_stats = partial_stats.groupBy("site").agg(
        F.sum("rivals").alias("rivals"),
        F.expr("min(struct(miles, rival)) FILTER (WHERE rival IS NOT NULL) AS nearest"),
    )
    members = balanced_join(
        categorised, sites.select(*_SITE_KEY, "site", "weight"), _SITE_KEY
    )
    second_ids = (
        members.filter("business_id != site")
        .groupBy("site")
        .agg(F.min("business_id").alias("second"))
    )
    site_stats = materialize(competitor_stats.join(second_ids, "site", "full"))
    # Other listings at the same site also count as competitors, at distance 0.
    colocated_sql = "if(weight > 1, named_struct('miles', 0D, 'rival', if(business_id = site, second, site)), NULL)"
    results = balanced_join(
        members, site_stats, ["site"], "left", costly_left=True
    ).selectExpr(
        "business_id",
        "coalesce(rivals, 0) + weight - 1 AS competitor_count",
        f"least(nearest, {colocated_sql}).rival AS nearest_id",
        f"least(nearest, {colocated_sql}).miles AS nearest_miles",
    )
    uncategorised = listings.filter("categories IS NULL OR size(categories) = 0")
    return results.union(uncategorised.selectExpr("business_id", "0L", "NULL", "NULL"))


def _partial_competitor_stats(
    sites: DataFrame, miles: float, crowded_sites: int
) -> DataFrame:
    """Return partial aggregates per `site`.

    Each row has a count of competitors at other sites (`rivals`) and, optionally, a candidate nearest competitor
    (`rival`) with its distance (`miles`).
    """
    gridded = with_cube(sites, join_cube_side(miles))
    dense_cubes = gridded.groupBy(*CUBE).count().filter(F.col("count") > crowded_sites)
    if dense_cubes.isEmpty():
        return _pairwise_competitor_stats(sites, sites, miles)
    flagged = materialize(
        balanced_join(gridded, materialize(dense_cubes), CUBE, "left")
    )
    sparse_sites, dense_sites = (
        flagged.filter(f"count IS {null_check}").select(*sites.columns)
        for null_check in ("NULL", "NOT NULL")
    )
    counts, nearest = run_concurrently(
        sites.sparkSession,
        lambda: _count_dense_competitors(dense_sites, miles),
        lambda: _find_nearest_dense_competitors(dense_sites, miles),
    )
    return (
        _pairwise_competitor_stats(sparse_sites, sites, miles)
        .union(_pairwise_competitor_stats(dense_sites, sparse_sites, miles))
        .union(counts)
        .union(nearest)
    )


def _pairwise_competitor_stats(
    probes: DataFrame, sites: DataFrame, miles: float
) -> DataFrame:
    """Compute competitor counts and the minimum chord distance, then rejoin within it to find the nearest.

    Selecting the minimum distance and id in a single aggregation would force Spark to sort all pairs.
    """
    is_competitor = f"site != other_site AND {_IS_COMPETITOR}"
    aggregates = F.sum("other_weight").alias("rivals"), (
        F.min("chord") + CHORD_SLACK
    ).alias("reach")
    counts = (
        pairs_within(probes, sites, miles)
        .filter(is_competitor)
        .groupBy("site")
        .agg(*aggregates)
    )
    matched_probes = materialize(probes.join(counts, "site"))
    nearest = pairs_within(matched_probes, sites, miles).filter(is_competitor)
    return nearest.selectExpr(
        "site", "0L AS rivals", "distance_miles AS miles", "other_site AS rival"
    ).union(matched_probes.selectExpr("site", "rivals", "NULL", "NULL"))


def _count_dense_competitors(dense_sites: DataFrame, miles: float) -> DataFrame:
    """Count competitors among dense sites, aggregating fully covered blocks once per category set, not per site."""
    sites = dense_sites.selectExpr("0 AS layer", "site", "weight", "bits", *_SITE_KEY)
    index = BlockIndex(sites)
    # For the smallest blocks, scanning their sites is faster than looking up their totals.
    cover = index.cover(_as_probes(sites, miles), min_height=2)
    block_keys = ["layer", "height", "block"]
    covered_blocks = materialize(
        cover.blocks.select("probe", "categories", *block_keys)
    )
    block_weights = index.block_weights("categories").withColumnRenamed(
        "categories", "other_categories"
    )
    joined = balanced_join(
        covered_blocks.drop("probe").distinct(),
        materialize(block_weights),
        block_keys,
        costly_left=True,
    )
    block_counts = materialize(
        joined.filter(_CATEGORIES_OVERLAP)
        .groupBy(*block_keys, "categories")
        .agg(F.sum("weight").alias("rivals"))
    )
    counts = (
        balanced_join(covered_blocks, block_counts, [*block_keys, "categories"])
        .select("probe", "rivals")
        .union(cover.pairs.filter(_IS_COMPETITOR).select("probe", "other_weight"))
        .union(sites.selectExpr("site", "-weight"))
    )
    return materialize(
        counts.groupBy("probe").agg(F.sum("rivals").alias("rivals"))
    ).selectExpr("*", "NULL", "NULL")


def _find_nearest_dense_competitors(dense_sites: DataFrame, miles: float) -> DataFrame:
    """Find each site's nearest competitors per category. Query two neighbours, since one may be the site itself."""
    sites = dense_sites.selectExpr(
        "explode(categories) AS layer", "site", "weight", "lat", "lon"
    )
    index = BlockIndex(top_n_per_group(sites, ["layer", "lat", "lon"], ["site"], 2))
    nearest = index.nearest(_as_probes(sites, miles), 2)
    competitors = nearest.filter("probe != other_site")
    return materialize(
        competitors.selectExpr("probe", "0 AS rivals", "distance_miles", "other_site")
    )


def _as_probes(sites: DataFrame, miles: float) -> DataFrame:
    return prepare_probes(
        sites.withColumnRenamed("site", "probe").withColumn("miles", F.lit(miles))
    )

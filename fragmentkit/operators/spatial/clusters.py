"""Spatial clustering of businesses to detect duplicate listings and shopping districts.

Both use exact grid-based DBSCAN (Gan and Tao, 2015). Cells are small enough that all sites in a cell are
neighbours, so the graph needs one node per cell rather than one edge per pair of sites, regardless of density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.geo import (
    AXES,
    CHORD_SLACK,
    chord_length,
    has_place,
    located,
    with_place,
    with_unit_vector,
)
from fragmentkit.functions.literals import number_sql
from fragmentkit.functions.text import normalize_text_key
from fragmentkit.operators.components import connected_components
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.spatial.blocks import (
    BlockIndex,
    bounding_box,
    chord_to_box,
    prepare_probes,
)
from fragmentkit.operators.spatial.grid import CUBE, pairs_within, with_cube
from fragmentkit.plans.scratch import materialize

# Skip pairwise site comparison when both cells have more sites than this.
DENSE_SITE_THRESHOLD = 64
# For connected components, edges are grouped into areas of 2 ** AREA_BITS cells per axis.
AREA_BITS = 7


def duplicate_groups(
    businesses: DataFrame, miles: float = 0.1, crowded_sites: int = DENSE_SITE_THRESHOLD
) -> DataFrame:
    """Assign every business a `group_id` and `group_size`, linking same-name listings within `miles`."""
    listings = materialize(
        with_place(businesses).select(
            "business_id", normalize_text_key("name").alias("name_key"), "lat", "lon"
        )
    )
    can_link = has_place() & F.col("name_key").isNotNull()
    sites = cluster_sites(
        listings.filter(can_link), miles, 1, ["name_key"], crowded_sites
    )
    clustered = balanced_join(
        listings.filter(can_link), sites, ["name_key", "lat", "lon"]
    )
    singletons = listings.filter(~can_link).selectExpr(
        "business_id", "business_id", "1L"
    )
    return clustered.selectExpr(
        "business_id", "cluster AS group_id", "core_size AS group_size"
    ).union(singletons)


def districts(
    businesses: DataFrame,
    miles: float = 0.1,
    min_neighbours: int = 4,
    crowded_sites: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Return the `member_type` (core, border or noise) and `district_id` of each business with valid coordinates.

    A core business has at least `min_neighbours` others within `miles`. A border business is not core itself but
    has a core neighbour.
    """
    listings = materialize(located(businesses).select("business_id", "lat", "lon"))
    sites = cluster_sites(listings, miles, min_neighbours + 1, [], crowded_sites)
    return balanced_join(listings, sites, ["lat", "lon"], "left").selectExpr(
        "business_id",
        "CASE WHEN cluster IS NULL THEN 'noise' WHEN core_size IS NULL THEN 'border' ELSE 'core' END AS member_type",
        "cluster AS district_id",
    )


def cluster_sites(
    listings: DataFrame,
    miles: float,
    min_points: int,
    group_cols: Sequence[str],
    crowded_sites: int,
) -> DataFrame:
    """Label each clustered site (`group_cols`, `lat`, `lon`) with its `cluster`: the smallest core `business_id`.

    A site is core if at least `min_points` businesses, including its own, are within `miles`. Core sites also get
    `core_size`, the number of core businesses in their cluster.
    """
    if not chord_length(miles) > 2 * CHORD_SLACK:
        raise ValueError(f"the linking distance must be positive, got {miles!r}")
    sites = _with_core_flag(
        _aggregate_sites_by_cell(listings, miles, group_cols),
        miles,
        min_points,
        group_cols,
    )
    core_sites = sites.filter("is_core")
    site_keys = [*group_cols, "lat", "lon"]

    components = connected_components(
        _find_cell_edges(core_sites, miles, group_cols, crowded_sites), F.col("area")
    )
    labelled = balanced_join(
        core_sites, components.toDF("cell", "component"), ["cell"], "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "cell"))
    clusters = labelled.groupBy("component").agg(
        F.min("site").alias("cluster"), F.sum("weight").alias("core_size")
    )
    clustered = balanced_join(
        labelled, materialize(clusters), ["component"], costly_left=True
    )
    core_members = materialize(
        clustered.select(*site_keys, *AXES, "cluster", "core_size")
    )
    if min_points <= 1:
        return core_members.drop(*AXES)
    border_pairs = pairs_within(
        sites.filter("NOT is_core"), core_members, miles, group_cols
    )
    border_members = materialize(
        border_pairs.groupBy(*site_keys).agg(F.min("other_cluster").alias("cluster"))
    )
    return core_members.drop(*AXES).unionByName(
        border_members, allowMissingColumns=True
    )


def _aggregate_sites_by_cell(
    listings: DataFrame, miles: float, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate co-located businesses into a weighted `site`, and add its grid `cell` and the cell's totals."""
    weighted_sites = listings.groupBy(*group_cols, "lat", "lon").agg(
        F.min("business_id").alias("site"), F.count("*").alias("weight")
    )
    sites = with_cube(
        with_unit_vector(weighted_sites),
        (chord_length(miles) - CHORD_SLACK) / math.sqrt(3),
    )
    cells = sites.groupBy(*group_cols, *CUBE).agg(
        F.min("site").alias("cell"),
        F.count("*").alias("cell_sites"),
        F.sum("weight").alias("cell_weight"),
    )
    area = F.xxhash64(*group_cols, *(F.shiftright(axis, AREA_BITS) for axis in CUBE))
    return materialize(
        balanced_join(sites, cells, [*group_cols, *CUBE])
        .withColumn("area", area)
        .drop(*CUBE)
    )


def _with_core_flag(
    sites: DataFrame, miles: float, min_points: int, group_cols: Sequence[str]
) -> DataFrame:
    """Add `is_core`, skipping the neighbour search for cells that already contain `min_points` businesses."""
    if min_points <= 1:
        return sites.withColumn("is_core", F.lit(True))
    neighbours = pairs_within(
        sites.filter(F.col("cell_weight") < min_points), sites, miles, group_cols
    )
    neighbour_counts = neighbours.groupBy("site").agg(
        F.sum("other_weight").alias("around")
    )
    joined = sites.join(neighbour_counts, "site", "left")
    return materialize(
        joined.withColumn(
            "is_core", F.coalesce("around", "cell_weight") >= min_points
        ).drop("around")
    )


def _find_cell_edges(
    core_sites: DataFrame, miles: float, group_cols: Sequence[str], crowded_sites: int
) -> DataFrame:
    """Return edges (`a`, `b`) between cells that have neighbouring core sites, with the `area` of one endpoint."""
    sparse_sites, dense_sites = (
        core_sites.filter(f"cell_sites {op} {crowded_sites}") for op in ("<=", ">")
    )
    pairs = pairs_within(sparse_sites, core_sites, miles, group_cols).filter(
        f"cell < other_cell OR other_cell_sites > {crowded_sites}"
    )
    edges = pairs.select("cell", "other_cell", "area")
    if not dense_sites.isEmpty():
        edges = edges.union(_find_dense_cell_edges(dense_sites, miles, group_cols))
    return edges.distinct().toDF("a", "b", "area")


def _find_dense_cell_edges(
    dense_sites: DataFrame, miles: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges between dense cells.

    Comparing the cells' extreme points resolves most pairs; a nearest-neighbour search resolves the rest.
    """
    chord = chord_length(miles)
    extreme_points_sql = ", ".join(
        f"{agg_func}(struct(x, y, z), {axis})"
        for axis in AXES
        for agg_func in ("min_by", "max_by")
    )
    cell_bounds = dense_sites.groupBy(*group_cols, "cell", "area").agg(
        F.expr("min_by(struct(lat, lon, x, y, z), site) AS anchor"),
        F.expr(f"array({extreme_points_sql}) AS rim"),
        *bounding_box(),
    )
    cells = materialize(cell_bounds.select("*", "anchor.*").drop("anchor"))
    box_distance_sq = " + ".join(
        f"pow(greatest({a}_low - other_{a}_high, other_{a}_low - {a}_high, 0), 2)"
        for a in AXES
    )
    point_distance_sq = " + ".join(f"pow(p.{a} - q.{a}, 2)" for a in AXES)
    is_linked_sql = f"exists(rim, p -> exists(other_rim, q -> sqrt({point_distance_sq}) <= {number_sql(chord - CHORD_SLACK)}))"
    other_box_exprs = [
        f"other_{a}_{bound} AS {a}_{bound}" for a in AXES for bound in ("low", "high")
    ]
    candidates = materialize(
        pairs_within(cells, cells, 3 * miles, group_cols)
        .filter(
            f"cell < other_cell AND sqrt({box_distance_sq}) <= {number_sql(chord + CHORD_SLACK)}"
        )
        .selectExpr(
            "cell",
            "other_cell AS layer",
            "area",
            f"{is_linked_sql} AS is_linked",
            *other_box_exprs,
        )
    )
    edges = candidates.filter("is_linked").select("cell", "layer", "area")
    unresolved = candidates.filter("NOT is_linked")
    if unresolved.isEmpty():
        return edges

    sites_near_box = balanced_join(
        dense_sites, unresolved.drop("area"), ["cell"]
    ).filter(chord_to_box() <= chord + CHORD_SLACK)
    probes = sites_near_box.selectExpr(
        "layer", "site AS probe", "lat", "lon", "cell", "area"
    ).withColumn("miles", F.lit(miles))
    index = BlockIndex(
        dense_sites.selectExpr("cell AS layer", "site", "lat", "lon", "weight")
    )
    return edges.union(
        index.nearest(prepare_probes(probes)).select("cell", "layer", "area")
    )

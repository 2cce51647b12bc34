"""Geographic clustering with k-means on the unit sphere, which avoids a discontinuity at the date line."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.geo import AXES, CHORD_SLACK, located, with_unit_vector
from fragmentkit.functions.literals import array_literal, number_sql
from fragmentkit.operators.spatial.grid import CUBE, with_cube
from fragmentkit.plans.scratch import materialize

# Cell size of the 3D grid used to initialize centroids. Fewer than 5,000 cells intersect the sphere.
GRID_CELL_SIZE = 1 / 16
MAP_RESTARTS, MAP_STEPS = 12, 20


def assign_business_regions(
    businesses: DataFrame, num_regions: int = 5, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return each business that has valid coordinates, with its `region_no` and the region's centroid in degrees.

    Iteration stops when the next update would reduce the sum of squared distances by a fraction of at most `tolerance`.
    """
    require_positive_int(num_regions, "the number of regions")
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance!r}")
    points = materialize(
        with_unit_vector(located(businesses)).select("business_id", *AXES)
    )
    centroids = _refine_centroids(
        points,
        _initialize_centroids(points, num_regions, np.random.default_rng(seed)),
        tolerance,
    )
    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    return _with_region(points, centroids).select(
        "business_id",
        "region_no",
        array_literal(latitudes.tolist())[F.col("region_no")].alias("centre_latitude"),
        array_literal(longitudes.tolist())[F.col("region_no")].alias(
            "centre_longitude"
        ),
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm on all points. It converges because each update cuts the cost by a minimum fraction.

    An empty region is reinitialized at the point farthest from its assigned centroid.
    """
    aggregates = (
        F.array(*map(F.sum, AXES)).alias("pull"),
        F.sum("gap").alias("cost"),
        F.max("gap").alias("worst_gap"),
        F.array(*(F.max_by(axis, "gap") for axis in AXES)).alias("worst_point"),
    )
    while True:
        regions = (
            _with_region(points, centroids)
            .groupBy("region_no")
            .agg(*aggregates)
            .collect()
        )
        worst_region = max(regions, key=lambda region: region.worst_gap, default=None)
        if worst_region is None or worst_region.worst_gap <= CHORD_SLACK**2:
            break
        if empty_regions := set(range(len(centroids))) - {
            region.region_no for region in regions
        }:
            centroids[min(empty_regions)] = worst_region.worst_point
            continue
        vector_sums = np.array([region.pull for region in sorted(regions)])
        new_centroids = _normalize_vectors(vector_sums, centroids)
        cost_reduction = np.linalg.norm(vector_sums, axis=1) @ (
            (new_centroids - centroids) ** 2
        ).sum(axis=1)
        if cost_reduction <= tolerance * sum(region.cost for region in regions):
            break
        centroids = new_centroids
    return centroids


def _initialize_centroids(
    points: DataFrame, num_regions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centroids from several k-means++ runs on a coarse grid, which avoids most full scans."""
    cells = with_cube(points, GRID_CELL_SIZE).groupBy(*CUBE).sum(*AXES).collect()
    vector_sums = np.array([row[3:] for row in sorted(cells)] or [(1.0, 0.0, 0.0)])
    weights = np.linalg.norm(vector_sums, axis=1)
    cell_centroids = vector_sums / weights[:, None]
    trials = []
    for _ in range(MAP_RESTARTS):
        centroids = np.empty((0, 3))
        for _ in range(num_regions):
            sampling_weights = weights * (
                1 + CHORD_SLACK - (cell_centroids @ centroids.T).max(axis=1, initial=-1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(
                        cell_centroids, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
        for _ in range(MAP_STEPS):
            membership = np.eye(num_regions)[
                (cell_centroids @ centroids.T).argmax(axis=1)
            ]
            centroids = _normalize_vectors(membership.T @ vector_sums, centroids)
        trials.append(centroids)
    return max(
        trials, key=lambda centroids: (vector_sums @ centroids.T).max(axis=1).sum()
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _with_region(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's `region_no` and the squared distance to it (`gap`)."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({number_sql(value)}), 2)"
            for axis, value in zip(AXES, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return points.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS gaps"
    ).selectExpr(
        *points.columns,
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps)) - 1) AS region_no",
    )

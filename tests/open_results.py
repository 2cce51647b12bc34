"""Validation checks for queries whose expected result cannot be computed by a single SQL statement.

Each check takes a DuckDB connection with the input tables and the query's `result` table. `check_` functions assert
invariants that hold for any input. `accuracy_of_` functions require input data with a learnable signal.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from fragmentkit.queries.sql_parts import (
    DISTINCT_INSERTS,
    VALID_RATING_LINES,
    TAGGED_PAIRS,
    TAGGED_RECORDS,
    VALID_RATINGS,
    placed,
)
from tests.comparing import assert_same_rows

CURRENT = f"""(
    SELECT *, count(*) OVER users >= 5 AND load_seq = max(load_seq) OVER users AS is_held_out
    FROM (SELECT userid, movieid, arg_max(rating, load_seq) AS rating, max(load_seq) AS load_seq FROM {VALID_RATINGS}
          WHERE userid IS NOT NULL AND movieid IS NOT NULL GROUP BY ALL)
    WINDOW users AS (PARTITION BY userid))"""
TRAINING = f"(FROM {CURRENT} WHERE NOT is_held_out)"
HELD_OUT = f"(FROM {CURRENT} WHERE is_held_out)"


def rows(database, sql):
    return database.sql(sql).fetchall()


def value(database, sql):
    return rows(database, sql)[0][0]


def assert_equal_sql(database, actual, expected):
    assert_same_rows(rows(database, actual), rows(database, expected))


def assert_sorted_by_rating(database):
    expected = "SELECT row_number() OVER (ORDER BY rating), rating FROM result"
    assert_equal_sql(database, "SELECT position, rating FROM result", expected)


def balanced_fragment_sizes(total, count):
    return +Counter(
        {
            fragment: total // count + (fragment < total % count)
            for fragment in range(count)
        }
    )


def check_parallel_sort(database):
    assert_sorted_by_rating(database)
    columns = "SELECT load_seq, userid, movieid, rating, epoch_us(rated_at)"
    assert_equal_sql(
        database,
        f"{columns} FROM result",
        f"{columns} FROM ratings WHERE rating IS NOT NULL",
    )


def check_sort_and_dump_job(database):
    assert_sorted_by_rating(database)
    expected = f"SELECT rating, concat(userid, ',', movieid, ',', rating, ',') FROM {VALID_RATING_LINES}"
    assert_equal_sql(database, "SELECT rating, line FROM result", expected)


def check_rebalance_round_robin(database):
    expected = "SELECT userid, movieid, rating, fragment FROM fragment_rows WHERE scheme = 'round_robin'"
    assert_equal_sql(
        database, "SELECT userid, movieid, rating, old_fragment FROM result", expected
    )
    moves = rows(database, "SELECT old_fragment, new_fragment FROM result")
    old_sizes = Counter(old for old, _ in moves)
    new_sizes = Counter(new for _, new in moves)
    assert new_sizes == balanced_fragment_sizes(len(moves), 12)
    assert sum(old != new for old, new in moves) == (old_sizes - new_sizes).total()


def check_stream_round_robin_insert(database):
    columns = "SELECT insert_id, userid, movieid, rating"
    assert_equal_sql(
        database, f"{columns} FROM result", f"{columns} FROM {DISTINCT_INSERTS}"
    )
    sizes = Counter(
        fragment for (fragment,) in rows(database, "SELECT fragment FROM result")
    )
    assert sizes == balanced_fragment_sizes(sizes.total(), 5)


def check_batch_city_search(database):
    city_counts = rows(
        database,
        "SELECT city, count(*) FROM businesses WHERE city IS NOT NULL GROUP BY city",
    )

    def count_matches(pattern):
        try:
            compiled = re.compile(pattern, re.IGNORECASE)
        except (re.error, TypeError):
            return False, None, None
        match_counts = [count for city, count in city_counts if compiled.search(city)]
        return True, sum(match_counts), len(match_counts)

    requests = rows(
        database,
        "SELECT request_id, city_pattern FROM search_requests WHERE kind = 'city'",
    )
    assert_same_rows(
        rows(database, "FROM result"),
        [(req_id, *count_matches(pattern)) for req_id, pattern in requests],
    )


def check_approx_sort_boundaries(database):
    times = sorted(
        time
        for (time,) in rows(database, "SELECT epoch_us(rated_at) FROM ratings")
        if time is not None
    )
    boundaries = rows(
        database, "SELECT boundary_no, epoch_us(boundary) FROM result ORDER BY 2, 1"
    )
    assert [boundary_no for boundary_no, _ in boundaries] == (
        list(range(1, 100)) if times else []
    )
    for boundary_no, time in boundaries:
        lower_rank = bisect_left(times, time)
        upper_rank = bisect_right(times, time)
        assert lower_rank < upper_rank
        assert lower_rank <= (boundary_no / 100 + 0.001) * len(times) + 1
        assert upper_rank >= (boundary_no / 100 - 0.001) * len(times) - 1


def check_approx_fragment_distincts(database):
    exact_sql = f"""
        SELECT i, count(rating), count(DISTINCT userid), count(DISTINCT movieid)
        FROM range(-1, 5) t(i) LEFT JOIN {VALID_RATINGS} ON i IN (-1, fragment) GROUP BY i ORDER BY i"""
    for approx, exact in zip(
        rows(database, "FROM result ORDER BY fragment"),
        rows(database, exact_sql),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert all(abs(approx[i] - exact[i]) <= max(2, 0.05 * exact[i]) for i in (2, 3))


def check_approx_heavy_join_keys(database):
    counts = dict(
        rows(
            database,
            "SELECT movieid, count(*) FROM ratings WHERE movieid IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    reported = rows(database, "FROM result")
    assert {key for key, count in counts.items() if count * 500 >= total} <= {
        key for key, *_ in reported
    }
    for key, estimate, reported_total in reported:
        assert counts[key] * 1000 >= total >= abs(estimate - counts[key]) * 1000
        assert reported_total == total


def check_approx_join_size(database):
    line_counts = f"SELECT count(*) FILTER (tag = 'R'), count(*) FILTER (tag = 'S') FROM {TAGGED_RECORDS}"
    assert_equal_sql(database, "SELECT r_lines, s_lines FROM result", line_counts)
    pair_count = value(database, f"SELECT count(*) FROM {TAGGED_PAIRS}")
    assert (
        abs(value(database, "SELECT estimated_pairs FROM result") - pair_count)
        <= 0.1 * pair_count
    )


def check_sample_fragments(database):
    expected = f"SELECT load_seq, userid, movieid, rating, fragment FROM {VALID_RATINGS} SEMI JOIN result USING (load_seq)"
    assert_equal_sql(database, "SELECT * EXCLUDE (weight) FROM result", expected)
    assert_equal_sql(
        database,
        "SELECT fragment, count(*), sum(weight) FROM result GROUP BY 1",
        f"SELECT fragment, (count(*) + 99) // 100, count(*)::DOUBLE FROM {VALID_RATINGS} GROUP BY 1",
    )


def check_adjusted_movie_scores(database):
    latest_ratings = rows(database, f"SELECT userid, movieid, rating FROM {CURRENT}")
    assert_same_rows(
        rows(database, "FROM result"), reference_movie_scores(latest_ratings, sweeps=10)
    )


def reference_movie_scores(ratings, sweeps):
    mean = math.fsum(rating for *_, rating in ratings) / max(len(ratings), 1)

    def compute_biases(residuals):
        grouped = defaultdict(list)
        for key, residual in residuals:
            grouped[key].append(residual)
        return {key: sum(values) / (len(values) + 5) for key, values in grouped.items()}

    user_bias = defaultdict(float)
    for _ in range(sweeps):
        movie_bias = compute_biases(
            (movie, rating - mean - user_bias[user]) for user, movie, rating in ratings
        )
        user_bias = compute_biases(
            (user, rating - mean - movie_bias[movie]) for user, movie, rating in ratings
        )
    return [
        (movie, count, mean + movie_bias[movie])
        for movie, count in Counter(row[1] for row in ratings).items()
    ]


def check_predict_ratings(database):
    columns = "SELECT userid, movieid, rating"
    in_range_sql = f"{columns} FROM result WHERE predicted_rating BETWEEN 0 AND 5"
    assert_equal_sql(database, in_range_sql, f"{columns} FROM {HELD_OUT}")


def accuracy_of_predict_ratings(database):
    rmse_ratio_sql = f"""
        SELECT sqrt(sum(pow(rating - predicted_rating, 2))
                    / sum(pow(rating - coalesce(mean, (SELECT avg(rating) FROM {TRAINING})), 2)))
        FROM result LEFT JOIN (SELECT movieid, avg(rating) AS mean FROM {TRAINING} GROUP BY 1) USING (movieid)"""
    assert value(database, rmse_ratio_sql) <= 0.93


def check_recommend_movies(database):
    expected = f"""
        SELECT userid, unnest(generate_series(1, least(10, (SELECT count(DISTINCT movieid) FROM {TRAINING}) - rated)))
        FROM (SELECT userid, count(*) AS rated FROM {TRAINING} SEMI JOIN {HELD_OUT} USING (userid) GROUP BY userid)"""
    valid_recommendations_sql = f"""
        SELECT userid, pick_rank
        FROM result SEMI JOIN {TRAINING} USING (movieid) ANTI JOIN {TRAINING} USING (userid, movieid)
        WHERE isfinite(score)
        QUALIFY count(*) OVER (PARTITION BY userid, movieid) = 1
            AND score = min(score) OVER (PARTITION BY userid ORDER BY pick_rank)"""
    assert_equal_sql(database, "SELECT userid, pick_rank FROM result", expected)
    assert_equal_sql(database, valid_recommendations_sql, expected)


def accuracy_of_recommend_movies(database):
    training = set(rows(database, f"SELECT userid, movieid FROM {TRAINING}"))
    held_out = rows(database, f"SELECT userid, movieid FROM {HELD_OUT}")
    popular = [
        m
        for (m,) in rows(
            database,
            f"SELECT movieid FROM {TRAINING} GROUP BY 1 ORDER BY count(*) DESC, 1",
        )
    ]
    baseline_hits = sum(
        movie in [m for m in popular if (user, m) not in training][:10]
        for user, movie in held_out
    )
    hits = value(
        database, f"SELECT count(*) FROM result JOIN {HELD_OUT} USING (userid, movieid)"
    )
    assert hits >= 1.3 * baseline_hits


def check_predict_business_category(database):
    expected = "SELECT business_id, coalesce(list_count(categories) > 0, false) FROM businesses WHERE name IS NOT NULL"
    is_known_category = "predicted_category IN (SELECT unnest(categories) FROM businesses WHERE name IS NOT NULL)"
    assert_equal_sql(
        database,
        f"SELECT business_id, is_labelled FROM result WHERE {is_known_category}",
        expected,
    )


def accuracy_of_predict_business_category(database):
    predictions_sql = "SELECT predicted_category, categories FROM result NATURAL JOIN businesses WHERE is_labelled"
    labelled = rows(database, predictions_sql)
    baseline_hits = max(
        Counter(
            category for _, labels in labelled for category in set(labels) - {None}
        ).values()
    )
    assert sum(
        predicted in labels for predicted, labels in labelled
    ) >= baseline_hits + 0.25 * len(labelled)


def check_business_regions(database):
    assert_equal_sql(
        database,
        "SELECT business_id FROM result",
        f"SELECT business_id FROM {placed('businesses')}",
    )
    columns = "region_no, lat, lon, centre_latitude, centre_longitude"
    assignments = rows(
        database, f"SELECT {columns} FROM result NATURAL JOIN {placed('businesses')}"
    )
    if not assignments:
        return
    regions, *coordinates = np.array(assignments).T
    points = unit_vectors(*coordinates[:2])
    assigned_centroids = unit_vectors(*coordinates[2:])
    centroids = np.unique(assigned_centroids, axis=0)
    assert set(regions) == set(range(5)) and len(centroids) == 5
    sq_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert (
        sq_distances
        <= ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1) + 1e-12
    ).all()

    def compute_min_cost(cluster):
        return 2 * (len(cluster) - np.linalg.norm(cluster.sum(axis=0)))

    assert sq_distances.sum() <= compute_min_cost(points) / 2
    assert (
        sum(compute_min_cost(points[regions == region_no]) for region_no in range(5))
        >= 0.99 * sq_distances.sum()
    )


def unit_vectors(latitudes, longitudes):
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def check_compact_fragments(db):
    compacted_rows = db.sql(
        "SELECT batch_id, fragment, userid, movieid, rating FROM result"
    ).fetchall()
    assert_same_rows(compacted_rows, db.sql("FROM round_robin_rows").fetchall())
    file_sizes_sql = (
        "SELECT fragment, file_no, count(*) AS size FROM result GROUP BY ALL"
    )
    is_compacted = "min(file_no) = 0 AND max(file_no) + 1 = count(*) AND count(*) FILTER (size < 50000) <= 1"
    assert all(
        ok
        for (ok,) in db.sql(
            f"SELECT {is_compacted} FROM ({file_sizes_sql}) GROUP BY fragment"
        ).fetchall()
    )

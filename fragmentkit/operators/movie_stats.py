"""Rating statistics by movie and genre.

Ratings are aggregated by movie before the join with the catalogue, so popular movies do not skew the join and
duplicate catalogue rows never inflate rating counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT, RangeScheme
from fragmentkit.operators.join_profiles import join_key_counts
from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import with_prefix_sums
from fragmentkit.operators.selection import top_n_per_group


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return distinct (`movieid`, `genre`) pairs. Genres are split on `|` and trimmed, preserving case."""
    exploded = movies.selectExpr(
        "movieid1 AS movieid", "explode(split(genre, '[|]')) AS name"
    )
    return (
        exploded.selectExpr("movieid", "trim(name) AS genre")
        .filter("movieid IS NOT NULL AND genre != ''")
        .distinct()
    )


def audit_movie_keys(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie ids whose rows a ratings-to-catalogue join would drop or duplicate, with the cause in `finding`."""
    counts = join_key_counts(ratings, movies, "movieid", "movieid1").toDF(
        "movieid", "rating_rows", "movie_rows"
    )
    finding = F.expr("""CASE WHEN movie_rows = 0 THEN 'no_movie'
                WHEN rating_rows = 0 THEN 'no_rating'
                WHEN movie_rows > 1 THEN 'repeated_movie' END""")
    return counts.withColumn("finding", finding).filter("finding IS NOT NULL")


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the title, rating and user counts, mean and exact median of every catalogue movie, even if unrated."""
    catalogue = movies.selectExpr("movieid1 AS movieid", "title").filter(
        "movieid IS NOT NULL"
    )
    titles = catalogue.groupBy("movieid").agg(F.min("title").alias("title"))
    user_counts = (
        _filter_valid_ratings(ratings)
        .groupBy("movieid")
        .agg(F.count_distinct("userid").alias("user_count"))
    )
    return (
        titles.join(
            _aggregate_movie_ratings(_filter_valid_ratings(ratings)), "movieid", "left"
        )
        .join(user_counts, "movieid", "left")
        .fillna(0, ["rating_count", "user_count"])
        .selectExpr(
            "movieid AS movieid1",
            "title",
            "rating_count",
            "user_count",
            "mean_rating",
            "median_rating",
        )
    )


def genre_fragment_counts(
    ratings: DataFrame, movies: DataFrame, scheme: RangeScheme = FIVE_STAR_SCHEME
) -> DataFrame:
    """Return `rating_count` and `genre_share` for each genre and range fragment."""
    joined = (
        scheme.route(ratings)
        .groupBy("movieid", FRAGMENT)
        .count()
        .join(movie_genres(movies), "movieid")
    )
    counts = joined.groupBy("genre", FRAGMENT).agg(F.sum("count").alias("rating_count"))
    genre_total = F.sum("rating_count").over(Window.partitionBy("genre"))
    return counts.withColumn("genre_share", F.col("rating_count") / genre_total)


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, count: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return the `count` highest-rated movies per genre among those with at least `min_ratings` ratings.

    Means are compared at six decimals so that floating-point summation order cannot affect the ranking.
    Ties are broken by higher rating count, then by movie id.
    """
    aggregates = F.count("*").alias("rating_count"), F.avg("rating").alias(
        "mean_rating"
    )
    eligible = (
        _filter_valid_ratings(ratings)
        .groupBy("movieid")
        .agg(*aggregates)
        .filter(F.col("rating_count") >= min_ratings)
    )
    order_by = [F.round("mean_rating", 6).desc(), F.desc("rating_count"), "movieid"]
    top_movies = top_n_per_group(
        eligible.join(movie_genres(movies), "movieid"),
        ["genre"],
        order_by,
        count,
        rank="genre_rank",
    )
    return top_movies.select(
        "genre", "genre_rank", "movieid", "rating_count", "mean_rating"
    )


def _aggregate_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean and median per movie.

    The median is derived from cumulative counts, so no task has to hold all of a movie's ratings.
    """
    histogram = ratings.groupBy("movieid", "rating").agg(F.count("*").alias("copies"))
    cumulative = with_prefix_sums(
        histogram, ["movieid", "rating"], {"before": "copies"}
    ).rows
    totals = cumulative.groupBy("movieid").agg(
        F.min("before").alias("start"),
        F.sum("copies").alias("rating_count"),
        F.expr("sum(rating * copies) / sum(copies) AS mean_rating"),
    )
    median_bins = balanced_join(cumulative, totals, ["movieid"]).filter(
        "before - start <= rating_count div 2 AND before - start + copies > (rating_count - 1) div 2"
    )
    return median_bins.groupBy("movieid").agg(
        F.max("rating_count").alias("rating_count"),
        F.max("mean_rating").alias("mean_rating"),
        F.avg("rating").alias("median_rating"),
    )


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(FIVE_STAR_SCHEME.covers() & F.col("movieid").isNotNull())

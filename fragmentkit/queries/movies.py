"""Reports on movies and genres."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.operators import movie_stats, similarity
from fragmentkit.queries.inputs import read_table
from fragmentkit.queries.sql_parts import VALID_RATINGS

_GENRES = """(
    SELECT DISTINCT movieid1 AS movieid, trim(name, ' ') AS genre
    FROM (SELECT movieid1, unnest(string_split(genre, '|')) AS name FROM movies) WHERE trim(name, ' ') != '')"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movieid1, title, count(rating) AS rating_count, count(DISTINCT userid) AS user_count,
       avg(rating) AS mean_rating, median(rating) AS median_rating
FROM (SELECT movieid1, min(title) AS title FROM movies WHERE movieid1 IS NOT NULL GROUP BY movieid1)
LEFT JOIN {VALID_RATINGS} ON movieid = movieid1 GROUP BY movieid1, title"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, user count, and mean and median rating per movie, including unrated movies."""
    return movie_stats.movie_rating_summary(*_read_ratings_and_movies(spark, data_dir))


GENRE_FRAGMENT_COUNTS_SQL = f"""
SELECT genre, fragment, count(*) AS rating_count, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM {VALID_RATINGS} JOIN {_GENRES} USING (movieid) GROUP BY genre, fragment"""


def genre_fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each genre's ratings across the five range fragments."""
    return movie_stats.genre_fragment_counts(*_read_ratings_and_movies(spark, data_dir))


TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(mean_rating, 6) DESC, rating_count DESC, movieid)::INT
           AS genre_rank,
       movieid, rating_count, mean_rating
FROM (SELECT movieid, count(*) AS rating_count, avg(rating) AS mean_rating FROM {VALID_RATINGS} GROUP BY movieid)
JOIN {_GENRES} USING (movieid) WHERE rating_count >= 20 QUALIFY genre_rank <= 10"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre among those with at least 20 ratings."""
    return movie_stats.top_movies_per_genre(*_read_ratings_and_movies(spark, data_dir))


SIMILAR_MOVIES_SQL = """
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY movieid) AS fans
    FROM (SELECT DISTINCT userid, movieid FROM ratings WHERE rating BETWEEN 4 AND 5 AND userid IS NOT NULL)),
pairs AS (
    SELECT a.movieid, b.movieid AS other_movieid, count(*) AS shared_fans,
           count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.userid = b.userid AND a.movieid != b.movieid
    GROUP BY a.movieid, b.movieid, a.fans, b.fans HAVING count(*) >= 3)
SELECT movieid, row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, other_movieid)::INT AS similar_rank,
       other_movieid, shared_fans, similarity
FROM pairs QUALIFY similar_rank <= 10"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies, by Jaccard similarity of the users who rated them 4 to 5."""
    return similarity.similar_movies(read_table(spark, data_dir, "ratings"))


def _read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")

"""Movie ratings: genre, title, year and month reports, title parsing, and repeatable samples and
splits. Recommendation models are in ``lakeworks.plans.recommend``.

Reports count ratings per movie first, then join the (much smaller) per-movie table to the
catalogue and split genres: the large table is reduced by a partial aggregate before any join or
explode, and a popular movie is pre-counted on many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import bracket_year, split_list
from lakeworks.functions.time import from_epoch, month_start
from lakeworks.operators.sampling import sample_by_key, split_rows
from lakeworks.session import load_table, use_utc


def per_movie(ratings: DataFrame) -> DataFrame:
    """Rating count and sum per movie (every row counts, repeats included)."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean per genre; each rating counts once per genre of its movie."""
    counted = per_movie(ratings).join(movies.select("movie_id", "genres"), "movie_id", "inner")
    exploded = counted.select(F.explode(split_list("genres", "|")).alias("genre"), "n", "total")
    return exploded.groupBy("genre").agg(
        F.sum("n").cast("long").alias("total_ratings"), (F.sum("total") / F.sum("n")).alias("average_rating")
    )


def ratings_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per movie genre."""
    return by_genre(load_table(spark, folder, "ratings"), load_table(spark, folder, "movies"))


def by_title(ratings: DataFrame, movies: DataFrame, min_ratings: int = 30) -> DataFrame:
    """Ratings count and mean per title as stored, for titles with more than ``min_ratings``;
    each rating counts once (before any genre split)."""
    counted = per_movie(ratings).join(movies.select("movie_id", "title"), "movie_id", "inner")
    return (
        counted.groupBy("title")
        .agg(F.sum("n").cast("long").alias("total_ratings"), (F.sum("total") / F.sum("n")).alias("average_rating"))
        .filter(F.col("total_ratings") > F.lit(min_ratings))
    )


def ratings_by_title(spark: SparkSession, folder: str, min_ratings: int = 30) -> DataFrame:
    """Number and mean of ratings per title, for titles with more than ``min_ratings`` ratings."""
    return by_title(load_table(spark, folder, "ratings"), load_table(spark, folder, "movies"), min_ratings)


def title_years(movies: DataFrame) -> DataFrame:
    """Release year from the title's last bracket pair, and the genre list."""
    genre_list = split_list("genres", "|")
    return movies.select(
        "movie_id",
        "title",
        bracket_year("title").alias("year"),
        genre_list.alias("genre_list"),
        F.size(genre_list).cast("int").alias("n_genres"),
    )


def movie_title_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's release year parsed from its title, and its genres as a list."""
    return title_years(load_table(spark, folder, "movies"))


def by_year_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per (release year, genre); a null year is its own group."""
    counted = per_movie(ratings).join(title_years(movies), "movie_id", "inner")
    exploded = counted.select("year", F.explode("genre_list").alias("genre"), "n")
    return exploded.groupBy("year", "genre").agg(F.sum("n").cast("long").alias("n"))


def ratings_by_year_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings per release year and genre."""
    return by_year_genre(load_table(spark, folder, "ratings"), load_table(spark, folder, "movies"))


def by_month(ratings: DataFrame) -> DataFrame:
    """Monthly ratings count, mean, distinct users and first and last rating time (UTC)."""
    ts = from_epoch("ts", "s")
    return (
        ratings.select(month_start(ts).alias("month"), "rating", "user_id", "ts")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("rating").alias("average_rating"),
            F.count_distinct("user_id").alias("users"),
            from_epoch(F.min("ts"), "s").alias("first_rating_at"),
            from_epoch(F.max("ts"), "s").alias("last_rating_at"),
        )
    )


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly number and mean of ratings."""
    use_utc(spark)
    return by_month(load_table(spark, folder, "ratings"))


def ratings_keyed_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of users: each user is kept with probability ``fraction`` by a hash of
    the user id and seed, and a kept user brings all their ratings."""
    return sample_by_key(load_table(spark, folder, "ratings"), "user_id", fraction, seed)


def ratings_split(
    spark: SparkSession, folder: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
    names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Every rating labelled train or test by weight, from a hash of the row and the seed."""
    return split_rows(load_table(spark, folder, "ratings"), list(weights), seed, list(names))


# Reference SQL (DuckDB dialect) for tests of the jobs above.

RATINGS_BY_GENRE_SQL = """
SELECT genre, COUNT(*) AS total_ratings, AVG(r.rating) AS average_rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id, unnest(string_split(m.genres, '|')) AS g(genre)
GROUP BY genre
"""

RATINGS_BY_TITLE_SQL = """
SELECT m.title, COUNT(*) AS total_ratings, AVG(r.rating) AS average_rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY m.title HAVING COUNT(*) > 30
"""

_YEAR_SQL = """
CASE WHEN strpos(title, '(') > 0 AND strpos(title, ')') > 0
      AND length(title) - strpos(reverse(title), ')') + 1 > length(title) - strpos(reverse(title), '(') + 1
 THEN CASE WHEN regexp_matches(trim(substr(title, length(title) - strpos(reverse(title), '(') + 2,
        (length(title) - strpos(reverse(title), ')') + 1) - (length(title) - strpos(reverse(title), '(') + 1) - 1)), '^[+-]?[0-9]+$')
      THEN TRY_CAST(trim(substr(title, length(title) - strpos(reverse(title), '(') + 2,
        (length(title) - strpos(reverse(title), ')') + 1) - (length(title) - strpos(reverse(title), '(') + 1) - 1)) AS INTEGER) END
END
"""

MOVIE_TITLE_YEARS_SQL = f"""
SELECT movie_id, title, {_YEAR_SQL} AS year, string_split(genres, '|') AS genre_list,
       CAST(len(string_split(genres, '|')) AS INTEGER) AS n_genres
FROM movies
"""

RATINGS_BY_YEAR_GENRE_SQL = f"""
WITH m AS (SELECT movie_id, {_YEAR_SQL} AS year, genres FROM movies)
SELECT m.year, genre, COUNT(*) AS n
FROM ratings r JOIN m ON r.movie_id = m.movie_id, unnest(string_split(m.genres, '|')) AS g(genre)
GROUP BY m.year, genre
"""

RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', to_timestamp(ts)) AS DATE) AS month, COUNT(*) AS ratings,
       AVG(rating) AS average_rating, COUNT(DISTINCT user_id) AS users,
       CAST(to_timestamp(MIN(ts)) AS TIMESTAMP) AS first_rating_at, CAST(to_timestamp(MAX(ts)) AS TIMESTAMP) AS last_rating_at
FROM ratings GROUP BY 1
"""

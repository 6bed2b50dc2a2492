"""Explicit-feedback matrix factorisation by alternating least squares, with top-k
recommendations, hold-out error and factor export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INT_ID = (1 << 31) - 1


def als(rank: int = 10, iters: int = 5, reg: float = 0.01, seed: int = 42, user: str = "user_id",
        item: str = "movie_id", rating: str = "rating") -> ALS:
    """ALS for explicit ratings; rows whose user or item was not trained are dropped on scoring."""
    return ALS(
        rank=rank, maxIter=iters, regParam=reg, seed=seed, userCol=user, itemCol=item, ratingCol=rating,
        coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
    )


def check_ids(ratings: DataFrame, cols: Sequence[str] = ("user_id", "movie_id")) -> DataFrame:
    """ALS keeps ids as 32-bit integers: fail early when an id does not fit."""
    bad = ratings.filter(F.greatest(*[F.abs(F.col(c)) for c in cols]) > F.lit(MAX_INT_ID)).limit(1).count()
    if bad:
        raise ValueError("ids must fit in a 32-bit integer for ALS; re-index them first")
    return ratings


def fit_als(ratings: DataFrame, rank: int = 10, iters: int = 5, reg: float = 0.01, seed: int = 42) -> ALSModel:
    """Fit the factorisation; ALS itself rejects ids outside the 32-bit range while fitting."""
    return als(rank, iters, reg, seed).fit(ratings)


def top_items(model: ALSModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` movies per user (all trained users, or a subset), ranked 1..k by prediction;
    already-rated movies are not excluded."""
    recs = model.recommendForUserSubset(users, k) if users is not None else model.recommendForAllUsers(k)
    return recs.select(F.col("user_id").cast("long"), F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.movie_id").cast("long").alias("movie_id"),
        F.col("r.rating").cast("float").alias("predicted_rating"),
    )


def top_users(model: ALSModel, k: int = 10, movies: DataFrame | None = None) -> DataFrame:
    """Top ``k`` users per movie (all trained movies, or a subset), ranked 1..k."""
    recs = model.recommendForItemSubset(movies, k) if movies is not None else model.recommendForAllItems(k)
    return recs.select(F.col("movie_id").cast("long"), F.posexplode("recommendations").alias("pos", "r")).select(
        "movie_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.user_id").cast("long").alias("user_id"),
        F.col("r.rating").cast("float").alias("predicted_rating"),
    )


def holdout_error(model: ALSModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: rmse on held-out rows whose user and movie were trained, the error of predicting
    the training mean on those rows, and the rows scored and dropped."""
    mean = train.agg(F.avg("rating").alias("mean"))
    scored = model.transform(test)
    err = scored.crossJoin(F.broadcast(mean)).agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("scored_rows"),
    )
    total = test.agg(F.count(F.lit(1)).alias("held_out"))
    return err.crossJoin(total).select(
        "rmse", "baseline_rmse", "scored_rows", (F.col("held_out") - F.col("scored_rows")).alias("dropped_rows")
    )


def export_factors(model: ALSModel, root: str) -> tuple[str, str]:
    """Save user and movie factors as Parquet tables; return their paths."""
    users, items = f"{root}/user_factors", f"{root}/movie_factors"
    model.userFactors.write.mode("errorifexists").parquet(users)
    model.itemFactors.write.mode("errorifexists").parquet(items)
    return users, items

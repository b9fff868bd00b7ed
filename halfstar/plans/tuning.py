"""Penalty tuning jobs. Validation uses holdout rows whose user and movie appear in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import FINE_GRID
from halfstar.functions.calendar import nearest_month
from halfstar.functions.literals import explode_to_rows
from halfstar.models import tuning
from halfstar.models.cross_validation import cross_validate
from halfstar.models.genre import genre_preference_curve
from halfstar.models.terms import (
    FINAL_TERMS,
    MONTH,
    MOVIE,
    MOVIE_USER,
    MOVIE_USER_YEAR,
    USER,
)
from halfstar.sources.store import Store
from halfstar.sources.tables import read_model_inputs, read_tables

# Penalty values for each axis of the 2D grid search: 0 to 15 in steps of 1.5.
SURFACE_GRID = tuple(1.5 * step for step in range(11))


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie model's validation RMSE for penalties from 0 to 15."""
    train, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return tuning.error_curve(train, holdout, [MOVIE])


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie + user model's validation RMSE for penalties from 0 to 15."""
    train, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return tuning.error_curve(train, holdout, MOVIE_USER)


def model_movie_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie + user + release year model's validation RMSE for penalties 0 to 15."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    return tuning.error_curve(train, holdout, MOVIE_USER_YEAR, movies=movies)


def model_movie_user_genres_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's validation RMSE for penalties from 4 to 5.5."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    return tuning.error_curve(train, holdout, FINAL_TERMS, FINE_GRID, movies)


def model_rating_month_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie + user + nearest month model's validation RMSE for penalties 0 to 15."""
    splits = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    train, holdout = (
        ratings.withColumn(MONTH.key, nearest_month()) for ratings in splits
    )
    return tuning.error_curve(train, holdout, [MOVIE, USER, MONTH])


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error curves for all five models (200 fits) in three passes over the ratings."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    return tuning.error_curves(train, holdout, movies=movies)


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie + user model's best penalty and RMSE, with a text summary."""
    return tuning.summarize_best(model_movie_user(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune all five models and publish their error curves and the ``leaderboard`` table."""
    tables = tuning.study_tables(*read_model_inputs(spark, data_dir))
    return Store(spark, output_dir).publish(tables).read("leaderboard")


def nested_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for all five models, tuning penalties on the training set only."""
    return tuning.nested_leaderboard(*read_model_inputs(spark, data_dir))


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the movie + user model per penalty, without the holdout."""
    return cross_validate(*read_tables(spark, data_dir, "ratings"))


def separate_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE for every combination of movie and user penalties."""
    train, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return tuning.penalty_surface(
        train, holdout, {MOVIE: SURFACE_GRID, USER: SURFACE_GRID}
    )


def tune_penalty_per_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the final model's per-effect penalties until no single change lowers the RMSE."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    model_spec, rmse = tuning.search_penalties(train, holdout, movies=movies)
    term_penalties = explode_to_rows(
        term=[F.lit(term.name) for term in model_spec.terms],
        penalty=[F.lit(penalty) for penalty in model_spec.penalties],
    )
    return spark.range(0, 1, 1, 1).select(
        term_penalties, F.lit(rmse).cast("double").alias("rmse")
    )


def model_user_genre_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE with a user-genre preference term, for each penalty on that term."""
    return genre_preference_curve(*read_model_inputs(spark, data_dir))

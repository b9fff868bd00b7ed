"""Streaming jobs that process all available input and return the stored output.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
To run a job continuously, call ``start`` on the `StreamJob` that it builds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel
from halfstar.models.sweep import fit_final_model, fit_movie_user_model
from halfstar.models.terms import MOVIE
from halfstar.sources.delimited import stream_lines
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table, read_tables, stream_table
from halfstar.streaming import activity, ingest, scoring


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming ratings, add features and append each to the output table exactly once."""
    feed = stream_table(spark, data_dir, "rating_feed")
    movies = read_table(spark, data_dir, "movies")
    return (
        ingest.ingest_feed(feed, movies, Store(spark, output_dir))
        .catch_up()
        .read("ratings")
    )


def stream_rating_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``::``-delimited rating files from ``landing_dir`` and return per-file load stats."""
    job = ingest.load_rating_files(
        stream_lines(spark, landing_dir), Store(spark, output_dir)
    )
    return ingest.read_file_load_stats(job.catch_up())


def stream_daily_genre_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the count and mean of incoming ratings per day and genre."""
    feed = stream_table(spark, data_dir, "rating_feed")
    movies = read_table(spark, data_dir, "movies")
    job = activity.daily_genre_ratings(feed, movies, Store(spark, output_dir))
    return job.catch_up().read("daily").drop("total")


def stream_trending_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ten most-rated titles for each seven-day sliding window."""
    feed = stream_table(spark, data_dir, "rating_feed")
    movies = read_table(spark, data_dir, "movies")
    job = activity.trending_titles(feed, movies, Store(spark, output_dir))
    return job.catch_up().read("leaders")


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming ratings, allowing inactivity gaps of up to 30 minutes."""
    feed = stream_table(spark, data_dir, "rating_feed")
    job = activity.rating_sessions(feed, Store(spark, output_dir))
    return activity.read_sessions(job.catch_up())


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update regularized movie effects from historical and incoming ratings."""
    feed = stream_table(spark, data_dir, "rating_feed")
    history = read_table(spark, data_dir, "ratings")
    job = scoring.movie_effects(feed, history, Store(spark, output_dir))
    model = EffectModel.load(job.catch_up())
    return model.tables[MOVIE].select(
        "movie_id", "n", model.mean_column.alias("mu"), "effect"
    )


def stream_model_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with the frozen final model; flag days that miss the RMSE target."""
    feed = stream_table(spark, data_dir, "rating_feed")
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, lambda: fit_final_model(ratings, movies))
    job = scoring.daily_model_error(feed, model, movies, store)
    return job.catch_up().read("daily").drop("squares")


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each served prediction to the user's ratings of that movie in the next 24 hours."""
    requests = stream_table(spark, data_dir, "score_requests")
    feed = stream_table(spark, data_dir, "rating_feed")
    ratings = read_table(spark, data_dir, "ratings")
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, lambda: fit_movie_user_model(ratings))
    job = scoring.request_outcomes(requests, feed, model, store)
    return scoring.read_request_outcomes(job.catch_up())


def _load_or_fit_model(
    store: Store, fit_model: Callable[[], EffectModel]
) -> EffectModel:
    """Fit and save a model on the first run, then reload it so restarts score consistently."""
    model_store = store.child("model")
    return EffectModel.load(model_store.latest() or fit_model().save(model_store))

"""Feature engineering and filtering jobs for ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import ACTIVE_USER_MIN_RATINGS, FIRST_RELEASE_YEAR
from halfstar.functions.catalog import release_year
from halfstar.operators import features, history
from halfstar.operators.combine import union_with_label
from halfstar.sources.store import Store
from halfstar.sources.tables import read_model_inputs, read_table, read_tables


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres and a ``listed`` flag for whether the rated movie is in the catalog."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    enriched = features.join_movies(ratings, movies.selectExpr("*", "true AS listed"))
    return enriched.fillna(False, ["listed"])


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from its title."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select("movie_id", "title", release_year().alias("year_released"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per raw token in its movie's genres."""
    return features.explode_raw_genres(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def rating_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each rating's UTC timestamp, calendar year and nearest month start."""
    return features.with_calendar(read_table(spark, data_dir, "ratings").drop("rating"))


def filter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-star ratings of dramas released in 1960 or later."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return features.select_ratings(
        ratings,
        movies,
        rating=3.0,
        released_from=FIRST_RELEASE_YEAR,
        genre_pattern="Drama",
    )


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of users with at least 500 ratings, adding that count as ``user_n``."""
    ratings = read_table(spark, data_dir, "ratings")
    return features.filter_by_group_size(
        ratings, "user_id", ACTIVE_USER_MIN_RATINGS, size="user_n"
    )


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``train`` and ``holdout`` sets with the same release-year and month features."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    datasets = {"train": train, "holdout": holdout}
    version = Store(spark, output_dir).publish(
        {
            name: features.with_features(ratings, movies)
            for name, ratings in datasets.items()
        }
    )
    return union_with_label("dataset", {name: version.read(name) for name in datasets})


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each rating with user and movie ``features`` computed from earlier ratings only."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    history_tables = history.build_history_tables(ratings, movies)
    version = Store(spark, output_dir).publish(
        {"features": history.with_history_features(ratings, history_tables)}
    )
    history_tables.discard()
    return version.read("features")

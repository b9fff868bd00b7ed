"""Jobs that profile the training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import audit, estimates, profile
from halfstar.operators.combine import union_with_label, union_tables
from halfstar.operators.exploration import SECTIONS, exploration_summary
from halfstar.operators.histogram import activity_histogram
from halfstar.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import read_model_inputs, read_table, read_tables


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, schema and missing values of the train and holdout sets joined with movies."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    datasets = {"train": train, "holdout": holdout}
    profiles = {
        name: profile.column_profile(ratings, movies)
        for name, ratings in datasets.items()
    }
    return union_with_label("dataset", profiles)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings joined with their movies, in deterministic order."""
    return profile.preview(*read_tables(spark, data_dir, "ratings", "movies"))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings that are incomplete, invalid, duplicated or inconsistent with the catalog."""
    return audit.quality_audit(*read_tables(spark, data_dir, "ratings", "movies"))


def count_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero-star and three-star ratings."""
    return profile.count_values(read_table(spark, data_dir, "ratings"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of movies, users and titles, with a summary sentence."""
    return profile.distinct_counts(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings whose genres match each of Drama, Comedy, Thriller and Romance."""
    return profile.count_genre_patterns(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and per user."""
    return profile.activity_counts(read_table(spark, data_dir, "ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value, most common first."""
    return profile.rating_distribution(read_table(spark, data_dir, "ratings"))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated titles, including ties."""
    return profile.top_titles(*read_tables(spark, data_dir, "ratings", "movies"))


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent rating values, including ties."""
    return profile.top_rating_values(read_table(spark, data_dir, "ratings"))


def genre_counts_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per individual genre among users with at least 500 ratings."""
    return profile.genre_counts(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_combination_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the genre combinations, ordered by value and by frequency."""
    return profile.genre_combination_levels(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of rating counts per movie."""
    return activity_histogram(read_table(spark, data_dir, "ratings"), "movie_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of rating counts per user."""
    return activity_histogram(read_table(spark, data_dir, "ratings"), "user_id")


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the exploratory report as one table per section and return the tables' union."""
    summary = materialize(
        exploration_summary(*read_tables(spark, data_dir, "ratings", "movies"))
    )
    sections = {name: summary.filter(F.col("section") == name) for name in SECTIONS}
    return union_tables(map(Store(spark, output_dir).publish(sections).read, SECTIONS))


def approx_distinct_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per rating year and overall."""
    return estimates.estimate_distinct_counts(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and per movie."""
    return estimates.activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that account for at least 0.25% of all ratings."""
    return estimates.find_frequent_titles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )

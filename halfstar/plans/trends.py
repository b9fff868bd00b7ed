"""Jobs that analyze rating trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import trends
from halfstar.sources.tables import read_table, read_tables


def mean_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the ratings submitted in each calendar year."""
    return trends.mean_by_rating_year(read_table(spark, data_dir, "ratings"))


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per release year, from 1960 onward."""
    return trends.release_year_profile(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic LOESS curve to the yearly mean ratings, with standard errors."""
    return trends.yearly_trend(read_table(spark, data_dir, "ratings")).drop(
        "low", "high"
    )


def smooth_trend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic LOESS curve to each genre's monthly mean ratings."""
    return trends.genre_trends(*read_tables(spark, data_dir, "ratings", "movies"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, distinct users, mean rating and half-star share by nearest month."""
    return trends.monthly_trend(read_table(spark, data_dir, "ratings"))


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's rating count, distinct users and mean rating, per year and overall."""
    return trends.genre_year_summary(*read_tables(spark, data_dir, "ratings", "movies"))


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the movie's age at the time of rating."""
    return trends.rating_by_movie_age(
        *read_tables(spark, data_dir, "ratings", "movies")
    )

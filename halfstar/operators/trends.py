"""Rating trends by rating date, release year and movie age.

Ratings are aggregated per movie and period before joining the catalog. The number of periods bounds
the rows per movie, so these joins need no salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import FIRST_RELEASE_YEAR, RATING_SCALE
from halfstar.functions.calendar import months_since_epoch, nearest_month, utc_year
from halfstar.functions.catalog import genre_tags
from halfstar.functions.metrics import pooled_mean, rating_moments
from halfstar.operators.features import (
    select_movie_features,
    explode_genre_tags,
    filter_complete_ratings,
)
from halfstar.operators.grouping import rating_sum, rating_totals, row_count
from halfstar.operators.smoothing import fit_loess
from halfstar.operators.spreading import aggregate_by

MIN_TREND_MONTHS = 8


def mean_by_rating_year(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean for each UTC calendar year."""
    yearly_df = rating_totals(
        filter_complete_ratings(ratings), utc_year().alias("rating_year")
    )
    return yearly_df.selectExpr("rating_year", "n", "total / n AS mean_rating")


def yearly_trend(ratings: DataFrame) -> DataFrame:
    """Fit a LOESS curve to yearly mean ratings, with standard errors and a 95% confidence band."""
    return fit_loess(
        mean_by_rating_year(ratings).selectExpr("rating_year AS x", "mean_rating AS y")
    )


def genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit a LOESS curve to each genre's monthly mean ratings; ``x`` is months since 1970."""
    monthly_df = rating_totals(
        filter_complete_ratings(ratings), "movie_id", months_since_epoch().alias("x")
    )
    genres_df = movies.select("movie_id", F.explode(genre_tags()).alias("genre"))
    points_df = (
        monthly_df.join(genres_df, "movie_id")
        .groupBy("genre", "x")
        .agg(pooled_mean().alias("y"))
    )
    return fit_loess(points_df, ["genre"], MIN_TREND_MONTHS, standard_errors=False)


def release_year_profile(
    ratings: DataFrame, movies: DataFrame, first_year: int = FIRST_RELEASE_YEAR
) -> DataFrame:
    """Return the row count and mean rating per release year, averaging over ratings, not movies."""
    per_movie_df = ratings.groupBy("movie_id").agg(
        row_count(ratings).alias("n"),
        row_count(ratings, F.isnotnull("rating")).alias("rated"),
        rating_sum(ratings).alias("total"),
    )
    recent_movies_df = select_movie_features(movies).filter(
        F.col("year_released") >= first_year
    )
    by_year = per_movie_df.join(recent_movies_df, "movie_id").groupBy("year_released")
    return by_year.agg(
        F.sum("n").alias("n"), pooled_mean(counts="rated").alias("mean_rating")
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct users, mean and half-star share per nearest month start."""
    is_half_star = F.col("rating").isin(*(value for value in RATING_SCALE if value % 1))
    by_month = filter_complete_ratings(ratings).groupBy(
        nearest_month().alias("rated_month")
    )
    return by_month.agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(is_half_star) / F.count("*")).alias("half_star_share"),
    )


def genre_year_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's count, distinct users, mean and share per year; null marks the total."""
    complete_df = filter_complete_ratings(ratings).select(
        "user_id", "movie_id", "rating", utc_year().alias("rating_year")
    )

    def aggregate_per_user(tagged_df: DataFrame) -> DataFrame:
        expanded_df = tagged_df.withColumn(
            "rating_year", F.expr("explode(array(rating_year, NULL))")
        )
        return rating_totals(expanded_df, "user_id", "genre", "rating_year")

    # Each task holds only its own users' groups and emits one row per genre and period.
    per_user_df = aggregate_by(
        explode_genre_tags(complete_df, movies),
        "user_id",
        aggregate_per_user,
        complete_df,
        ratings.count(),
    )
    summary_df = per_user_df.groupBy("genre", "rating_year").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_users"),
        pooled_mean().alias("mean_rating"),
    )
    # Safe to broadcast: one row per calendar year plus the grand total, regardless of data size.
    period_counts_df = (
        complete_df.groupBy("rating_year").count().rollup("rating_year").sum("count")
    )
    joined_df = summary_df.join(
        F.broadcast(period_counts_df.toDF("period", "period_n")),
        F.equal_null("rating_year", "period"),
    )
    return joined_df.selectExpr(*summary_df.columns, "n / period_n AS share")


def rating_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count, distinct movies, mean and standard deviation by years since release."""
    moments_df = (
        filter_complete_ratings(ratings)
        .groupBy("movie_id", utc_year().alias("rating_year"))
        .agg(*rating_moments())
    )
    release_years_df = select_movie_features(movies).filter("year_released IS NOT NULL")
    # The total sum of squares is the within-group plus the between-group sum of squares.
    ss_between = "sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)"
    ss_total = (
        f"sum(n * var) + if(min(mean) = max(mean), 0D, greatest({ss_between}, 0D))"
    )
    by_age = moments_df.join(release_years_df, "movie_id").groupBy(
        F.expr("rating_year - year_released AS age")
    )
    return by_age.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_movies"),
        F.expr("sum(n * mean) / sum(n) AS mean_rating"),
        F.expr(f"sqrt(try_divide({ss_total}, sum(n) - 1)) AS sd_rating"),
    )

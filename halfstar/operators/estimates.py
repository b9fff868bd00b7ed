"""Approximate dashboard metrics from mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import utc_year
from halfstar.functions.literals import literal_array
from halfstar.functions.metrics import total
from halfstar.operators.combine import union_with_label, union_tables
from halfstar.operators.grouping import count_by
from halfstar.operators.profile import KEY_COLUMN_BY_KIND, count_ratings_with_catalog

ACTIVITY_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** SKETCH_BITS values; above that, the standard error is 0.8%.
SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame, value_col: Column | str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per probability ``q``, with the exact row count ``n`` and quantile ``estimate``.

    An estimate is always one of the input values, or null if there are none.
    """
    probabilities_expr = literal_array(probabilities, "double")
    summary = df.agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            value_col, F.expr(probabilities_expr), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    exploded_df = summary.selectExpr(
        f"posexplode({probabilities_expr}) AS (slot, q)", "*"
    )
    return exploded_df.selectExpr("q", "n", "estimates[slot] AS estimate")


def activity_quantiles(
    ratings: DataFrame, probabilities: Sequence[float] = ACTIVITY_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the number of ratings per movie and per user."""
    quantiles_by_kind = {
        kind: approx_quantiles(count_by(ratings, key), "n", probabilities)
        for kind, key in KEY_COLUMN_BY_KIND.items()
    }
    return union_with_label("kind", quantiles_by_kind).toDF(
        "kind", "q", "n_keys", "n_ratings"
    )


def estimate_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per rating year, plus a grand total with a null year.

    The total merges the yearly sketches. Theta sketches depend only on the set of values, so
    neither duplicates nor row order affect an estimate.
    """
    by_year = ratings.filter("ts IS NOT NULL").groupBy(utc_year().alias("rating_year"))
    key_by_alias = {"approx_users": "user_id", "approx_movies": "movie_id"}
    yearly = by_year.agg(
        F.count("*").alias("n"),
        *(
            F.theta_sketch_agg(key, SKETCH_BITS).alias(name)
            for name, key in key_by_alias.items()
        ),
    )
    overall = yearly.agg(
        total("n").alias("n"),
        *(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in key_by_alias),
    )
    sketches = union_tables([yearly, overall])
    return sketches.withColumns(
        {name: F.theta_sketch_estimate(name) for name in key_by_alias}
    )


def find_frequent_titles(
    ratings: DataFrame, movies: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Return the titles that account for at least ``min_share`` of all ratings.

    Many rarely rated movies can share a frequent title, so a sketch would need the title joined to
    every rating. Pre-aggregating by movie before the join shuffles far less data, and is exact.
    """
    movie_counts = count_ratings_with_catalog(ratings, movies).filter(
        "title IS NOT NULL"
    )
    title_counts = movie_counts.groupBy("title").agg(F.sum("n").alias("approx_n"))
    counts_with_total = title_counts.withColumn(
        "n_total", ratings.agg(F.count("*")).scalar()
    )
    return counts_with_total.filter(F.col("approx_n") >= F.col("n_total") * min_share)

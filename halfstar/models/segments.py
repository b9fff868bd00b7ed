"""Cluster users by their preferences for the main genres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MAIN_GENRES, SEED
from halfstar.operators.features import rated, join_movies
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import with_row_number
from halfstar.scratch import materialize


def build_preference_profiles(
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = MAIN_GENRES,
    penalty: float = 5.0,
) -> DataFrame:
    """Return each user's rating count ``n`` and genre preference ``profile``.

    The profile holds each genre's regularized offset from the user's mean rating.
    """
    genre_flags = F.array(*(F.col("genres").contains(genre) for genre in genres)).alias(
        "mentions"
    )

    def genre_offset(index: int) -> Column:
        genre_rating = F.when(F.get("mentions", index), F.col("rating"))
        residual_sum = F.zeroifnull(F.sum(genre_rating)) - F.count(
            genre_rating
        ) * F.avg("rating")
        return residual_sum / (F.count(genre_rating) + penalty)

    by_user = join_movies(
        rated(ratings), movies.select("movie_id", genre_flags)
    ).groupBy("user_id")
    profile = F.array(*map(genre_offset, range(len(genres))))
    return by_user.agg(F.count("*").alias("n"), profile.alias("profile"))


def segment_users(
    profiles: DataFrame, num_segments: int = 8, seed: int = SEED
) -> DataFrame:
    """Add ``segment``, the k-means cluster ID of each user's profile."""
    profiles = materialize(profiles)
    distinct_profiles = profiles.select("profile").distinct()
    if distinct_profiles.limit(num_segments + 1).count() <= num_segments:
        # MLlib fails with fewer distinct points than clusters, so give each its own segment.
        numbered = with_row_number(distinct_profiles, ["profile"], "segment", "int")
        return lookup(
            profiles, numbered.withColumn("segment", F.col("segment") - 1), "profile"
        )

    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Profiles are measured in stars, so centroids that move less than the tolerance have converged.
    # Each iteration lowers the error, which guarantees convergence without an iteration limit.
    kmeans = KMeans(k=num_segments, seed=seed, initSteps=4, tol=2e-3, maxIter=2**31 - 1)
    return (
        kmeans.setPredictionCol("segment")
        .fit(points)
        .transform(points)
        .drop("features")
    )


def describe_segments(
    segmented: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Return each segment's user count and mean profile, with one column per genre."""
    means = (
        F.avg(F.get("profile", i)).alias(genre.lower())
        for i, genre in enumerate(genres)
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("n_users"), *means)

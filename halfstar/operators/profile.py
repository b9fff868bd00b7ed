"""Ratings data profiling: row counts, distinct keys, and the most common values, titles and genres.

Ratings are aggregated per movie before any catalog join. Both sides then have one row per movie,
so popular movies cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import ACTIVE_USER_MIN_RATINGS, COUNTED_RATINGS, MAIN_GENRES
from halfstar.functions.catalog import split_genres
from halfstar.functions.literals import explode_to_rows
from halfstar.functions.metrics import total
from halfstar.operators.combine import union_with_label
from halfstar.operators.features import filter_by_group_size, rated
from halfstar.operators.grouping import count_by, row_count, sum_by
from halfstar.operators.ranking import with_row_number, top_k_with_ties
from halfstar.scratch import ensure_size_stats

KEY_COLUMN_BY_KIND = {"movie": "movie_id", "user": "user_id"}


def movie_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and ``mean_rating`` for each movie."""
    by_movie = rated(ratings).groupBy("movie_id")
    return by_movie.agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


def count_ratings_with_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's row count ``n`` and its catalog columns, null if unmatched."""
    return count_by(ratings, "movie_id").join(movies, "movie_id", "left")


def column_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return column types, null counts and dimensions of the ratings joined to the catalog."""
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"_null_{name}") for name in ratings.columns
    ]
    per_movie_df = ratings.groupBy("movie_id").agg(
        F.count("*").alias("_n"), *null_counts
    )
    dtypes = dict(ratings.dtypes + movies.dtypes)

    def count_nulls(name: str) -> Column:
        is_ratings_column = name in ratings.columns
        return total(
            f"_null_{name}"
            if is_ratings_column
            else F.when(F.isnull(name), F.col("_n"))
        )

    column_stats = explode_to_rows(
        column_name=[F.lit(name) for name in dtypes],
        dtype=[F.lit(dtype) for dtype in dtypes.values()],
        n_null=[count_nulls(name) for name in dtypes],
    )
    profile_df = per_movie_df.join(movies, "movie_id", "left").agg(
        total("_n").alias("n_rows"), column_stats
    )
    n_columns = F.lit(len(dtypes)).alias("n_columns")
    return profile_df.select("column_name", "dtype", "n_rows", n_columns, "n_null")


def preview(ratings: DataFrame, movies: DataFrame, n_rows: int = 6) -> DataFrame:
    """Return the first rows by user, movie, time and rating, with catalog columns and ``place``."""
    order_by = [
        F.asc_nulls_last(name) for name in ("user_id", "movie_id", "ts", "rating")
    ]
    head_df = with_row_number(
        ratings.orderBy(*order_by).limit(n_rows), order_by, "place", "int"
    )
    movie_columns = [name for name in movies.columns if name != "movie_id"]
    return head_df.join(movies, "movie_id", "left").select(
        "place", *ratings.columns, *movie_columns
    )


def count_values(
    ratings: DataFrame, values: Sequence[float] = COUNTED_RATINGS
) -> DataFrame:
    """Count the ratings equal to each of ``values``, returning 0 for values that never occur."""
    rating = F.col("rating")
    return ratings.filter(rating.isin(*values)).agg(
        explode_to_rows(
            rating=[F.lit(float(value)) for value in values],
            n=[row_count(ratings, rating == value) for value in values],
        )
    )


def distinct_counts(
    ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return exact distinct counts of rated movies, users and titles; null counts as one title.

    ``users`` supplies the user IDs if ``ratings`` lacks them.
    """
    catalog_counts_df = count_ratings_with_catalog(ratings, movies).agg(
        F.count("*").alias("n_movies"),
        F.count_distinct(F.struct("title")).alias("n_titles"),
    )
    n_users = (
        (ratings if users is None else users).agg(F.count_distinct("user_id")).scalar()
    )
    summary = F.format_string(
        "The ratings cover %d movies and %d users", "n_movies", "n_users"
    )
    counts_df = catalog_counts_df.select(
        "n_movies", n_users.alias("n_users"), "n_titles"
    )
    return counts_df.withColumn("summary", summary)


def count_genre_patterns(
    ratings: DataFrame, movies: DataFrame, patterns: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Count the ratings whose ``genres`` contain a match for each case-sensitive regex."""
    return count_ratings_with_catalog(ratings, movies).agg(
        explode_to_rows(
            genre=[F.lit(pattern) for pattern in patterns],
            n=[
                total(F.when(F.col("genres").rlike(pattern), F.col("n")))
                for pattern in patterns
            ],
        )
    )


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per movie and per user."""
    counts_by_kind = {
        kind: count_by(ratings, key).toDF("id", "n")
        for kind, key in KEY_COLUMN_BY_KIND.items()
    }
    return union_with_label("kind", counts_by_kind)


def rank_by_frequency(
    counts_df: DataFrame, value_col: str, output_col: str = "place"
) -> DataFrame:
    """Rank values by descending count, breaking ties by ascending value with nulls last."""
    return with_row_number(
        counts_df, [F.desc("n"), F.asc_nulls_last(value_col)], output_col, "int"
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count, share and frequency rank of each rating value."""
    counts_df = ensure_size_stats(count_by(ratings, "rating"))
    shares_df = counts_df.withColumn(
        "share", F.col("n") / counts_df.agg(F.sum("n")).scalar()
    )
    return rank_by_frequency(shares_df, "rating")


def top_rating_values(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent rating values, including ties."""
    return top_k_with_ties(count_by(ratings, "rating"), "n", k)


def top_titles(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated titles, including ties. Movies sharing a title count together."""
    counts_df = (
        count_ratings_with_catalog(ratings, movies)
        .groupBy("title")
        .agg(F.sum("n").alias("n"))
    )
    return top_k_with_ties(counts_df, "n", k)


def genre_counts(
    ratings: DataFrame,
    movies: DataFrame,
    min_user_ratings: int = ACTIVE_USER_MIN_RATINGS,
) -> DataFrame:
    """Count ratings per individual genre, for users with at least ``min_user_ratings`` ratings."""
    active_df = filter_by_group_size(ratings, "user_id", min_user_ratings)
    genre = F.explode_outer(split_genres()).alias("genre")
    return rank_by_frequency(
        sum_by(
            count_ratings_with_catalog(active_df, movies).select(genre, "n"), "genre"
        ),
        "genre",
    )


def genre_combination_levels(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Category numbers for the whole genres strings, by value and by frequency."""
    with_genres_df = count_ratings_with_catalog(ratings, movies).filter(
        "genres IS NOT NULL"
    )
    counts_df = sum_by(with_genres_df.select("genres", "n"), "genres")
    encoded_df = with_row_number(counts_df, ["genres"], "value_level", "int")
    return rank_by_frequency(encoded_df, "genres", "count_level")

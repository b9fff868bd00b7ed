"""Row-level preparation of ratings: catalog columns, calendar features and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import nearest_month, utc_time, utc_year
from halfstar.functions.catalog import split_genres, genre_tags, release_year
from halfstar.operators.lookup import lookup
from halfstar.scratch import ensure_size_stats


def rated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating and timestamp."""
    return ratings.filter("rating IS NOT NULL AND ts IS NOT NULL")


def select_movie_features(movies: DataFrame) -> DataFrame:
    """Select each movie's ``genres`` and ``year_released``, dropping the large title column."""
    return movies.select("movie_id", "genres", release_year().alias("year_released"))


def join_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ``movies`` on ``movie_id``. Its columns are null for movies not in the catalog."""
    return lookup(df, movies, "movie_id")


def with_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add title, genres, ``year_released`` and ``rated_month``.

    The year is parsed before the join, once per movie rather than once per rating.
    """
    catalog = movies.withColumn("year_released", release_year())
    return join_movies(ratings, catalog).withColumn("rated_month", nearest_month())


def with_calendar(ratings: DataFrame) -> DataFrame:
    """Add each rating's UTC timestamp, calendar year and nearest month start."""
    return ratings.withColumns(
        {
            "rated_at": utc_time(),
            "rating_year": utc_year(),
            "rated_month": nearest_month(),
        }
    )


def explode_raw_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie, without cleaning the values.

    Rows without genres are kept, with a null ``genre``.
    """
    joined_df = join_movies(
        df, movies.select("movie_id", split_genres().alias("genre"))
    )
    return joined_df.withColumn("genre", F.explode_outer("genre"))


def explode_genre_tags(
    df: DataFrame, movies: DataFrame, keep_untagged: bool = False
) -> DataFrame:
    """Explode each row into one row per distinct, non-empty ``genre`` tag of its movie."""
    joined_df = join_movies(df, movies.select("movie_id", genre_tags().alias("genre")))
    return joined_df.withColumn(
        "genre", (F.explode_outer if keep_untagged else F.explode)("genre")
    )


def select_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    rating: float | None = None,
    released_from: int | None = None,
    genre_pattern: str | None = None,
) -> DataFrame:
    """Inner join ratings to the catalog, keeping the rows that match all given filters.

    ``genre_pattern`` is a case-sensitive regular expression that may match anywhere in the genres.
    Each side is filtered before the join.
    """
    catalog = movies.withColumn("year_released", release_year())
    if rating is not None:
        ratings = ratings.filter(F.col("rating") == rating)
    if released_from is not None:
        catalog = catalog.filter(F.col("year_released") >= released_from)
    if genre_pattern is not None:
        catalog = catalog.filter(F.col("genres").rlike(genre_pattern))
    return lookup(ratings, catalog, "movie_id", "inner")


def filter_by_group_size(
    df: DataFrame, key: str, min_rows: int, size: str = "group_n"
) -> DataFrame:
    """Keep the rows of groups with at least ``min_rows`` rows, adding the count as column ``size``.

    Aggregating and joining back avoids skew; a window would move a huge group into one partition.
    """
    group_sizes = (
        df.groupBy(key).agg(F.count("*").alias(size)).filter(F.col(size) >= min_rows)
    )
    return lookup(df, ensure_size_stats(group_sizes), key, "inner")

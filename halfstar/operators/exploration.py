"""Exploratory report that computes the same four metrics for many overlapping groups of ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import FIRST_RELEASE_YEAR, MAIN_GENRES
from halfstar.functions.calendar import utc_year
from halfstar.functions.catalog import release_year
from halfstar.functions.metrics import pooled_mean
from halfstar.operators.combine import union_tables
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import top_k_with_ties
from halfstar.scratch import materialize

SECTIONS = ("all", "rating", "top_title", "genre", "rating_year", "release_year")

_GROUP_COLUMNS = ("section", "label", "number")
_METRIC_COLUMNS = ("n", "n_users", "n_movies", "mean_rating")


def exploration_summary(
    ratings: DataFrame,
    movies: DataFrame,
    n_top_titles: int = 10,
    genres: Sequence[str] = MAIN_GENRES,
    min_release_year: int = FIRST_RELEASE_YEAR,
) -> DataFrame:
    """Compute the row count, exact distinct users and movies, and mean rating of every group.

    A group is identified by its ``section`` and a ``label`` or ``number``. Ratings are
    pre-aggregated by movie for every metric except distinct users, which are counted for all
    sections in a single pass.
    """
    df = ratings.select(
        "user_id", "movie_id", "rating", utc_year().alias("rating_year")
    )
    rating_group = _group_struct("rating", number="rating")
    year_group = F.when(
        F.isnotnull("rating_year"), _group_struct("rating_year", number="rating_year")
    )

    def aggregate_by_movie(*keys: str) -> DataFrame:
        agg_exprs = "count(*) AS n", "count(rating) AS rated", "sum(rating) AS total"
        return df.groupBy("movie_id", *keys).agg(*map(F.expr, agg_exprs))

    def aggregate_by_group(
        source_df: DataFrame, groups: Column, *agg_exprs: Column
    ) -> DataFrame:
        exploded_df = source_df.select("*", F.inline(groups)).filter(
            "section IS NOT NULL"
        )
        return exploded_df.groupBy(*_GROUP_COLUMNS).agg(*agg_exprs)

    movie_totals = materialize(aggregate_by_movie())
    movie_groups = materialize(
        _with_groups(movie_totals, movies, n_top_titles, genres, min_release_year)
    )
    movie_aggregates = [
        movie_groups,
        aggregate_by_movie("rating").withColumn("groups", F.array(rating_group)),
        aggregate_by_movie("rating_year").withColumn("groups", F.array(year_group)),
    ]
    movie_metrics = aggregate_by_group(
        union_tables(movie_aggregates),
        F.col("groups"),
        F.sum("n").alias("n"),
        F.count("*").alias("n_movies"),
        pooled_mean(counts="rated").alias("mean_rating"),
    )
    user_metrics = aggregate_by_group(
        lookup(df, movie_groups.select("movie_id", "groups"), "movie_id"),
        F.concat(F.array(rating_group, year_group), "groups"),
        F.count_distinct("user_id").alias("n_users"),
    )
    grouped_metrics = union_tables([movie_metrics, user_metrics]).groupBy(
        *_GROUP_COLUMNS
    )
    summary = grouped_metrics.agg(
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return summary.withColumn("section", F.get(F.lit(list(SECTIONS)), "section"))


def _group_struct(
    section: str, label: Column | None = None, number: str = "NULL"
) -> Column:
    # Encode the section as its index until the final step: an int is cheaper to hash and shuffle.
    return F.struct(
        F.lit(SECTIONS.index(section)).alias("section"),
        F.lit(label).cast("string").alias("label"),
        F.expr(f"double({number}) AS number"),
    )


def _with_groups(
    movie_totals: DataFrame,
    movies: DataFrame,
    n_top_titles: int,
    genres: Sequence[str],
    min_release_year: int,
) -> DataFrame:
    """Add the ``groups`` that all ratings of a movie belong to."""
    movie_counts = movie_totals.join(movies, "movie_id", "left")
    title_counts = movie_counts.groupBy("title").agg(F.sum("n").alias("n"))
    top_titles = materialize(top_k_with_ties(title_counts, "n", n_top_titles).drop("n"))
    enriched_df = lookup(movie_counts, top_titles, "title", null_safe=True).withColumn(
        "year", release_year()
    )
    groups = F.array(
        _group_struct("all"),
        F.when(F.isnotnull("place"), _group_struct("top_title", F.col("title"))),
        F.when(
            F.col("year") >= min_release_year,
            _group_struct("release_year", number="year"),
        ),
        *(
            F.when(
                F.col("genres").contains(genre), _group_struct("genre", F.lit(genre))
            )
            for genre in genres
        ),
    )
    return enriched_df.select(
        *movie_totals.columns, F.array_compact(groups).alias("groups")
    )

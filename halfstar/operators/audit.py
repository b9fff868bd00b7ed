"""Data quality checks and train/holdout split validation to run before modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import RATING_SCALE
from halfstar.functions.calendar import utc_year
from halfstar.functions.literals import explode_to_rows
from halfstar.functions.metrics import total
from halfstar.operators.combine import union_tables
from halfstar.operators.features import select_movie_features
from halfstar.operators.grouping import count_by
from halfstar.operators.lookup import lookup
from halfstar.operators.split import flag_unseen
from halfstar.scratch import is_broadcastable, ensure_size_stats

# Checks evaluated after joining the ratings to the catalog.
_CATALOG_CHECKS = {
    "null_ts": "rating_year IS NULL",
    "unlisted_movie": "listed IS NULL",
    "no_genres": "listed AND coalesce(genres, '') = ''",
    "no_release_year": "listed AND year_released IS NULL",
    "before_release": "rating_year < year_released",
}


def quality_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and share of ratings affected by each data quality ``problem``.

    Duplicate rows and user-movie pairs are counted for every occurrence after the first.
    """
    movie_year_counts = ratings.groupBy(
        "movie_id", utc_year().alias("rating_year")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.isnull("rating")).alias("null_rating"),
        F.count_if(~F.col("rating").isin(*RATING_SCALE)).alias("off_scale"),
    )
    joined = movie_year_counts.join(
        select_movie_features(movies).selectExpr("*", "true AS listed"),
        "movie_id",
        "left",
    )
    violation_counts = joined.selectExpr(
        "n",
        "null_rating",
        "off_scale",
        *(
            f"if({condition}, n, 0) AS {name}"
            for name, condition in _CATALOG_CHECKS.items()
        ),
    )
    duplicate_counts = (
        count_by(ratings, *ratings.columns)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("n").alias("n"), F.count("*").alias("variants"))
        .selectExpr("n", "n - variants AS repeated_row", "n - 1 AS repeated_pair")
    )
    return union_tables(map(_sum_problem_counts, [violation_counts, duplicate_counts]))


def _sum_problem_counts(counts: DataFrame) -> DataFrame:
    """Sum the group sizes ``n`` and per-problem count columns, and unpivot to a row per problem."""
    problems = counts.columns[1:]
    unpivoted = explode_to_rows(
        problem=list(map(F.lit, problems)), found=list(map(total, problems))
    )
    totals = counts.agg(unpivoted, F.sum("n").alias("n_rows"))
    return totals.selectExpr("problem", "found AS n", "found / n_rows AS share")


def split_audit(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return both set sizes and the holdout's unseen-key and leaked-pair counts per rating value."""
    pair_keys = ["user_id", "movie_id"]
    holdout_pairs = holdout.select(*pair_keys)
    # If the holdout is broadcastable, filter the training set with a semi join before any shuffle.
    candidates = (
        train.join(holdout_pairs, pair_keys, "left_semi")
        if is_broadcastable(holdout_pairs)
        else train
    )
    train_pairs = ensure_size_stats(
        candidates.select(*pair_keys).distinct()
    ).selectExpr("*", "true AS leaked_pair")

    flagged = lookup(
        flag_unseen(holdout.select(*pair_keys, "rating"), train), train_pairs, pair_keys
    )
    flags = ("unseen_user", "unseen_movie", "leaked_pair")
    holdout_counts = flagged.groupBy("rating").agg(
        F.count("*").alias("n_holdout"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )
    combined_counts = union_tables([count_by(train, "rating"), holdout_counts])
    return combined_counts.groupBy("rating").agg(
        total("n").alias("n_train"),
        total("n_holdout").alias("n_holdout"),
        (total("n_holdout") / (total("n") + total("n_holdout"))).alias("holdout_share"),
        *(total(flag).alias(f"n_{flag}") for flag in flags),
    )

"""End-to-end pipelines from a raw export to prepared splits, tuned models and the full report.

``data_dir`` holds the export as tables or as files (see `halfstar.sources.exports`). Jobs that use
the same ``output_dir`` share the prepared splits in its ``sets`` subdirectory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import SECONDS_PER_DAY, utc_date
from halfstar.models.tuning import study_tables, with_summary
from halfstar.operators import audit, profile, trends
from halfstar.operators.combine import union_with_label, union_tables
from halfstar.operators.grouping import count_copies
from halfstar.operators.histogram import activity_histogram
from halfstar.parallel import map_concurrently
from halfstar.plans.preparation import SPLIT_NAMES, prepare_splits, read_splits
from halfstar.scratch import materialize
from halfstar.sources.exports import TextExport, ZippedExport
from halfstar.sources.store import Store


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train/validation splits where every validation user and movie appears in training."""
    splits = prepare_splits(
        ZippedExport(spark, data_dir), Store(spark, output_dir).child("sets")
    )
    return union_tables(
        splits.read(name).withColumn("split", F.lit(name)) for name in SPLIT_NAMES
    )


def archive_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the splits, tune all five models, and publish the error curves and leaderboard."""
    return _build_leaderboard(ZippedExport(spark, data_dir), Store(spark, output_dir))


def text_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the leaderboard from a plain-text export, for files too large to zip."""
    return _build_leaderboard(TextExport(spark, data_dir), Store(spark, output_dir))


def _build_leaderboard(export: ZippedExport | TextExport, store: Store) -> DataFrame:
    train, validation, movies = read_splits(prepare_splits(export, store.child("sets")))
    tables = study_tables(train, validation, movies)
    n_ratings = train.unionByName(validation).agg(F.count("*")).scalar()
    tables["leaderboard"] = tables["leaderboard"].withColumn("n_ratings", n_ratings)
    return (
        store.child("models").publish(tables).read("leaderboard").drop("meets_target")
    )


def archive_to_full_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the splits, publish all report tables, and return each table's row count."""
    store = Store(spark, output_dir)
    splits = prepare_splits(ZippedExport(spark, data_dir), store.child("sets"))
    chapters = build_report_chapters(*read_splits(splits))
    report = store.child("report").publish(
        {name: table for tables in chapters.values() for name, table in tables.items()}
    )

    def count_rows(names: list[str]) -> DataFrame:
        row_counts = {
            name: report.read(name).agg(F.count("*").alias("n_rows")) for name in names
        }
        return union_with_label("table_name", row_counts)

    return union_with_label(
        "chapter", {name: count_rows(list(t)) for name, t in chapters.items()}
    )


def build_report_chapters(
    train: DataFrame, validation: DataFrame, movies: DataFrame
) -> dict[str, dict[str, DataFrame]]:
    """Build the report tables, grouped by chapter. Charts are represented by their source data."""
    splits = dict(zip(SPLIT_NAMES, (train, validation)))
    column_profiles = {
        name: profile.column_profile(df, movies) for name, df in splits.items()
    }
    # Pre-aggregate: most tables need only counts by user, or by movie, rating value and year.
    year_start = (
        F.unix_date(F.trunc(utc_date(), "year")).cast("bigint") * SECONDS_PER_DAY
    )
    key_dfs = [
        train.select("user_id"),
        train.select("movie_id", "rating", year_start.alias("ts")),
    ]
    user_counts, rating_counts = map_concurrently(
        train.sparkSession, materialize, map(count_copies, key_dfs)
    )
    model_tables = study_tables(train, validation, movies)
    tuned_models = (
        model_tables["leaderboard"].filter("model != 'mean'").drop("meets_target")
    )
    return {
        "profile": {
            "preview": profile.preview(train, movies),
            "columns": union_with_label("dataset", column_profiles),
            "quality": audit.quality_audit(train, movies),
            "counted_ratings": profile.count_values(rating_counts),
            "distinct_counts": profile.distinct_counts(
                rating_counts, movies, user_counts
            ),
            "main_genres": profile.count_genre_patterns(rating_counts, movies),
            "top_titles": profile.top_titles(rating_counts, movies),
            "top_ratings": profile.top_rating_values(rating_counts),
        },
        "charts": {
            "rating_distribution": profile.rating_distribution(rating_counts),
            "movie_activity": activity_histogram(rating_counts, "movie_id"),
            "user_activity": activity_histogram(user_counts, "user_id"),
            "active_user_genres": profile.genre_counts(train, movies),
            "rating_years": trends.mean_by_rating_year(rating_counts),
            "rating_year_trend": trends.yearly_trend(rating_counts),
            "release_years": trends.release_year_profile(rating_counts, movies),
        },
        "models": {**model_tables, "best_penalties": with_summary(tuned_models)},
    }

"""Jobs that create, adjust and audit the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import audit, split
from halfstar.operators.features import join_movies
from halfstar.sources.tables import read_model_inputs, read_table, read_tables


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 90/10 train/holdout split, stratified by rating quartile."""
    return split.stratified_split(read_table(spark, data_dir, "ratings"))


def warm_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits, moving holdout rows with unseen users or movies into training."""
    return split.warm_start_split(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )


def holdout_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose user and movie both appear in the training set."""
    return split.filter_warm_start_rows(
        *read_tables(spark, data_dir, "holdout_ratings", "ratings")
    )


def holdout_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start holdout ratings with movie metadata and the reason they can't be scored."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    cold_start_df = join_movies(split.filter_cold_start_rows(holdout, train), movies)
    return cold_start_df.select(*holdout.columns, "title", "genres", "reason")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the split balance, unseen keys and leaked user-movie pairs per rating value."""
    return audit.split_audit(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )

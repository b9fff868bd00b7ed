"""Sessionization of each user's ratings.

Timestamps are grouped into buckets as wide as the session gap, so ratings in the same bucket always
belong to one session and can be pre-aggregated. The window that merges adjacent buckets then sees
at most one row per time bucket, regardless of how many ratings a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An inactivity gap longer than this many seconds starts a new session.
SESSION_GAP_SECONDS = 1800


def build_session_spans(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate ratings into one span per user and time bucket, ignoring null timestamps."""
    rating_spans_df = ratings.filter("ts IS NOT NULL").selectExpr(
        "user_id",
        f"ts DIV {gap_seconds} AS slot",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS n",
        "bigint(rating IS NOT NULL) AS rated",
        "rating AS total",
    )
    return _aggregate_spans(rating_spans_df, "slot")


def merge_spans(
    spans_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge spans into sessions. Sessions are spans too, so they can be merged with later data."""
    window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "starts", F.col("first_ts") - previous_end > gap_seconds
    )
    return _aggregate_spans(
        flagged_df.withColumn("sitting", F.count_if("starts").over(window)), "sitting"
    )


def _aggregate_spans(spans_df: DataFrame, key: str) -> DataFrame:
    aggregated_df = spans_df.groupBy("user_id", key).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in ("n", "rated", "total")),
    )
    return aggregated_df.drop(key)

"""Streaming jobs that validate incoming ratings and append them to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.combine import union_tables
from halfstar.operators.features import filter_complete_ratings, with_features
from halfstar.sources.delimited import parse_valid_ratings, rejected_rating_lines
from halfstar.sources.store import Store, Version
from halfstar.streaming.runner import (
    StreamJob,
    Update,
    add_to_totals,
    deduplicate_events,
)


def ingest_feed(feed: DataFrame, movies: DataFrame, store: Store) -> StreamJob:
    """Enrich events with movie and time features and append them to ``ratings``.

    Events with a null rating or timestamp go to ``quarantine`` with a rejection reason.
    """

    def process_batch(events: DataFrame, _: Version | None) -> Update:
        valid = with_features(
            filter_complete_ratings(events).drop("received_at"), movies
        )
        rejected = events.filter("rating IS NULL OR ts IS NULL").withColumn(
            "reason", F.when(F.isnull("rating"), "no rating").otherwise("no time")
        )
        return Update(append={"ratings": valid, "quarantine": rejected})

    return StreamJob(deduplicate_events(feed), store, process_batch)


def load_rating_files(lines: DataFrame, store: Store) -> StreamJob:
    """Append a stream's valid rating lines to ``ratings`` and invalid ones to ``quarantine``.

    ``accounts`` tracks total, loaded and rejected line counts and mean rating per ``file_name``.
    """

    def process_batch(batch: DataFrame, previous: Version | None) -> Update:
        valid = parse_valid_ratings(batch)
        rejected = rejected_rating_lines(batch)
        increments = union_tables(
            [
                valid.selectExpr(
                    "file_name", "1L n_loaded", "0L n_rejected", "rating AS total"
                ),
                rejected.selectExpr("file_name", "0L n_loaded", "1L n_rejected"),
            ]
        )
        file_stats = add_to_totals(
            increments, ["file_name"], previous, "accounts"
        ).selectExpr(
            "*",
            "n_loaded + n_rejected AS n_lines",
            "try_divide(total, n_loaded) AS mean_rating",
        )
        return Update(
            {"accounts": file_stats}, append={"ratings": valid, "quarantine": rejected}
        )

    return StreamJob(lines, store, process_batch)


def read_file_load_stats(version: Version) -> DataFrame:
    """Read the per-file load statistics maintained by `load_rating_files`."""
    file_stats = version.read("accounts")
    return file_stats.select(
        "file_name", "n_lines", "n_loaded", "n_rejected", "mean_rating"
    )

"""Streaming aggregations of rating activity by genre and day, by title, and by session.

Each micro-batch is reduced to partial sums that can be merged with the stored totals in any order.
Late events are therefore counted under their event date, however late they arrive.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import utc_date
from halfstar.functions.literals import is_in_dates
from halfstar.operators.features import explode_genre_tags, filter_complete_ratings
from halfstar.operators.grouping import count_by
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_spans,
    build_session_spans,
)
from halfstar.scratch import materialize
from halfstar.sources.store import Store, Version
from halfstar.streaming.ledger import ChangelogTable
from halfstar.streaming.runner import (
    StreamJob,
    Update,
    add_to_totals,
    deduplicate_events,
)

WINDOW_DAYS = 7

# Adding an event to a session increases ``n``, so an updated session always has a new key.
_SESSIONS_CHANGELOG = ChangelogTable(
    "sessions", key=("user_id", "first_ts", "last_ts", "n"), cluster_by="first_ts"
)
_MAX_TIME_RANGES = 32


def daily_genre_ratings(feed: DataFrame, movies: DataFrame, store: Store) -> StreamJob:
    """Maintain ``daily``: rating count and mean per UTC day and genre (null if untagged)."""

    def process_batch(events: DataFrame, previous: Version | None) -> Update:
        with_day = events.withColumn("rating_day", utc_date())
        with_genre = explode_genre_tags(with_day, movies, keep_untagged=True)
        increments = with_genre.selectExpr(
            "rating_day", "genre", "1L AS n", "rating AS total"
        )
        daily = add_to_totals(increments, ["rating_day", "genre"], previous, "daily")
        return Update({"daily": daily.selectExpr("*", "total / n AS mean_rating")})

    events = filter_complete_ratings(feed).select(
        "event_id", "movie_id", "rating", "ts"
    )
    return StreamJob(deduplicate_events(events), store, process_batch)


def trending_titles(
    feed: DataFrame,
    movies: DataFrame,
    store: Store,
    k: int = 10,
    days: int = WINDOW_DAYS,
) -> StreamJob:
    """Maintain ``leaders``: the ``k`` most-rated titles, including ties, per ``days``-day window.

    Each batch appends its counts per day and title and re-ranks only the affected sliding windows.
    """

    def rank(counts: DataFrame) -> DataFrame:
        totals = (
            counts.withColumn("days_in", F.explode(F.lit(list(range(days)))))
            .groupBy(F.date_sub("rating_day", "days_in").alias("window_start"), "title")
            .agg(F.sum("n").alias("n"))
        )
        return top_k_per_group(totals, "window_start", [F.desc("n")], k)

    def process_batch(events: DataFrame, previous: Version | None) -> Update:
        with_day = events.withColumn("rating_day", utc_date())
        movie_counts = count_by(with_day, "rating_day", "movie_id")
        delta = movie_counts.join(movies, "movie_id", "left").select(
            "rating_day", "title", "n"
        )
        if previous is None:
            return Update({"leaders": rank(delta)}, append={"counts": delta})

        # Distinct dates are few enough to collect. As literals, they let the scan skip older files.
        batch_days = [
            day for (day,) in with_day.select("rating_day").distinct().collect()
        ]
        window_starts = {
            day - timedelta(offset) for day in batch_days for offset in range(days)
        }
        dates = {
            start + timedelta(offset)
            for start in window_starts
            for offset in range(days)
        }
        counts = (
            previous.read("counts")
            .filter(is_in_dates("rating_day", dates))
            .unionByName(delta)
        )
        stale = is_in_dates("window_start", window_starts)
        leaders = (
            previous.read("leaders")
            .filter(~stale)
            .unionByName(rank(counts).filter(stale))
        )
        return Update(
            {"leaders": leaders}, {"counts": delta}, cluster_by={"counts": "rating_day"}
        )

    events = feed.filter("ts IS NOT NULL").select("event_id", "movie_id", "ts")
    return StreamJob(deduplicate_events(events), store, process_batch)


def rating_sessions(
    feed: DataFrame, store: Store, gap: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Maintain each user's rating sessions. Use `read_sessions` to read the result.

    Each batch merges its events with the stored sessions for the same users and days. Sessions are
    never finalized, so a late event can still merge two of them.
    """

    def process_batch(events: DataFrame, previous: Version | None) -> Update:
        spans = build_session_spans(events, gap)
        if previous is None:
            return _SESSIONS_CHANGELOG.start(merge_spans(spans, gap))

        predicates = [
            f"last_ts >= {start - gap} AND first_ts <= {end + gap}"
            for start, end in _get_event_time_ranges(events)
        ]
        users = events.select("user_id").distinct()

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.filter(" OR ".join(predicates) or "false").join(
                users, "user_id", "left_semi"
            )

        old = materialize(_SESSIONS_CHANGELOG.read(previous, filter_affected))
        new = merge_spans(old.unionByName(spans), gap)
        keys = list(_SESSIONS_CHANGELOG.key)
        inserts = new.join(old, keys, "left_anti")
        deletes = old.join(new, keys, "left_anti")
        return _SESSIONS_CHANGELOG.change(previous, inserts, deletes) | Update(
            scratch=[old]
        )

    events = feed.filter("ts IS NOT NULL").select("event_id", "user_id", "rating", "ts")
    return StreamJob(deduplicate_events(events), store, process_batch)


def read_sessions(version: Version) -> DataFrame:
    """Read all sessions maintained by `rating_sessions`, including open ones."""
    mean_expr = "try_divide(total, rated) AS mean_rating"
    return _SESSIONS_CHANGELOG.read(version).selectExpr(
        *_SESSIONS_CHANGELOG.key, mean_expr
    )


def _get_event_time_ranges(events: DataFrame) -> list[tuple[int, int]]:
    """Cover all events with up to `_MAX_TIME_RANGES` ``ts`` ranges, split at the largest gaps."""
    daily_bounds = events.groupBy(utc_date()).agg(F.min("ts"), F.max("ts"))
    ranges = sorted((min_ts, max_ts) for _, min_ts, max_ts in daily_bounds.collect())
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted({0, *gap_indices[: _MAX_TIME_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_indices)
    ]

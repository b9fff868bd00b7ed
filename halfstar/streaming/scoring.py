"""Streaming jobs that incrementally update a model or monitor its prediction quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MOVIE_PENALTY, TARGET_RMSE
from halfstar.functions.calendar import utc_date, utc_time
from halfstar.functions.literals import is_in_dates
from halfstar.functions.metrics import residual
from halfstar.models.effects import EffectModel, effect_table_name
from halfstar.models.terms import MOVIE, ModelSpec
from halfstar.operators.combine import union_tables
from halfstar.operators.features import rated, filter_complete_ratings
from halfstar.operators.lookup import join_many_to_many
from halfstar.scratch import materialize
from halfstar.sources.store import Store, Version
from halfstar.streaming.ledger import ChangelogTable
from halfstar.streaming.runner import (
    StreamJob,
    Update,
    add_to_totals,
    deduplicate_events,
)

_JOIN_KEYS = ("user_id", "movie_id")
_UNMATCHED_CHANGELOG = ChangelogTable(
    "unmatched", key=("request_id", "day"), cluster_by="day"
)


def movie_effects(
    event_stream: DataFrame,
    history_df: DataFrame,
    store: Store,
    penalty: float = MOVIE_PENALTY,
) -> StreamJob:
    """Maintain a movie-effect model in ``store``, fitted on ``history_df`` and all events so far.

    Every version can be loaded with `EffectModel.load`. The history is read only once; later
    micro-batches need only the stored rating count and sum for each movie.
    """

    def process_batch(batch_df: DataFrame, previous: Version | None) -> Update:
        new_ratings_df = (
            batch_df if previous else union_tables([batch_df, rated(history_df)])
        )
        n, total = new_ratings_df.agg(
            F.count("*"), F.zeroifnull(F.sum("rating"))
        ).first()
        if previous:
            n = n + previous.notes["n"]
            total = total + previous.notes["total"]
        mean = total / n if n else None

        increments_df = new_ratings_df.selectExpr(
            "movie_id", "1L AS n", "rating AS total"
        )
        totals_df = add_to_totals(
            increments_df, ["movie_id"], previous, effect_table_name(MOVIE)
        )
        effect = (F.col("total") - F.col("n") * mean) / (F.col("n") + penalty)
        tables = {MOVIE: totals_df.withColumn("effect", effect)}
        model = EffectModel(ModelSpec.of([MOVIE], penalty), n, mean, tables)
        return Update(
            model.stored_tables(), notes={**model.stored_notes(), "total": total}
        )

    events_df = rated(event_stream).select("event_id", "movie_id", "rating")
    return StreamJob(deduplicate_events(events_df), store, process_batch)


def daily_model_error(
    event_stream: DataFrame,
    model: EffectModel,
    movies_df: DataFrame,
    store: Store,
    target_rmse: float = TARGET_RMSE,
) -> StreamJob:
    """Maintain the ``daily`` table with a frozen model's RMSE per UTC day.

    ``meets_target`` flags days with an RMSE below ``target_rmse``. Events for an unseen user or
    movie are counted in ``n`` but not in ``n_scored``.
    """

    def process_batch(batch_df: DataFrame, previous: Version | None) -> Update:
        # Lookups salt by every integer column, so drop IDs and timestamps to avoid shuffling them.
        ratings_df = batch_df.withColumn("rating_day", utc_date()).drop(
            "event_id", "ts"
        )
        increments_df = model.predict(ratings_df, movies_df).select(
            "rating_day",
            F.expr("1L AS n"),
            F.expr("bigint(prediction IS NOT NULL) AS n_scored"),
            F.pow(residual(), 2).alias("squares"),
        )
        daily_df = add_to_totals(
            increments_df, ["rating_day"], previous, "daily"
        ).selectExpr("*", "sqrt(try_divide(squares, n_scored)) AS rmse")
        return Update(
            {"daily": daily_df.withColumn("meets_target", F.col("rmse") < target_rmse)}
        )

    return StreamJob(
        deduplicate_events(filter_complete_ratings(event_stream).drop("received_at")),
        store,
        process_batch,
    )


def request_outcomes(
    request_stream: DataFrame, event_stream: DataFrame, model: EffectModel, store: Store
) -> StreamJob:
    """Log each request's prediction and any ratings for its user and movie in the next 24 hours.

    Either side may arrive arbitrarily late, so both are stored clustered by day and each
    micro-batch is joined against only the relevant days. Read the result with
    `read_request_outcomes`.
    """

    def process_batch(batch_df: DataFrame, previous: Version | None) -> Update:
        requests_df = model.predict(batch_df.filter("event_id IS NULL")).selectExpr(
            "request_id",
            *_JOIN_KEYS,
            "prediction",
            "requested_at",
            "to_date(requested_at) AS day",
        )
        ratings_df = batch_df.filter("event_id IS NOT NULL").select(
            "event_id",
            *_JOIN_KEYS,
            "rating",
            utc_time().alias("at"),
            utc_date().alias("day"),
        )
        requests_df = materialize(requests_df)
        matches_df = materialize(_find_new_matches(requests_df, ratings_df, previous))
        matched_keys_df = matches_df.select(*_UNMATCHED_CHANGELOG.key).distinct()
        pending_df = requests_df.select(*_UNMATCHED_CHANGELOG.key, "prediction")
        pending_df = pending_df.join(
            matched_keys_df, matched_keys_df.columns, "left_anti"
        )
        if previous is None:
            unmatched_update = _UNMATCHED_CHANGELOG.start(pending_df)
        else:
            day_filter = _build_day_filter(matched_keys_df, [0])
            stored_pending_df = _UNMATCHED_CHANGELOG.read(
                previous, lambda df: df.filter(day_filter)
            )
            resolved_df = stored_pending_df.join(
                matched_keys_df, matched_keys_df.columns, "left_semi"
            )
            unmatched_update = _UNMATCHED_CHANGELOG.change(
                previous, pending_df, resolved_df
            )
        tables = {"requests": requests_df, "events": ratings_df, "matches": matches_df}
        cluster_columns = dict.fromkeys(tables, "day")
        return unmatched_update | Update(
            append=tables, cluster_by=cluster_columns, scratch=[requests_df, matches_df]
        )

    events_df = deduplicate_events(
        filter_complete_ratings(event_stream).drop("received_at")
    )
    return StreamJob(union_tables([request_stream, events_df]), store, process_batch)


def read_request_outcomes(version: Version) -> DataFrame:
    """Return the matches from `request_outcomes`, plus unmatched requests with a null event."""
    outcomes_df = union_tables(
        [version.read("matches"), _UNMATCHED_CHANGELOG.read(version)]
    )
    return outcomes_df.select("request_id", "event_id", "prediction", "rating")


def _find_new_matches(
    requests_df: DataFrame, events_df: DataFrame, previous: Version | None
) -> DataFrame:
    """Return the matches that involve a new request, a new event or both."""
    if previous is None:
        return _join_requests_to_events(requests_df, events_df)
    stored_requests_df = previous.read("requests").filter(
        _build_day_filter(events_df, [-1, 0])
    )
    stored_events_df = previous.read("events").filter(
        _build_day_filter(requests_df, [0, 1])
    )
    return _join_requests_to_events(
        requests_df, stored_events_df.unionByName(events_df)
    ).union(_join_requests_to_events(stored_requests_df, events_df))


def _join_requests_to_events(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Join each request to the events for the same user and movie in the next 24 hours.

    The day is part of the join key, which limits candidates to events on the same or next day.
    """
    candidate_day = F.explode(F.array("day", F.date_add("day", 1)))
    keyed_requests_df = requests_df.filter("user_id IS NOT NULL").withColumn(
        "rating_day", candidate_day
    )
    keyed_events_df = events_df.withColumnRenamed("day", "rating_day")
    candidates_df = join_many_to_many(
        keyed_requests_df, keyed_events_df, [*_JOIN_KEYS, "rating_day"]
    )
    matches_df = candidates_df.filter(
        "at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS"
    )
    return matches_df.select("request_id", "day", "event_id", "prediction", "rating")


def _build_day_filter(df: DataFrame, offsets: Sequence[int]) -> Column:
    """Build a ``day`` predicate matching the days in ``df`` shifted by each of ``offsets``.

    The dates are inlined as literals so that scans can skip files.
    """
    days = [day for (day,) in df.select("day").distinct().collect()]
    return is_in_dates(
        "day", {day + timedelta(offset) for day in days for offset in offsets}
    )

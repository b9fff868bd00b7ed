"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import random

import pytest

from halfstar.models.effects import EffectModel
from halfstar.plans import streams, streams_sql
from halfstar.sources.store import Store
from halfstar.sources.tables import stream_table
from halfstar.streaming import activity, scoring
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at_commit
from tests.tables import NOON, add_file, read_table_rows

SQL_BY_JOB = {
    streams.stream_ingest_ratings: streams_sql.INGESTED_EVENTS_SQL,
    streams.stream_daily_genre_ratings: streams_sql.DAILY_GENRE_RATINGS_SQL,
    streams.stream_trending_titles: streams_sql.TRENDING_TITLES_SQL,
    streams.stream_rating_sessions: streams_sql.SESSIONS_SQL,
    streams.stream_movie_effects: streams_sql.CURRENT_MOVIE_EFFECTS_SQL,
    streams.stream_model_error: streams_sql.DAILY_ERRORS_SQL,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES_SQL,
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_handles_out_of_order_events_duplicates_and_restarts(
    spark, odd_dir, tmp_path, job
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in ("ratings", "holdout_ratings", "movies"):
        add_file(data_dir, name, read_table_rows(odd_dir, name))
    events, requests = (
        read_table_rows(odd_dir, name) for name in ("rating_feed", "score_requests")
    )
    random.Random(3).shuffle(events)

    def write_batch(new_events, new_requests):
        add_file(data_dir, "rating_feed", new_events)
        add_file(data_dir, "score_requests", new_requests)

    write_batch(events[:300], requests[::2])
    job(spark, data_dir, output_dir)

    write_batch(events[250:-3], requests[1::2])
    for committed in (False, True):
        with stopped_at_commit(1, committed):
            job(spark, data_dir, output_dir)

    write_batch(events[-3:] + events[::7], [])
    assert_matches_sql(job(spark, data_dir, output_dir), SQL_BY_JOB[job], data_dir)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def append_and_sessionize(*events):
        add_file(
            tmp_path,
            "rating_feed",
            [(ts, 1, 1, rating, ts, NOON) for ts, rating in events],
        )
        return streams.stream_rating_sessions(spark, tmp_path, tmp_path / "output")

    assert append_and_sessionize((100, 1.0), (3700, 2.0), (5501, None)).count() == 3
    assert_same_rows(
        append_and_sessionize((1900, None)),
        [(1, 100, 3700, 3, 1.5), (1, 5501, 5501, 1, None)],
    )


def test_micro_batch_writes_only_changed_sessions(spark, tmp_path):
    add_file(
        tmp_path,
        "rating_feed",
        [(user_id, user_id, 1, 3.0, 0, NOON) for user_id in range(20)],
    )
    streams.stream_rating_sessions(spark, tmp_path, tmp_path / "output")
    for batch in range(1, 11):
        add_file(
            tmp_path, "rating_feed", [(100 + batch, 7, 1, 3.0, 1000 * batch, NOON)] * 2
        )
    feed = stream_table(spark, tmp_path, "rating_feed", files_per_batch=1)
    latest_version = activity.rating_sessions(
        feed, Store(spark, tmp_path / "output")
    ).catch_up()
    assert_matches_sql(
        activity.read_sessions(latest_version), streams_sql.SESSIONS_SQL, tmp_path
    )

    row_counts = [
        latest_version.store.version(number).read("sessions").count()
        for number in range(1, 12)
    ]
    assert row_counts == [20, 21, 22, 23, 24, 25, 26, 20, 21, 22, 23]


def test_running_stream_publishes_model_after_each_micro_batch(spark, table, tmp_path):
    add_file(tmp_path, "rating_feed", [(1, 1, 1, 4.0, 0, NOON)])
    feed = stream_table(spark, tmp_path, "rating_feed")
    history = table([(1, 2, 2.0, 0)], "ratings")
    job = scoring.movie_effects(feed, history, Store(spark))
    query = job.start()
    try:
        query.processAllAvailable()
        add_file(tmp_path, "rating_feed", [(2, 1, 1, 4.5, None, NOON)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [EffectModel.load(job.store.version(number)).mean for number in (1, 2)] == [
        3.0,
        3.5,
    ]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    (landing_dir / "later").mkdir(parents=True)
    assert streams.stream_rating_files(spark, str(landing_dir), output_dir).isEmpty()

    (landing_dir / "first.dat").write_text("1::2::3::4\n\n1::2::4.5::4\n")
    streams.stream_rating_files(spark, str(landing_dir), output_dir)
    (landing_dir / "later" / "second.dat").write_text("user::movie::rating::time")
    with stopped_at_commit(1, committed=True):
        streams.stream_rating_files(spark, str(landing_dir), output_dir)

    file_stats = streams.stream_rating_files(spark, str(landing_dir), output_dir)
    assert_same_rows(
        [
            (name.rpartition("/landing/")[2], *rest)
            for name, *rest in file_stats.collect()
        ],
        [("first.dat", 3, 2, 1, 3.75), ("later/second.dat", 1, 0, 1, None)],
    )
    version = Store(spark, output_dir).current()
    assert_same_rows(
        version.read("ratings").drop("file_name"), [(1, 2, 3.0, 4), (1, 2, 4.5, 4)]
    )
    assert version.read("quarantine").count() == 2

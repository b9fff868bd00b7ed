from datetime import timedelta

from halfstar.plans.maintenance import build_catalog_history
from halfstar.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import NOON, NOON_TS, add_file


def test_builds_scd2_history_and_joins_events_as_of_event_time(
    spark, tmp_path, either_size
):
    t1, t2, t3 = (NOON + timedelta(seconds=seconds) for seconds in (10.5, 20, 30))
    add_file(tmp_path, "movies", [(1, "Old", None), (3, None, None)])
    updates = [
        (5, 1, "Old", None, t3),
        (1, 1, "Overruled", None, NOON),
        *[(2, 1, "New", None, NOON)] * 2,
        (3, 1, "New", None, t2),
        (6, 2, None, None, t1),
        (7, 3, None, None, t1),
    ]
    add_file(tmp_path, "movie_updates", updates)
    # Each event is (movie ID, rating, seconds after noon, expected version).
    events = [
        (1, 1.0, -1, 1),
        (1, 2.0, 0, 2),
        (1, None, 25, 2),
        (1, 3.0, 29, 2),
        (1, 5.0, None, None),
        (2, 4.0, 10, None),
        (2, None, 11, 1),
        (4, 4.0, 0, None),
    ]
    feed = [
        (
            event_id,
            9,
            movie_id,
            rating,
            None if offset_seconds is None else NOON_TS + offset_seconds,
            NOON,
        )
        for event_id, (movie_id, rating, offset_seconds, _) in enumerate(events)
    ]
    add_file(tmp_path, "rating_feed", feed + feed[:2])

    expected_history = [
        (1, 1, "Old", None, None, NOON, 1, 1.0),
        (1, 2, "New", None, NOON, t3, 3, 2.5),
        (1, 3, "Old", None, t3, None, 0, None),
        (2, 1, None, None, t1, None, 1, None),
        (3, 1, None, None, None, None, 0, None),
    ]
    assert_same_rows(
        build_catalog_history(spark, tmp_path, tmp_path / "history"), expected_history
    )
    titles = {row[:2]: row[2] for row in expected_history}
    events_df = Store(spark, tmp_path / "history").current().read("events")
    expected_events = [
        (event_id, version, titles.get((movie_id, version)))
        for event_id, (movie_id, *_, version) in enumerate(events)
    ]
    assert_same_rows(events_df.select("event_id", "version", "title"), expected_events)

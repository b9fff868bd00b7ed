from datetime import timedelta
from itertools import permutations

import pytest

from halfstar.models.effects import EffectModel
from halfstar.models.incremental import add_ratings
from halfstar.models.sweep import fit_movie_user_model
from halfstar.operators.upsert import KeyedTable
from halfstar.plans import maintenance, maintenance_sql
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at_commit
from tests.tables import NOON, add_file

VERSIONED_SCHEMA = "key bigint, version bigint, value string"
BATCHES = [
    [(1, 2, "newer"), (2, 0, "dated"), (4, 1, "first")],
    [(1, 0, "late"), (4, 2, None)],
]


@pytest.mark.parametrize("batches", list(permutations(BATCHES)))
def test_merge_is_idempotent_and_order_independent(spark, table, batches):
    keyed_table = KeyedTable(Store(spark), ["key"], ["version"])
    keyed_table.create_if_missing(
        table([(1, 1, "old"), (2, None, "undated"), (3, 1, "alone")], VERSIONED_SCHEMA)
    )
    for batch in [*batches, batches[0]]:
        keyed_table.merge(table(batch, VERSIONED_SCHEMA))

    expected = [(1, 2, "newer"), (2, 0, "dated"), (3, 1, "alone"), (4, 2, None)]
    assert_same_rows(keyed_table.read(), expected)
    keyed_table.compact()
    assert_same_rows(keyed_table.store.current().read("rows"), expected)


def test_interrupted_merge_leaves_table_consistent_and_can_be_rerun(
    spark, odd_dir, tmp_path
):
    with stopped_at_commit(3):
        maintenance.merge_rating_feed(spark, odd_dir, tmp_path)
    key_cols = ["user_id", "movie_id"]
    stored_df = KeyedTable(Store(spark, tmp_path), key_cols, ["ts", "event_id"]).read()
    history_df = read_table(spark, odd_dir, "ratings").dropna(subset="rating")
    assert history_df.join(stored_df, key_cols, "left_anti").isEmpty()
    assert stored_df.groupBy(key_cols).count().filter("count > 1").isEmpty()

    merged_df = maintenance.merge_rating_feed(spark, odd_dir, tmp_path)
    assert_matches_sql(merged_df, maintenance_sql.CURRENT_RATINGS_SQL, odd_dir)
    n_versions = Store(spark, tmp_path).current().number
    maintenance.merge_rating_feed(spark, odd_dir, tmp_path)
    assert Store(spark, tmp_path).current().number == n_versions


def test_catalog_upsert_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        catalog = maintenance.upsert_movie_catalog(spark, odd_dir, tmp_path)
    assert_matches_sql(catalog, maintenance_sql.REVISED_CATALOG_SQL, odd_dir)


def test_interrupted_refresh_resumes_and_applies_each_month_once(
    spark, odd_dir, tmp_path
):
    with stopped_at_commit(3):
        maintenance.refresh_effects_incrementally(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert list(store.current().notes["months"]) == ["2024-01"]

    for _ in range(2):
        effects = maintenance.refresh_effects_incrementally(spark, odd_dir, tmp_path)
    assert store.current().number == 4
    assert list(store.current().notes["months"]) == ["2024-01", "2024-02", "2024-03"]
    assert_matches_sql(effects, maintenance_sql.REFRESHED_EFFECTS_SQL, odd_dir)

    initial_model = fit_movie_user_model(read_table(spark, odd_dir, "ratings"))
    assert_same_rows(
        EffectModel.load(store.version(1)).effect_rows(), initial_model.effect_rows()
    )


def test_next_refresh_completes_partial_month(spark, tmp_path):
    add_file(tmp_path, "ratings", [(1, 1, 3.0, 0)])
    first_event = (1, 1, 2, 5.0, 0, NOON)
    second_event = (2, 2, 2, 1.0, 0, NOON.replace(microsecond=1))
    for batch in ([first_event], [first_event, second_event]):
        add_file(tmp_path, "rating_feed", batch)
        effects = maintenance.refresh_effects_incrementally(
            spark, tmp_path, tmp_path / "model"
        )
    expected_counts = [("movie", 1, 1), ("movie", 2, 2), ("user", 1, 2), ("user", 2, 1)]
    assert_same_rows(effects.drop("effect"), expected_counts)


def test_late_events_are_applied_once_regardless_of_arrival_time(spark, tmp_path):
    for name in ("holdout_ratings", "movies"):
        add_file(tmp_path, name, [])
    add_file(tmp_path, "ratings", [(1, 1, 3.0, 0)])
    first_event = (1, 1, 2, 5.0, 0, NOON)
    arrival_times = [
        NOON,
        NOON - timedelta(hours=1),
        NOON - timedelta(90),
        NOON + timedelta(1),
    ]
    late_events = [
        (i, i % 3, i % 2, i / 2, 0, arrival)
        for i, arrival in enumerate(arrival_times, 2)
    ]
    for batch in (
        [first_event],
        [first_event, *late_events, late_events[0]],
        late_events,
    ):
        add_file(tmp_path, "rating_feed", batch)
        effects = maintenance.refresh_effects_incrementally(
            spark, tmp_path, tmp_path / "model"
        )
        assert_matches_sql(effects, maintenance_sql.REFRESHED_EFFECTS_SQL, tmp_path)
    assert Store(spark, tmp_path / "model").current().notes["n"] == 6


def test_add_ratings_rejects_penalty_change(spark, table):
    store = Store(spark)
    ratings = table([(1, 1, 3.0, 0)], "ratings")
    add_ratings(store, ratings, penalty=1.0)
    with pytest.raises(ValueError, match="penalties"):
        add_ratings(store, ratings, penalty=2.0)

from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.scratch import (
    discard,
    is_broadcastable,
    materialize,
    ensure_size_stats,
    get_checkpoint_dir,
)
from halfstar.sources.store import Store
from tests.compare import assert_same_rows
from tests.faults import stopped_at_commit


def test_publish_overwrites_appends_and_retains_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(1)
    store.publish({"swapped": df, "kept": df}, {"grown": df}, {"a": 1, "b": 1})
    store.publish({"swapped": spark.range(5, 6)}, {"grown": df}, {"b": 2})

    version = Store(spark, tmp_path).current()
    assert version.notes == {"a": 1, "b": 2}
    assert_same_rows(version.read("swapped"), [[5]])
    assert_same_rows(version.read("kept"), [[0]])
    assert_same_rows(version.read("grown"), [[0], [0]])
    assert_same_rows(store.version(1).read("swapped"), [[0]])


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.store._MERGE_FACTOR", 3)
    store = Store(spark, tmp_path)
    for i in range(20):
        df = spark.range(i, i + 1, 1, 1)
        version = store.publish(append={"grown": df}, cluster_by={"grown": "id"})
        assert len(version.paths("grown")) <= 5
    assert_same_rows(version.read("grown"), spark.range(20))
    assert_same_rows(store.version(8).read("grown"), spark.range(8))


def test_current_returns_latest_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.current()
    for version_number in range(1, 19):
        store.publish(notes={"number": version_number})
        assert (
            store.current().number == store.current().notes["number"] == version_number
        )


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish({"a": spark.range(1), "b": spark.range(1)})

    with stopped_at_commit(1):
        store.publish({"a": spark.range(2)})
    with pytest.raises(Exception, match="broken row"):
        store.publish(
            {
                "a": spark.range(3),
                "b": spark.range(1).filter("raise_error('broken row')"),
            }
        )
    with pytest.raises(ZeroDivisionError):
        store.publish({"a": spark.range(4)}, check=lambda version: 1 / 0)

    assert store.current().read("a").count() == 1
    assert store.publish({"a": spark.range(5)}).number == 2


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError):
        store.publish(
            notes={"by": "slow"}, check=lambda _: store.publish(notes={"by": "quick"})
        )
    assert store.current().notes == {"by": "quick"}


def test_discard_removes_only_scratch_tables_in_checkpoint_dir(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    stored_df = Store(spark, tmp_path).publish({"a": scratch_df}).read("a")

    discard(scratch_df, stored_df)
    assert not scratch_file.exists()
    assert stored_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_size_stats_make_small_aggregate_broadcastable(spark):
    distinct_keys = spark.range(3_000_000).selectExpr("id % 5 AS key").distinct()
    assert not is_broadcastable(distinct_keys)
    assert is_broadcastable(ensure_size_stats(distinct_keys))

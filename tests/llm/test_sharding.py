import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    assign_slots,
    write_shards,
)
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS

N_ROWS = 40_000


def get_shard_assignments(spark, layout):
    assignments = (
        assign_shards(spark.range(N_ROWS), layout, key="id").toArrow().sort_by("id")
    )
    return list(
        zip(*(assignments[level].to_pylist() for level in ("region", "rack", "shard")))
    )


def assert_shares_follow_weights(assignments, layout):
    active_weights = {leaf[:3]: leaf.weight for leaf in layout if not leaf.vacant}
    counts = Counter(assignments)
    assert counts.keys() == active_weights.keys()
    for path, weight in active_weights.items():
        expected = N_ROWS * weight / sum(active_weights.values())
        assert abs(counts[path] - expected) < 4.5 * math.sqrt(expected)


def reference_shard_path(key, leaves, depth=0):
    """Return the key's weighted rendezvous hashing path and the score penalty from vacant leaves."""
    if depth == 3:
        return (), math.inf if leaves[0].vacant else 0.0
    scores, candidates = [], []
    for child_id in {leaf[depth] for leaf in leaves}:
        child_leaves = [leaf for leaf in leaves if leaf[depth] == child_id]
        weight = sum(leaf.weight for leaf in child_leaves)
        scores.append(
            -math.log(plain.hash_to_uniform("qii", key, depth, child_id)) / weight
        )
        path, penalty = reference_shard_path(key, child_leaves, depth + 1)
        candidates.append((scores[-1] + penalty, (child_id, *path)))
    best_score, path = min(candidates)
    return path, best_score - min(scores)


def test_shard_assignments_match_reference(documents):
    layout = [
        leaf._replace(weight=1.0 + leaf.shard % 3) for leaf in build_uniform_layout(21)
    ]
    ids = [None, -(2**63), 2**40, *range(1000)]
    sharded_df = assign_shards(documents([(doc_id, "") for doc_id in ids]), layout)
    expected = [(doc_id, *reference_shard_path(doc_id, layout)[0]) for doc_id in ids]
    assert_same_rows(sharded_df.select("doc_id", "region", "rack", "shard"), expected)


def test_overwrites_output_columns_and_preserves_others(spark, either_size):
    ids_df = spark.range(100).toDF("doc_id")
    output_columns = ["region", "rack", "shard", "slot"]
    extra_columns = ["_range", "_range_", "row", "first"]
    conflicting_df = ids_df.withColumns(
        dict.fromkeys(output_columns + extra_columns, F.lit("theirs"))
    )
    layout = build_uniform_layout(5)
    actual_df, expected_df = (
        assign_slots(assign_shards(df, layout)) for df in (conflicting_df, ids_df)
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
    assert set(actual_df.select(extra_columns).collect()) == {("theirs",) * 4}


@pytest.mark.parametrize("n_shards", [1, 4, 16, 38, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, n_shards):
    before, after = (
        get_shard_assignments(spark, build_uniform_layout(n))
        for n in (n_shards, n_shards + 1)
    )
    assert {new[2] for old, new in zip(before, after) if old != new} == {n_shards}
    assert_shares_follow_weights(before, build_uniform_layout(n_shards))
    assert_shares_follow_weights(after, build_uniform_layout(n_shards + 1))


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(spark):
    layout = [
        leaf._replace(weight=1 + leaf.shard % 3)
        for leaf in build_uniform_layout(11, 2, 2)
    ]
    reweighted_layout = [
        leaf._replace(weight=9.0) if leaf.shard == 5 else leaf for leaf in layout
    ]
    before = get_shard_assignments(spark, layout)
    after = get_shard_assignments(spark, reweighted_layout)
    assert_shares_follow_weights(after, reweighted_layout)
    for old, new in zip(before, after):
        divergence_depth = next(
            (depth for depth in range(3) if old[depth] != new[depth]), None
        )
        assert (
            divergence_depth is None
            or new[divergence_depth] == layout[5][divergence_depth]
        )


def test_slots_are_contiguous_for_edge_case_rows(documents, either_size):
    rows = [*EDGE_CASE_DOCUMENTS, *[(None, "")] * 50, *((i, "") for i in range(100))]
    slots_by_shard = defaultdict(list)
    for row in assign_slots(
        assign_shards(documents(rows), build_uniform_layout(5))
    ).collect():
        slots_by_shard[row.shard].append(
            (row.slot, -math.inf if row.doc_id is None else row.doc_id)
        )
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    for entries in slots_by_shard.values():
        slots, ids = zip(*sorted(entries))
        assert slots == tuple(range(len(entries))) and list(ids) == sorted(ids)


def test_empty_table(documents):
    assert (
        assign_slots(assign_shards(documents([]), build_uniform_layout(3))).count() == 0
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(200).toDF("doc_id"), build_uniform_layout(6))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
    assert "Exchange" not in get_executed_plan(
        sharded_df
    ) and "Python" not in get_executed_plan(sharded_df)


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, weight=0)], [Shard(0, 0, 0), Shard(1, 0, 1)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), layout, key="id")

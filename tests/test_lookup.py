import re

import pytest
from pyspark.sql import functions as F

from halfstar.operators.combine import union_tables
from halfstar.operators.lookup import (
    Lookup,
    join_many_to_many,
    lookup,
    lookup_all,
    lookup_in_slices,
)
from halfstar.scratch import materialize
from tests.compare import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are identical with key 7, a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 2) AS payload", key_expr
    )


@pytest.fixture
def labels(table):
    return table(
        [(key, f"#{key}") for key in [None, *range(900)]], "key bigint, label string"
    )


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [
        ("left", False),
        ("left", True),
        ("inner", False),
        ("left_semi", True),
        ("left_anti", False),
    ],
)
def test_salted_join_matches_unsalted_join(
    skewed, labels, nothing_is_small, how, null_safe
):
    condition = F.expr("key <=> other" if null_safe else "key = other")
    expected_df = skewed.join(
        labels.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    salted_df = lookup(skewed, labels, "key", how, null_safe)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(
        salted_df.groupBy(salted_df.columns).count(),
        expected_df.groupBy(expected_df.columns).count(),
    )


def test_hot_key_is_distributed_across_partitions(
    skewed, labels, configure, nothing_is_small
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup(skewed, labels, "key").withColumn("task", F.spark_partition_id())
    rows_per_partition = [
        row["count"]
        for row in joined_df.filter("key = 7").groupBy("task").count().collect()
    ]
    assert len(rows_per_partition) >= 4
    assert max(rows_per_partition) < sum(rows_per_partition) / 2


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, labels, configure, nothing_is_small
):
    configure("spark.sql.adaptive.enabled", "false")
    sorted_df = spark.range(0, 60_000, 1, 3).selectExpr(
        "id", "if(id < 20000, 7, id) AS key"
    )
    joined_df = lookup(sorted_df, labels, "key").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.filter("key = 7").groupBy("task").count().collect()
    ]
    assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) < 8000


def test_many_to_many_join_handles_skew_on_both_sides(spark, nothing_is_small):
    left_df = spark.range(3000).selectExpr("if(id % 3 = 0, 1, id) AS key", "id AS a")
    right_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 2, if(id % 50 = 0, 1, id)) key", "id b"
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, labels):
    plan = get_executed_plan(lookup(skewed, labels, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_small_input_prefilters_large_lookup_table_with_broadcast_semi_join(
    spark, table
):
    squares_df = spark.range(3_000_000).selectExpr(
        "nullif(id, 0) AS key", "id * id AS square"
    )
    joined_df = lookup(
        table([[3], [3], [-1], [None]], "key bigint"), squares_df, "key", null_safe=True
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi", get_executed_plan(joined_df))
    assert_same_rows(joined_df, [(3, 9), (3, 9), (-1, None), (None, 0)])


def test_lookups_on_same_join_key_shuffle_input_once(skewed, labels, nothing_is_small):
    label_lengths_df = labels.selectExpr("key", "length(label) AS size")
    joined_df = lookup_all(
        skewed, [Lookup(labels, "key"), Lookup(label_lengths_df, "key")]
    )
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_union_of_lookup_slices_matches_left_join(skewed, labels, configure, key_type):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    materialized_df = materialize(labels.withColumn("key", F.col("key").cast(key_type)))
    slices = lookup_in_slices(skewed, materialized_df, "key")
    assert len(slices) == 4
    assert not any(
        "hashpartitioning" in get_executed_plan(slice_df) for slice_df in slices
    )
    expected_df = skewed.join(labels, "key", "left").select("payload", "key", "label")
    assert_same_rows(union_tables(slices), expected_df)

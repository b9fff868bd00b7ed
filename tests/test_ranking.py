import random
from itertools import accumulate

from pyspark.sql import functions as F

from halfstar.operators import ranking
from tests.compare import assert_same_rows, get_executed_plan


def test_top_k_includes_ties_at_cutoff(table):
    counts = table(
        [("a", 5), ("b", 3), (None, 3), ("d", 3), ("e", 1)], "name string, n bigint"
    )
    assert_same_rows(
        ranking.top_k_with_ties(counts, "n", 2),
        [("a", 5, 1), ("b", 3, 2), (None, 3, 2), ("d", 3, 2)],
    )
    assert (
        ranking.top_k_with_ties(counts, "n", 9).filter("name = 'e'").first().place == 5
    )


def test_running_total_matches_sequential_sum(table, either_size):
    rows = [(key, key % 7) for key in random.Random(1).sample(range(10_000), 2000)]
    totals = ranking.running_total(
        table(rows, "key bigint, w bigint"), [F.desc("key")], "w", "sum"
    )
    rows.sort(reverse=True)
    assert_same_rows(
        totals,
        [(*row, total) for row, total in zip(rows, accumulate(w for _, w in rows))],
    )


def test_row_numbering_uses_multiple_partitions_for_large_table(
    spark, nothing_is_small
):
    df = spark.range(600_000).selectExpr("id", "xxhash64(id) AS padding")
    numbered_df = ranking.with_row_number(df, ["id"], "number")
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("number != id + 1").isEmpty()


def test_order_statistics_count_repeated_values(table):
    counts = table([(3.0, 5), (1.0, 2), (2.0, 1)], "value double, count bigint")
    result = ranking.order_statistics(counts, ["value"], [1, 2, 3, 4, 8])
    assert [row.value for row in result] == [1.0, 1.0, 2.0, 3.0, 3.0]

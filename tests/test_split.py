import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from halfstar.operators.split import stratified_split
from halfstar.plans import splits
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import read_table_rows


def assert_is_stratified(result, rows, holdout_fraction=Fraction(1, 10)):
    rated_rows = [row for row in rows if row[2] is not None]
    bin_edges = np.unique(
        np.quantile([row[2] for row in rated_rows], [0, 0.25, 0.5, 0.75, 1])
    )
    expected = [(*row, int(sum(bin_edges[1:] < row[2]))) for row in rated_rows]
    result = collect_sorted_rows(result)
    assert_same_rows([row[:5] for row in result], expected)

    holdout_sizes = {
        s: math.ceil(n * holdout_fraction)
        for s, n in Counter(row[4] for row in expected).items()
    }
    assert Counter(row[4] for row in result if row[5] == "holdout") == holdout_sizes


def test_each_quartile_has_expected_holdout_size(spark, odd_dir):
    assert_is_stratified(
        splits.stratified_split(spark, odd_dir), read_table_rows(odd_dir, "ratings")
    )


@pytest.mark.parametrize(
    "values", [[3.0], [3.0] * 30, [1.0, 5.0], [1.0, 2.0, 4.0, 4.5, None]]
)
def test_tiny_and_constant_inputs(table, values):
    rows = [(1, 1, value, None) for value in values]
    assert_is_stratified(stratified_split(table(rows, "ratings")), rows)


def test_continuous_values_with_custom_holdout_fraction(table, nothing_is_small):
    rng = random.Random(2)
    rows = [(i % 9, i, rng.random(), i) for i in range(3001)]
    assert_is_stratified(
        stratified_split(table(rows, "ratings"), 0.3), rows, Fraction(3, 10)
    )


def test_split_is_empty_when_all_ratings_are_null(table):
    assert stratified_split(table([(1, 1, None, 1)], "ratings")).isEmpty()


def test_split_depends_on_seed_but_not_row_order_or_partitioning(table, sample_dir):
    rows = read_table_rows(sample_dir, "ratings")
    baseline = collect_sorted_rows(stratified_split(table(rows, "ratings")))
    assert (
        collect_sorted_rows(
            stratified_split(table(rows[::-1], "ratings").repartition(5))
        )
        == baseline
    )
    assert (
        collect_sorted_rows(stratified_split(table(rows, "ratings"), seed=2))
        != baseline
    )


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    user_id_expr = "if(id < 150000, 0, id) AS user_id"
    ratings = spark.range(400_000).selectExpr(
        user_id_expr, "1L AS movie_id", "3D AS rating", "0L AS ts"
    )
    split_df = stratified_split(ratings).selectExpr("user_id = 0 AS copy", "split")
    counts = {
        (is_dup, split): n
        for is_dup, split, n in split_df.groupBy("copy", "split").count().collect()
    }
    assert counts[True, "holdout"] + counts[True, "train"] == 150_000
    assert counts[True, "holdout"] + counts[False, "holdout"] == 40_000
    assert counts[True, "holdout"] == pytest.approx(15_000, rel=0.03)

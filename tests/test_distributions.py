from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from halfstar.operators import estimates
from halfstar.operators.histogram import activity_histogram
from halfstar.operators.smoothing import fit_loess
from halfstar.plans import common_sql, evaluation, profile
from tests.compare import assert_same_rows, create_duckdb_connection
from tests.tables import read_table_rows

YEARLY_MEANS = [4, 3.5, 3.6, 3.5, 3.6, 3.6, 3.5, 3.5, 3.5, 3.4, 3.4, 3.5, 3.5, 3.5, 3.4]


@pytest.mark.parametrize(
    ("sizes", "bins"),
    [
        ([1, 2, 10, 11, 100, 1000], [0, 2, 6, 7, 13, 19]),
        ([1, 119, 14_161], [0, 9, 19]),
        ([4, 4], [0, 0]),
    ],
)
def test_histogram_bins_are_right_closed_and_complete(table, sizes, bins):
    df = table(
        [[key] for key, size in enumerate(sizes) for _ in range(size)], "key bigint"
    )
    assert_same_rows(
        activity_histogram(df, "key").select("bin", "n"),
        [(bin_index, bins.count(bin_index)) for bin_index in range(max(bins) + 1)],
    )


def test_loess_matches_weighted_polynomial_fits(table):
    x = np.arange(1995.0, 2010)
    y = np.array(YEARLY_MEANS, float)
    curve = sorted(fit_loess(table(zip(x, y), "x double, y double")).collect())
    assert [round(curve[i].fit, 6) for i in (0, -1)] == [3.842763, 3.451030]

    def compute_smoother_weights(x0):
        """Return each year's weight in the fit at ``x0``, found by fitting the unit vectors."""
        distance = np.abs(x - x0)
        weight = np.maximum(1 - (distance / np.sort(distance)[10]) ** 3, 0) ** 3
        return np.polyfit(x - x0, np.eye(len(x)), 2, w=np.sqrt(weight))[-1]

    hat_matrix = np.array([compute_smoother_weights(year) for year in x])
    variance = np.sum((y - hat_matrix @ y) ** 2) / (
        len(x) - 2 * np.trace(hat_matrix) + np.sum(hat_matrix**2)
    )
    residual_gram = (np.eye(len(x)) - hat_matrix).T @ (np.eye(len(x)) - hat_matrix)
    # Interpolate tabulated two-sided 95% critical values of Student's t by degrees of freedom.
    t_critical = np.interp(
        np.trace(residual_gram) ** 2 / np.trace(residual_gram @ residual_gram),
        [9, 10],
        [2.262, 2.228],
    )
    for point in curve:
        assert point.fit == pytest.approx(compute_smoother_weights(point.x) @ y)
        assert point.se == pytest.approx(
            np.sqrt(variance) * np.linalg.norm(compute_smoother_weights(point.x))
        )
        assert (point.high - point.fit) / point.se == pytest.approx(
            t_critical, abs=1e-3
        )
        assert point.low + point.high == pytest.approx(2 * point.fit)


def test_loess_returns_no_rows_or_null_fit_for_short_series(table):
    rows = [(f"{size} points", x, x * x) for size in (1, 4, 12) for x in range(size)]
    curves_df = fit_loess(
        table(rows, "name string, x bigint, y bigint"), ["name"], steps=5
    )
    summary_df = curves_df.groupBy("name").agg({"fit": "count"})
    assert_same_rows(summary_df, [("4 points", 0), ("12 points", 5)])
    assert curves_df.filter("abs(fit - x * x) > 1e-9").isEmpty()


def assert_is_quantile(estimate, q, values):
    assert np.mean(values < estimate - 1e-9) <= q + 0.002
    assert np.mean(values <= estimate + 1e-9) >= q - 0.002


def test_activity_quantiles_are_within_rank_tolerance(spark, odd_dir):
    ratings = read_table_rows(odd_dir, "ratings")
    result = profile.approx_activity_quantiles(spark, odd_dir).collect()
    assert len(result) == 12
    for kind, q, n_keys, n_ratings in result:
        rating_counts = np.array(
            list(Counter(row[kind == "movie"] for row in ratings).values())
        )
        assert n_keys == len(rating_counts) and n_ratings in rating_counts
        assert_is_quantile(n_ratings, q, rating_counts)


def test_error_quantiles_are_within_rank_tolerance(spark, odd_dir):
    query = f"""WITH {common_sql.dataset_ctes()}, {common_sql.fit("movie user", 5.25)}
        SELECT abs(rating - prediction) FROM {common_sql.predict("validation", "movie user")}"""
    errors = np.ravel(create_duckdb_connection(odd_dir).sql(query).fetchall())
    result = evaluation.approx_error_quantiles(spark, odd_dir).collect()
    assert len(result) == 5
    for q, n, abs_error in result:
        assert n == len(errors)
        assert_is_quantile(abs_error, q, errors)


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir, empty_dir):
    pairs_by_period = defaultdict(list)
    for user, movie, _, ts in read_table_rows(odd_dir, "ratings"):
        if ts is not None:
            for period in (datetime.fromtimestamp(ts, timezone.utc).year, None):
                pairs_by_period[period].append((user, movie))
    expected = [
        (year, len(pairs), *(len(set(ids)) for ids in zip(*pairs)))
        for year, pairs in pairs_by_period.items()
    ]
    assert_same_rows(profile.approx_distinct_audience(spark, odd_dir), expected)
    assert_same_rows(
        profile.approx_distinct_audience(spark, empty_dir), [(None, 0, 0, 0)]
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "id AS user_id", "id % 70000 AS movie_id", "0L AS ts"
    )
    counts_df = estimates.estimate_distinct_counts(ratings_df).drop("n")
    counts_with_duplicates_df = estimates.estimate_distinct_counts(
        ratings_df.union(ratings_df).repartition(3)
    ).drop("n")
    assert_same_rows(counts_df, counts_with_duplicates_df)
    for _, n_users, n_movies in counts_df.collect():
        assert (n_users, n_movies) == pytest.approx((300_000, 70_000), rel=0.03)

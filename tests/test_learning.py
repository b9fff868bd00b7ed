"""Tests for the holdout accuracy and invariants of learned models."""

import numpy as np
import pandas as pd
import pytest
from halfstar.models.prior import fit_movie_prior
from halfstar.models.ridge import fit_ridge
from halfstar.models.segments import segment_users
from halfstar.sources.tables import read_table
from tests.compare import assert_same_rows


def test_ridge_weights_match_closed_form_solution(spark, nothing_is_small):
    groups = [
        (["a"], 3, 4.0),
        (["a", "b"], 2, -1.0),
        (["b", "c"], 5, 2.5),
        (["a", "c"], 1, 0.0),
    ]
    groups_df = spark.createDataFrame(
        groups, "features array<string>, n bigint, total double"
    )
    x = np.array(
        [[name in features for name in "abc"] for features, _, _ in groups], float
    )
    n, totals = np.array([group[1:] for group in groups]).T
    expected_weights = np.linalg.solve(x.T * n @ x + 0.5 * np.eye(3), x.T @ totals)
    assert_same_rows(
        fit_ridge(groups_df, 0.5, tolerance=1e-9), zip("abc", expected_weights.tolist())
    )


def test_tag_and_year_features_do_not_collide(table):
    rows = [(i, None, f"tag{i}") for i in range(5000)]
    rows += [(5000 + year, f"({1900 + year})", None) for year in range(100)]
    movies_df = table(rows, "movies")
    means_df = movies_df.selectExpr(
        "movie_id", "2D + 2 * (movie_id % 2) AS mean_rating"
    )
    priors_df = fit_movie_prior(means_df, movies_df, penalty=1.0).predict(movies_df)
    assert_same_rows(
        priors_df.drop("title", "genres"), [(i, 2.5 + i % 2) for i, _, _ in rows]
    )


@pytest.mark.parametrize(
    ("means", "expected"), [([], 2.75), ([(1, 4.0)], 4.0), ([(1, 10.0)], 5.0)]
)
def test_prior_handles_missing_tags_and_sparse_ratings(table, means, expected):
    movies_df = table([(1, "a (1999)", "Drama"), (2, None, None)], "movies")
    prior = fit_movie_prior(
        table(means, "movie_id bigint, mean_rating double"), movies_df
    )
    assert_same_rows(prior.predict(movies_df).select("prior_rating"), [[expected]] * 2)


def test_handles_fewer_distinct_profiles_than_segments(spark):
    profiles_df = spark.range(30).selectExpr(
        "id AS user_id", "array(double(id % 3)) AS profile"
    )
    segments_df = segment_users(profiles_df).select("user_id", "segment")
    assert_same_rows(segments_df, [(user, user % 3) for user in range(30)])

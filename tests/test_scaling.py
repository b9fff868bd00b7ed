"""Tests for shuffle volume per rating when tables exceed Spark's auto-broadcast threshold."""

import numpy as np
import pytest

from halfstar.functions.catalog import genre_tags
from halfstar.models.joint import fit_jointly
from halfstar.models.sweep import Sweep
from halfstar.models.terms import FINAL_TERMS, MOVIE_USER, ModelSpec
from halfstar.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    streams,
    streams_sql,
)
from halfstar.scratch import materialize
from halfstar.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import recorded
from tests.tables import add_file, read_table_rows

N_RATINGS = 100_000


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Generate synthetic ratings and movies, skewed so one user has about 10% of the ratings."""
    directory = tmp_path_factory.mktemp("grown")
    rng = np.random.default_rng(1)
    for name, n in {"ratings": N_RATINGS, "holdout_ratings": 2000}.items():
        user_ids = rng.integers(1, 3000, n) * (rng.random(n) > 0.1)
        ratings = rng.integers(1, 11, n) / 2
        timestamps = rng.integers(10**9, 11 * 10**8, n)
        columns = user_ids, rng.integers(0, 2000, n), ratings, timestamps
        add_file(directory, name, list(zip(*(column.tolist() for column in columns))))
    movies = [
        (i, f"Movie ({1950 + i % 7})", f"Tag{i % 3}|Tag{i % 5}") for i in range(1990)
    ]
    add_file(directory, "movies", movies)
    for name in ("rating_feed", "movie_updates", "score_requests"):
        add_file(directory, name, read_table_rows(sample_dir, name))
    return str(directory)


@pytest.fixture
def costs_of(spark, data_dir, tmp_path):
    """Provide a function that runs a job, checks it against reference SQL and returns its metrics."""

    def run_job(job, sql):
        with recorded(spark, tmp_path) as metrics:
            result = materialize(job(spark, data_dir))
        assert_matches_sql(result, sql, data_dir)
        return metrics

    return run_job


def test_point_in_time_features_shuffle_ratings_at_most_three_times(costs_of):
    metrics = costs_of(features.point_in_time_features, features_sql.PAST_FEATURES_SQL)
    assert metrics.shuffled_rows < 4 * N_RATINGS


def test_ablation_does_not_shuffle_ratings(costs_of):
    metrics = costs_of(evaluation.effect_ablation, evaluation_sql.ABLATION_SQL)
    assert metrics.shuffled_rows < N_RATINGS


def test_ablation_does_not_shuffle_ratings_when_effects_are_broadcast_in_slices(
    costs_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    metrics = costs_of(evaluation.effect_ablation, evaluation_sql.ABLATION_SQL)
    # Tables fit the broadcast threshold once sliced, so only aggregates and holdout rows are shuffled.
    assert 0.3 * N_RATINGS < metrics.shuffled_rows < 1.5 * N_RATINGS
    assert metrics.shuffles_of(0.1 * N_RATINGS) == 0


def test_ablation_shuffles_ratings_when_effects_need_too_many_slices(
    costs_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "512")
    metrics = costs_of(evaluation.effect_ablation, evaluation_sql.ABLATION_SQL)
    assert metrics.shuffles_of(N_RATINGS) == 3


@pytest.mark.parametrize("threshold", ["32k", "4k"])
def test_joint_fit_shuffles_ratings_once_per_term(
    spark, data_dir, tmp_path, configure, threshold
):
    train = read_table(spark, data_dir, "ratings")
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    with recorded(spark, tmp_path) as metrics:
        fit = fit_jointly(train, MOVIE_USER, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(
        fit.model.effect_rows(), fit_jointly(train, MOVIE_USER, 5).model.effect_rows()
    )
    assert fit.iterations > 1 and metrics.shuffles_of(N_RATINGS) == 2


def test_retraining_does_not_shuffle_ratings(costs_of):
    metrics = costs_of(maintenance.retrain_and_promote, maintenance_sql.PROMOTION_SQL)
    assert metrics.shuffled_rows < N_RATINGS


def test_predictions_do_not_shuffle_training_ratings(costs_of):
    metrics = costs_of(
        evaluation.predict_ratings, evaluation_sql.HOLDOUT_PREDICTIONS_SQL
    )
    assert metrics.shuffled_rows < N_RATINGS


def test_model_gains_do_not_shuffle_training_ratings(costs_of):
    metrics = costs_of(
        evaluation.model_gain_significance, evaluation_sql.STEPWISE_GAINS_SQL
    )
    assert metrics.shuffled_rows < N_RATINGS


def test_daily_errors_do_not_shuffle_training_ratings(costs_of):
    metrics = costs_of(streams.stream_model_error, streams_sql.DAILY_ERRORS_SQL)
    assert metrics.shuffled_rows < N_RATINGS


def test_errors_by_genre_do_not_shuffle_training_ratings(costs_of):
    metrics = costs_of(evaluation.error_by_genre, evaluation_sql.ERROR_BY_GENRE_SQL)
    assert metrics.shuffled_rows < N_RATINGS


def test_sliced_fit_matches_single_pass_fit(spark, data_dir, configure):
    null_key_exprs = (
        "nullif(user_id, 5) user_id",
        "nullif(movie_id, 5) movie_id",
        "rating",
        "ts",
    )
    train = read_table(spark, data_dir, "ratings").selectExpr(*null_key_exprs)
    movies = read_table(spark, data_dir, "movies")
    specs = [ModelSpec.of(FINAL_TERMS, penalty) for penalty in (0, 5)]
    single_pass = Sweep(train, specs, movies)
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    sliced = Sweep(train, specs, movies)
    for spec in specs:
        assert_same_rows(
            sliced.model(spec).effect_rows(), single_pass.model(spec).effect_rows()
        )

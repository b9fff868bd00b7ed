"""Tests for additive models, using eight ratings whose effects can be computed by hand."""

import pytest

from halfstar.models import tuning
from halfstar.models.effects import EffectModel
from halfstar.models.sweep import Sweep, fit_model
from halfstar.models.terms import (
    FINAL_TERMS,
    GENRES,
    MOVIE,
    MOVIE_USER,
    USER,
    YEAR,
    ModelSpec,
)
from halfstar.operators import grouping
from halfstar.plans import splits
from halfstar.plans.tuning import nested_leaderboard, tune_penalty_per_effect
from halfstar.sources.store import Store
from tests.brute_force import compute_sequential_fit_rmse, load_model_frames
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import stopped_at_commit
from tests.tables import add_file, read_table_rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def movies(table):
    rows = [
        (1, "a (1995)", "A"),
        (2, "b (1995)", "B"),
        (3, "c (1968)", "B"),
        (4, "d (1968)", "C"),
    ]
    return table(rows, "movies")


@pytest.fixture(scope="module")
def train(table):
    ratings_by_user = {
        1: {1: 5.0, 2: 4.0, 3: 3.5},
        2: {1: 4.0, 3: 2.0, 4: 1.0},
        3: {2: 3.0, 4: 1.5},
    }
    return table(
        [
            (u, m, r)
            for u, ratings in ratings_by_user.items()
            for m, r in ratings.items()
        ],
        RATINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def holdout(table):
    return table(
        [(1, 4, 3.0), (2, 2, 2.5), (3, 1, 4.5), (9, 1, 1.0), (1, 1, None)],
        RATINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(train, movies):
    return fit_model(train, FINAL_TERMS, 2, movies)


def test_effects_are_regularized_residual_means(model):
    expected = {
        MOVIE: {1: 3 / 4, 2: 1 / 4, 3: -1 / 8, 4: -7 / 8},
        USER: {1: 21 / 40, 2: -7 / 20, 3: -7 / 32},
        GENRES: {"A": 53 / 160, "B": -37 / 960, "C": -189 / 640},
        YEAR: {1968: -901 / 5760, 1995: 7 / 45},
    }
    assert (model.n, model.mean) == (8, 3.0)
    for term, effects in expected.items():
        assert_same_rows(model.tables[term].drop("n"), effects.items())


def test_single_sweep_scores_mixed_term_orders_and_penalties(train, holdout, movies):
    expected_rmse = {
        (): (0.912871, 0.912871),
        (MOVIE,): (1.163687, 0.793857),
        (MOVIE, USER): (0.736373, 0.637959),
        (MOVIE, USER, YEAR): (0.649157, 0.663389),
        (MOVIE, USER, GENRES, YEAR): (0.515835, 0.617078),
        (MOVIE, USER, YEAR, GENRES): (0.519582, 0.645980),
    }
    specs = [
        ModelSpec.of(terms, penalty) for terms in expected_rmse for penalty in (0, 2)
    ]
    expected_rows = [
        (i, rmse, 3) for i, rmse in enumerate(sum(expected_rmse.values(), ()))
    ]
    assert_same_rows(
        Sweep(train, specs, movies).errors(holdout), expected_rows, tolerance=1e-6
    )


def test_tuning_returns_model_fitted_with_best_penalty(train, holdout, movies):
    tuned_model = tuning.tune_model(train, holdout, [MOVIE, GENRES], [2, 0], movies)
    assert tuned_model.recipe.penalties == (2, 2)
    refitted_model = fit_model(train, [MOVIE, GENRES], 2, movies)
    assert_same_rows(
        tuned_model.predict(holdout, movies), refitted_model.predict(holdout, movies)
    )


def test_colocating_rows_before_aggregation_preserves_results(
    train, holdout, monkeypatch
):
    grid = [0, 1, 2, 3, 4]
    expected_df = tuning.error_curve(train, holdout, MOVIE_USER, grid)
    monkeypatch.setattr(grouping, "_GATHER_FROM_ROWS", 0)
    assert_same_rows(tuning.error_curve(train, holdout, MOVIE_USER, grid), expected_df)


def test_larger_grid_triggers_no_extra_spark_jobs(spark, train, holdout):
    sc = spark.sparkContext
    for size in (2, 30):
        sc.setJobGroup(f"grid of {size}", "")
        tuning.error_curve(train, holdout, MOVIE_USER, range(size)).collect()
    sc.setJobGroup("", "")
    small_grid_jobs, large_grid_jobs = (
        sc.statusTracker().getJobIdsForGroup(f"grid of {n}") for n in (2, 30)
    )
    assert 0 < len(large_grid_jobs) <= len(small_grid_jobs)


def test_unseen_user_has_only_fallback_prediction(model, holdout, movies):
    row = model.predict(holdout, movies).filter("user_id = 9").first()
    assert row.prediction is None
    assert row.fallback_prediction == pytest.approx(3 + 3 / 4 + 53 / 160 + 7 / 45)


def test_leaderboard_breaks_ties_by_lowest_penalty_and_skips_null_rmse(table):
    rows = [("a", 1.0, None), ("a", 3.0, 0.5), ("a", 2.0, 0.5)]
    rows += [("b", 1.0, None), ("c", 0.0, 0.864899)]
    assert_same_rows(
        tuning.leaderboard(table(rows, "model string, penalty double, rmse double")),
        [("a", 2.0, 0.5, True), ("b", None, None, None), ("c", 0.0, 0.8649, True)],
    )


def test_rejects_invalid_model_specs(train):
    with pytest.raises(ValueError, match="negative"):
        ModelSpec.of(MOVIE_USER, -1)
    with pytest.raises(ValueError, match="movies table"):
        fit_model(train, [GENRES], 1)


def test_interrupted_save_preserves_previous_model(spark, model, train, tmp_path):
    store = Store(spark, tmp_path)
    model.save(store)
    with stopped_at_commit(1):
        fit_model(train, [MOVIE], 9).save(store)

    loaded_model = EffectModel.load(store.current())
    assert (loaded_model.recipe, loaded_model.mean) == (model.recipe, model.mean)
    assert_same_rows(loaded_model.effect_rows(), model.effect_rows())


def test_nested_tuning_selects_penalty_on_inner_split_only(spark, odd_dir, tmp_path):
    split_rows = collect_sorted_rows(splits.stratified_split(spark, odd_dir))
    for table_name, split_name in [
        ("ratings", "train"),
        ("holdout_ratings", "holdout"),
    ]:
        add_file(
            tmp_path,
            table_name,
            [row[:4] for row in split_rows if row[5] == split_name],
        )
    add_file(tmp_path, "movies", read_table_rows(odd_dir, "movies"))
    inner_split = load_model_frames(tmp_path)
    outer_split = load_model_frames(odd_dir)

    expected = []
    for terms, grid in tuning.STUDY_GRIDS.items():
        names = [term.name for term in terms]
        inner_rmse, penalty = min(
            (compute_sequential_fit_rmse(*inner_split, dict.fromkeys(names, p)), p)
            for p in grid
        )
        outer_rmse = compute_sequential_fit_rmse(
            *outer_split, dict.fromkeys(names, penalty)
        )
        expected.append(
            (
                "_".join(names) or "mean",
                penalty,
                inner_rmse,
                outer_rmse,
                len(outer_split[1]),
            )
        )
    assert_same_rows(nested_leaderboard(spark, odd_dir), expected)


def test_tuned_penalties_are_coordinate_wise_optimal(spark, odd_dir):
    result = tune_penalty_per_effect(spark, odd_dir).collect()
    best_penalties = {row.term: row.penalty for row in result}
    frames = load_model_frames(odd_dir)
    assert result[0].rmse == pytest.approx(
        compute_sequential_fit_rmse(*frames, best_penalties), abs=1e-10
    )
    for term in best_penalties:
        for penalty in tuning.POWERS_OF_TWO:
            assert (
                compute_sequential_fit_rmse(*frames, {**best_penalties, term: penalty})
                > result[0].rmse - 1e-6
            )

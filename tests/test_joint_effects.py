"""Tests comparing the joint fit with a direct solution of the normal equations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.joint import fit_jointly
from halfstar.models.terms import MOVIE_USER
from halfstar.plans import fitting
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table
from tests.brute_force import load_model_frames


def solve_ridge_regression(data_dir, terms, penalty):
    """Return the design matrix, ratings, optimal effects and ridge objective function."""
    train_df, _ = load_model_frames(data_dir)
    design_matrix = pd.get_dummies(train_df[terms].astype(str), dtype=float)
    x = design_matrix.to_numpy()
    y = (train_df.rating - train_df.rating.mean()).to_numpy()
    optimal_effects = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)
    return (
        design_matrix,
        train_df.rating,
        optimal_effects,
        lambda b: np.sum((y - x @ b) ** 2) + penalty * b @ b,
    )


def test_movie_and_user_effects_minimize_objective(spark, odd_dir, tmp_path):
    design_matrix, ratings, optimal_effects, objective = solve_ridge_regression(
        odd_dir, ["movie", "user"], 5.25
    )
    result = fitting.joint_effects_movie_user(spark, odd_dir, tmp_path).collect()
    rows_by_feature = {f"{row.term}_{row.id}": row for row in result}

    assert {
        name: row.n for name, row in rows_by_feature.items()
    } == design_matrix.sum().to_dict()
    adjusted_means = [rows_by_feature[name].adjusted_mean for name in design_matrix]
    assert adjusted_means == pytest.approx(ratings.mean() + optimal_effects, rel=2e-4)
    report = Store(spark, tmp_path).current().read("fit_report").first()
    assert report.objective == pytest.approx(objective(optimal_effects))


def test_four_term_objective_is_near_optimal(spark, odd_dir, tmp_path, either_size):
    key_columns = {
        "movie": "movie_id",
        "user": "user_id",
        "genres": "genres",
        "year": "year_released",
    }
    design_matrix, _, optimal_effects, objective = solve_ridge_regression(
        odd_dir, list(key_columns), 4.9
    )
    result = fitting.joint_effects_full(spark, odd_dir, tmp_path).collect()
    rows_by_feature = {
        f"{row.term}_{row[key_columns[row.term]]}": row for row in result
    }

    assert {
        name: row.n for name, row in rows_by_feature.items()
    } == design_matrix.sum().to_dict()
    actual_objective = objective(
        np.array([rows_by_feature[name].effect for name in design_matrix])
    )
    assert actual_objective <= 1.001 * objective(optimal_effects)
    report = Store(spark, tmp_path).current().read("fit_report").first()
    assert report.objective == pytest.approx(actual_objective)


def test_raises_if_fit_does_not_converge(spark, sample_dir):
    with pytest.raises(ArithmeticError, match="converged"):
        fit_jointly(
            read_table(spark, sample_dir, "ratings"), MOVIE_USER, 5, max_iterations=1
        )


@pytest.mark.parametrize("rows", [[], [(1, 1, 3.0, 0), (2, 1, 3.0, 0)]])
def test_effects_are_zero_for_empty_or_constant_ratings(table, rows):
    fit = fit_jointly(table(rows, "ratings"), MOVIE_USER, 5)
    assert fit.objective == 0
    assert fit.model.effect_rows().where("effect IS NULL OR effect != 0").isEmpty()

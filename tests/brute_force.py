"""In-memory reference implementations of the models, written for readability."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from halfstar.plans.common_sql import dataset_ctes
from tests.compare import create_duckdb_connection


def load_model_frames(data_dir: str) -> list[pd.DataFrame]:
    """Load the training and validation ratings with one column per model term.

    Null genres and years are replaced with the string 'None'.
    """
    columns = """movie_id AS movie, user_id AS user, rating,
        coalesce(genres, 'None') AS genres, coalesce(year_released::VARCHAR, 'None') AS year"""
    connection = create_duckdb_connection(data_dir)
    return [
        connection.sql(f"WITH {dataset_ctes()} SELECT {columns} FROM {split}").df()
        for split in ("train", "validation")
    ]


def compute_sequential_fit_rmse(
    train: pd.DataFrame, test: pd.DataFrame, penalties: Mapping[str, float]
) -> float:
    """Fit the terms sequentially on ``train`` and return the RMSE on ``test``."""
    residuals = train.rating - train.rating.mean()
    errors = test.rating - train.rating.mean()
    for term, penalty in penalties.items():
        groups = residuals.groupby(train[term])
        effects = groups.sum() / (groups.size() + penalty)
        residuals = residuals - train[term].map(effects)
        errors = errors - test[term].map(effects)
    return float(np.sqrt(np.mean(errors**2)))

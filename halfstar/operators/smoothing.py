"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) for aggregated series."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors can run the UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fraction of points used in each local fit, and the size of the evaluation grid.
LOESS_SPAN = 0.75
GRID_POINTS = 80
CONFIDENCE_LEVEL = 0.95

_N_COEFFICIENTS = 3
_MIN_DEGREES_OF_FREEDOM = 1e-9


def fit_loess(
    points_df: DataFrame,
    series_keys: Sequence[str] = (),
    min_points: int = 2,
    standard_errors: bool = True,
    span: float = LOESS_SPAN,
    steps: int = GRID_POINTS,
) -> DataFrame:
    """Fit a LOESS curve to each series of ``x``, ``y`` points and evaluate it on a uniform grid.

    Returns ``step``, ``x``, ``fit`` and, with ``standard_errors``, ``se`` and the 95% confidence
    bounds ``low`` and ``high``. The fit is null where fewer than three points have nonzero weight.
    Each series is fitted in a single task, so it should be an aggregate whose length doesn't grow
    with the data, such as one point per calendar month.
    """

    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        curve = _fit_curve(
            pdf["x"].to_numpy(), pdf["y"].to_numpy(), span, steps, standard_errors
        )
        labeled = curve.assign(**{name: pdf[name].iloc[0] for name in series_keys})
        return labeled if len(pdf) >= min_points else labeled[:0]

    key_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in points_df.dtypes if name in series_keys
    )
    schema = (
        f"{key_ddl}step int, x double, fit double, se double, low double, high double"
    )
    numeric_df = points_df.select(
        *series_keys, F.col("x").cast("double"), F.col("y").cast("double")
    )
    curves_df = numeric_df.groupBy(*series_keys).applyInPandas(fit_series, schema)
    return curves_df if standard_errors else curves_df.drop("se", "low", "high")


def _smoother_matrix(x: np.ndarray, x_eval: np.ndarray, span: float) -> np.ndarray:
    """Return the matrix whose row i weights ``y`` for the fit at ``x_eval[i]``; NaN if unsolvable."""
    smoother = np.full((len(x_eval), len(x)), np.nan)
    offsets = x - x_eval[:, None]
    bandwidth = np.sort(np.abs(offsets), axis=1)[:, [max(int(span * len(x)), 1) - 1]]
    solvable = (np.abs(offsets) < bandwidth).sum(axis=1) >= _N_COEFFICIENTS

    scaled = offsets[solvable] / bandwidth[solvable]
    sqrt_weights = np.sqrt(np.maximum(1 - np.abs(scaled) ** 3, 0) ** 3)
    design = np.stack(
        [sqrt_weights * scaled**power for power in range(_N_COEFFICIENTS)], axis=2
    )
    smoother[solvable] = np.linalg.pinv(design)[:, 0] * sqrt_weights
    return smoother


def _fit_curve(
    x: np.ndarray, y: np.ndarray, span: float, steps: int, with_se: bool
) -> pd.DataFrame:
    x_eval = np.linspace(x.min(), x.max(), steps)
    smoother = _smoother_matrix(x, x_eval, span)
    variance = t_critical = np.nan
    if with_se:
        residual_matrix = np.eye(len(x)) - _smoother_matrix(x, x, span)
        dof = np.sum(residual_matrix**2)
        if dof >= _MIN_DEGREES_OF_FREEDOM:
            variance = np.sum((residual_matrix @ y) ** 2) / dof
            t_critical = _t_critical_value(
                dof**2 / np.sum((residual_matrix.T @ residual_matrix) ** 2)
            )
    se = np.sqrt(variance * np.sum(smoother**2, axis=1))
    fit = smoother @ y
    curve = pd.DataFrame(
        {"step": range(1, steps + 1), "x": x_eval, "fit": fit, "se": se}
    )
    return curve.assign(low=fit - t_critical * se, high=fit + t_critical * se)


def _t_critical_value(dof: float) -> float:
    """Return the two-sided critical value of Student's t distribution at `CONFIDENCE_LEVEL`."""
    # Substituting t = sqrt(dof) * tan(angle) makes the density a power of cos(angle).
    angles = np.linspace(0, np.pi / 2, 20_001)
    cumulative_mass = np.cumsum(np.cos((angles[:-1] + angles[1:]) / 2) ** (dof - 1))
    return np.sqrt(dof) * np.tan(
        np.interp(CONFIDENCE_LEVEL, cumulative_mass / cumulative_mass[-1], angles[1:])
    )

"""Penalty tuning: error curves, the leaderboard and per-term search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import COARSE_GRID, FINE_GRID, TARGET_RMSE
from halfstar.functions.literals import literal_array_element
from halfstar.functions.metrics import round_rmse
from halfstar.models.effects import EffectModel
from halfstar.models.sweep import Sweep
from halfstar.models.terms import (
    FINAL_TERMS,
    MOVIE,
    MOVIE_USER,
    MOVIE_USER_YEAR,
    ModelSpec,
    Term,
    Terms,
    model_name,
)
from halfstar.operators.split import stratified_split
from halfstar.scratch import materialize

Grids = Mapping[Terms, Sequence[float]]

# The penalty grid for each of the study's five models.
STUDY_GRIDS: Grids = {
    (): (0.0,),
    (MOVIE,): COARSE_GRID,
    MOVIE_USER: COARSE_GRID,
    MOVIE_USER_YEAR: COARSE_GRID,
    FINAL_TERMS: FINE_GRID,
}

POWERS_OF_TWO = tuple(2.0**exponent for exponent in range(-1, 11))


def spec_name_at(specs: Sequence[ModelSpec], index_col: str = "recipe") -> Column:
    """Return the name of the spec at ``index_col``, by default the `Sweep.errors` index column."""
    names = list(dict.fromkeys(spec.name for spec in specs))
    return F.get(
        F.lit(names),
        literal_array_element((names.index(s.name) for s in specs), index_col, "int"),
    )


def error_curves(
    train: DataFrame,
    holdout: DataFrame,
    grids: Grids = STUDY_GRIDS,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return the validation ``rmse`` and ``n`` for each ``model`` and ``penalty`` in its grid.

    The validation set consists of the holdout rows whose user and movie appear in training.
    """
    points = [
        (terms, float(penalty)) for terms, grid in grids.items() for penalty in grid
    ]
    specs = [ModelSpec.of(*point) for point in points]
    sweep = Sweep(train, specs, movies)
    errors = materialize(sweep.errors(holdout))
    sweep.discard()
    penalty = literal_array_element((penalty for _, penalty in points), "recipe").alias(
        "penalty"
    )
    return errors.select(spec_name_at(specs).alias("model"), penalty, "rmse", "n")


def error_curve(
    train: DataFrame,
    holdout: DataFrame,
    terms: Sequence[Term],
    grid: Sequence[float] = COARSE_GRID,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return the validation ``rmse`` and ``n`` for each ``penalty`` of a single model."""
    return error_curves(train, holdout, {tuple(terms): grid}, movies).drop("model")


def best_point() -> Column:
    """Aggregate a curve to its minimum ``rmse`` and the lowest ``penalty`` that achieves it."""
    return F.expr("min(struct(rmse, penalty)) FILTER (WHERE rmse IS NOT NULL)")


def leaderboard(curves: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """Return each model's best penalty, its rounded RMSE, and whether it beats ``target``."""
    best = curves.groupBy("model").agg(best_point().alias("best"))
    return best.select(
        "model",
        "best.penalty",
        round_rmse("best.rmse").alias("rmse"),
        (F.col("best.rmse") < target).alias("meets_target"),
    )


def study_tables(
    train: DataFrame, holdout: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Build the five-model ``leaderboard`` and ``curve_<model>`` for the four penalized models."""
    curves = error_curves(train, holdout, STUDY_GRIDS, movies)
    tuned_models = [model_name(terms) for terms in STUDY_GRIDS if terms]
    tables = {
        f"curve_{name}": curves.filter(F.col("model") == name) for name in tuned_models
    }
    return {**tables, "leaderboard": leaderboard(curves)}


def nested_leaderboard(
    train: DataFrame, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the five models' holdout ``rmse`` using penalties tuned without the holdout.

    Tuning and evaluating on the same rows gives optimistically biased scores. Instead, each penalty
    is selected on an inner split of ``train``, where it achieves ``tuning_rmse``. The model is then
    refitted on all of ``train`` and scored on the holdout.
    """
    inner_split = stratified_split(train)
    inner_train = inner_split.filter("split = 'train'")
    inner_holdout = inner_split.filter("split = 'holdout'")
    curves = error_curves(inner_train, inner_holdout, STUDY_GRIDS, movies)
    best = dict(curves.groupBy("model").agg(best_point()).collect())
    points = [
        best[model_name(terms)] or (None, grid[0])
        for terms, grid in STUDY_GRIDS.items()
    ]
    tuning_rmses, penalties = zip(*points)
    specs = list(map(ModelSpec.of, STUDY_GRIDS, penalties))
    scores = Sweep(train, specs, movies).errors(holdout)
    return scores.select(
        spec_name_at(specs).alias("model"),
        literal_array_element(penalties, "recipe").alias("penalty"),
        literal_array_element(tuning_rmses, "recipe").alias("tuning_rmse"),
        "rmse",
        "n",
    )


def summarize_best(curve: DataFrame) -> DataFrame:
    """Return a curve's best point with a text summary, or no rows if nothing was scored."""
    best = curve.agg(best_point().alias("best"))
    return with_summary(
        best.select("best.penalty", round_rmse("best.rmse").alias("rmse"))
    )


def with_summary(best: DataFrame) -> DataFrame:
    """Drop rows with a null ``rmse`` and add a text ``summary`` of the RMSE and ``penalty``."""
    template = "The lowest validation RMSE is %.5f at a penalty of %s"
    summary = F.format_string(template, "rmse", "penalty")
    return best.filter("rmse IS NOT NULL").withColumn("summary", summary)


def _score_specs(sweep: Sweep, holdout: DataFrame) -> dict[ModelSpec, float | None]:
    """Return each spec's validation RMSE in sweep order. Collects only one row per spec."""
    errors = dict(sweep.errors(holdout).select("recipe", "rmse").collect())
    return {spec: errors[index] for index, spec in enumerate(sweep.recipes)}


def _select_best_spec(
    specs: Sequence[ModelSpec], scores: Mapping[ModelSpec, float | None]
) -> ModelSpec:
    """Return the spec with the lowest RMSE, taking the first on ties or if nothing was scored."""
    return min(specs, key=lambda spec: scores[spec] or 0.0)


def tune_model(
    train: DataFrame,
    holdout: DataFrame,
    terms: Sequence[Term] = FINAL_TERMS,
    grid: Sequence[float] = FINE_GRID,
    movies: DataFrame | None = None,
) -> EffectModel:
    """Return the model at the lowest penalty that minimizes validation RMSE, without refitting."""
    sweep = Sweep(
        train, [ModelSpec.of(terms, penalty) for penalty in sorted(grid)], movies
    )
    return sweep.model(_select_best_spec(sweep.recipes, _score_specs(sweep, holdout)))


def penalty_surface(
    train: DataFrame,
    holdout: DataFrame,
    grids: Mapping[Term, Sequence[float]],
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return the validation ``rmse`` for every combination of ``<term>_penalty`` values."""
    specs = [
        ModelSpec.of(list(grids), penalties) for penalties in product(*grids.values())
    ]
    penalties = [
        literal_array_element((spec.penalties[i] for spec in specs), "recipe").alias(
            f"{term.name}_penalty"
        )
        for i, term in enumerate(grids)
    ]
    return Sweep(train, specs, movies).errors(holdout).select(*penalties, "rmse")


def search_penalties(
    train: DataFrame,
    holdout: DataFrame,
    terms: Sequence[Term] = FINAL_TERMS,
    grid: Sequence[float] = POWERS_OF_TWO,
    movies: DataFrame | None = None,
    initial_penalty: float = 4.0,
    tolerance: float = 9e-7,
) -> tuple[ModelSpec, float | None]:
    """Tune one penalty per term by coordinate search, and return the spec and its RMSE.

    Each iteration scores all single-penalty changes in one sweep, then updates every term to its
    best penalty at once. If that combination doesn't improve the RMSE, the search resumes from the
    best spec so far. It stops when no single change improves the RMSE by more than ``tolerance``.
    """
    indices = range(len(terms))
    scores: dict[ModelSpec, float | None] = {}
    visited: list[ModelSpec] = []
    current = ModelSpec.of(
        terms, min(grid, key=lambda penalty: abs(penalty - initial_penalty))
    )
    sweep = Sweep(train, [], movies)
    while True:
        candidates = [
            [current, *(current.with_penalty(i, p) for p in grid)] for i in indices
        ]
        sweep.refit(dict.fromkeys(chain(*candidates)))
        scores.update(_score_specs(sweep, holdout))
        visited.append(current)

        best_candidate = _select_best_spec(sweep.recipes, scores)
        if (
            scores[current] is None
            or scores[current] - scores[best_candidate] <= tolerance
        ):
            sweep.discard()
            return current, scores[current]
        combined = ModelSpec.of(
            terms,
            [_select_best_spec(candidates[i], scores).penalties[i] for i in indices],
        )
        is_improving = (
            _select_best_spec(visited, scores) == current and combined not in visited
        )
        current = combined if is_improving else _select_best_spec(list(scores), scores)

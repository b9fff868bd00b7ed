"""Fit all effects jointly by minimizing the penalized squared error::

    sum((rating - mean - effects) ** 2) + penalty * sum(effect ** 2)

The optimal user effects have a closed form given the others, so they are eliminated, and the
reduced system is solved by conjugate gradients with a diagonal preconditioner (Hestenes and
Stiefel, 1952). Unlike backfitting, this doesn't converge slowly when a user-movie pair has many
ratings. Vectors are stored as DataFrames; only their dot products are collected to the driver.

The movie features (genres and year) are collinear with the movie effect, so the solver
reparameterizes the movie effect to offset them::

    movie effect = value - n / (n + penalty) * (the sum of the movie's feature effects)

This nearly decouples the two, so the solver converges in a few iterations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import EffectModel
from halfstar.models.terms import (
    GENRES,
    MOVIE,
    MOVIE_USER,
    USER,
    YEAR,
    ModelSpec,
    Term,
    join_terms,
)
from halfstar.operators.blocks import RatingBlocks, BlockAggregator
from halfstar.operators.combine import union_tables
from halfstar.operators.features import select_movie_features, rated
from halfstar.scratch import discard, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model and its solver diagnostics."""

    model: EffectModel
    iterations: int
    objective: float

    def report(self) -> dict[str, float]:
        """Return the iteration count and final objective value."""
        return {name: getattr(self, name) for name in ("iterations", "objective")}


class _NormalEquations:
    """Matrix-free normal equations for movies and their features, evaluated over the ratings.

    A vector is a column of a DataFrame with one row per ``term`` and group. A feature row has only
    its own key; a movie row also has the keys of its features.
    """

    def __init__(
        self, ratings: DataFrame, n: int, feature_terms: Sequence[Term], penalty: float
    ):
        self.ratings = ratings
        self.traits = feature_terms
        self.penalty = f"{penalty}D"
        self.keys = [term.key for term in (MOVIE, *feature_terms)]
        self.trust = f"n / (n + {self.penalty})"
        self.by_user = RatingBlocks(ratings, USER.key, MOVIE.key, n)
        self.by_movie = RatingBlocks(ratings, MOVIE.key, USER.key, n)

    def part(self, vectors: DataFrame, term: Term) -> DataFrame:
        """Filter ``vectors`` to the rows of one term."""
        return vectors.filter(F.col("term") == term.name)

    def per_movie(self, vectors: DataFrame, column: str) -> DataFrame:
        """Convert a vector to each movie's ``effect`` and ``shift`` (that plus feature effects)."""
        tables = [
            (
                term,
                self.part(vectors, term).selectExpr(
                    term.key, f"{column} AS _{term.name}"
                ),
            )
            for term in self.traits
        ]
        feature_sum = " + ".join(f"_{term.name}" for term in self.traits) or "0"
        effect = f"{column} - {self.trust} * ({feature_sum})"
        movies = join_terms(self.part(vectors, MOVIE), tables).selectExpr(
            *self.keys, "n", f"{effect} AS effect", f"{effect} + {feature_sum} AS shift"
        )
        return materialize(movies) if tables else movies

    def user_effects(
        self, target_sql: str, movies: DataFrame | None = None
    ) -> DataFrame:
        """Fit the user effects to ``target_sql``, which may reference the movies' ``shift``."""
        aggregator = _sums(
            "count(*) AS n",
            f"sum({target_sql}) / (count(*) + {self.penalty}) AS effect",
        )
        if movies is None:
            return materialize(aggregator(self.ratings, [USER.key]))
        return self.by_user.summarize(movies.select(MOVIE.key, "shift"), aggregator)

    def over_raters(self, users: DataFrame, *agg_exprs: str) -> DataFrame:
        """Aggregate ratings by movie. Expressions may reference the users' ``n`` and ``effect``."""
        return self.by_movie.summarize(users, _sums(*agg_exprs))

    def shares(self, movies: DataFrame, *weight_cols: str) -> DataFrame:
        """Compute each movie's ``pull`` and weight contributions to its own and its feature rows.

        ``rest`` is the sum of the movie's residuals after subtracting the user effects.
        """
        movie_contribution = f"(rest + {self.penalty} * effect)"
        terms = (MOVIE, *self.traits)
        return movies.withColumn(
            "term", F.explode(F.lit([t.name for t in terms]))
        ).selectExpr(
            "term",
            *(
                f"if(term IN ('movie', '{t.name}'), {t.key}, NULL) AS {t.key}"
                for t in terms
            ),
            "n",
            f"if(term = 'movie', {movie_contribution}, rest - {self.trust} * {movie_contribution}) AS pull",
            *(
                f"{name} * {self._passed_on(name)} AS {name}_weight"
                for name in weight_cols
            ),
        )

    def _passed_on(self, weight_col: str) -> str:
        """Build SQL for a row's weight factor: 1 for a movie, or its shrinkage for a feature."""
        return (
            f"if(term = 'movie', 1, {self.penalty} / ({weight_col} + {self.penalty}))"
        )

    def start(self, users: DataFrame, catalog: DataFrame | None) -> DataFrame:
        """Compute each group's initial ``residual``, with only the user effects fitted.

        ``scale`` and ``floor`` are upper and lower bounds on the objective's curvature along a
        group. ``scale`` grows with ``n`` and ``floor`` with ``anchor``, the effective number of
        ratings that still constrain a movie's effect when all other effects adjust to it.
        """
        totals = self.over_raters(
            users,
            "count(*) AS n",
            "sum(deviation - effect) AS rest",
            f"sum({self.penalty} / (n + {self.penalty})) AS anchor",
        )
        movie_residuals = totals.withColumn("effect", F.lit(0.0))
        if self.traits:
            movie_residuals = movie_residuals.join(
                select_movie_features(catalog), MOVIE.key, "left"
            )
        by_group = self.shares(movie_residuals, "n", "anchor").groupBy(
            "term", *self.keys
        )
        result = materialize(
            by_group.agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(pull) AS residual"),
                F.expr(f"sum(n_weight) + {self.penalty} AS scale"),
                F.expr(f"sum(anchor_weight) + {self.penalty} AS floor"),
            )
        )
        discard(totals)
        return result

    def with_product(self, vectors: DataFrame) -> DataFrame:
        """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
        movies = self.per_movie(vectors, "direction")
        users = self.user_effects("shift", movies)
        totals = self.over_raters(users, "sum(effect) AS absorbed")
        joined = totals.join(movies, MOVIE.key)
        contributions = self.shares(
            joined.withColumn("rest", F.expr("n * shift - absorbed"))
        ).drop("n")

        group_keys = ["term", *self.keys]
        passthrough_cols = (
            F.max(name).alias(name)
            for name in vectors.columns
            if name not in group_keys
        )
        product = f"sum(pull) + if(term = 'movie', 0, {self.penalty} * max(direction)) AS product"
        by_group = union_tables([vectors, contributions]).groupBy(*group_keys)
        result = materialize(by_group.agg(*passthrough_cols, F.expr(product)))
        discard(movies, users, totals)
        return result


def _sums(*agg_exprs: str) -> BlockAggregator:
    return lambda df, keys: df.groupBy(keys).agg(*map(F.expr, agg_exprs))


def fit_jointly(
    train: DataFrame,
    terms: Sequence[Term],
    penalty: float,
    movies: DataFrame | None = None,
    effect_tolerance: float = 5e-4,
    objective_tolerance: float = 0.0,
    max_iterations: int | None = None,
) -> JointFit:
    """Minimize the penalized squared error over movie and user, and optionally genres and year.

    Stops once every effect is within ``effect_tolerance`` of the solution, or the objective is
    within a relative ``objective_tolerance`` of its minimum. With only movie and user terms the
    system is diagonally dominant, so both are strict bounds; with features they are estimates.
    Raises ``ArithmeticError`` if ``max_iterations`` is set and reached before convergence.
    """
    feature_terms = [term for term in terms if term in (GENRES, YEAR)]
    if set(terms) - set(feature_terms) != set(MOVIE_USER) or penalty <= 0:
        raise ValueError(
            "a joint fit takes movie, user, genres and year, and a positive penalty"
        )
    if feature_terms and movies is None:
        raise ValueError("genres and year need the movies table")
    train = rated(train)
    n, mean, variance = train.agg(
        F.count("*"), F.avg("rating"), F.var_pop("rating")
    ).first()
    deviations = train.select(
        USER.key, MOVIE.key, (F.col("rating") - mean).alias("deviation")
    )
    system = _NormalEquations(deviations, n, feature_terms, penalty)

    users = system.user_effects("deviation")
    objective_reduction = users.agg(
        F.expr(f"sum(effect * effect * (n + {penalty}D))")
    ).first()[0]
    objective = n * variance - objective_reduction if n else 0.0
    materialized = system.start(users, movies)
    vectors = materialized.selectExpr("*", "0D AS value", "0D AS direction")
    discard(users)

    previous_norm = math.inf
    for iterations in count():
        norm, effect_error, objective_gap = vectors.selectExpr(
            "sum(residual * residual / scale)",
            "zeroifnull(max(abs(residual) / floor))",
            "sum(residual * residual / floor)",
        ).first()
        log.info("joint fit after %d iterations: objective %.6f", iterations, objective)
        if (
            effect_error <= effect_tolerance
            or objective_gap <= objective_tolerance * objective
        ):
            break
        if iterations == max_iterations or not math.isfinite(norm):
            raise ArithmeticError(
                f"the joint fit hasn't converged in {iterations} iterations"
            )

        direction = F.expr(f"residual / scale + {norm / previous_norm}D * direction")
        previous = materialized
        materialized = system.with_product(vectors.withColumn("direction", direction))
        discard(previous)
        step_size = (
            norm / materialized.selectExpr("sum(direction * product)").first()[0]
        )
        updates = {
            "value": F.expr(f"value + {step_size}D * direction"),
            "residual": F.expr(f"residual - {step_size}D * product"),
        }
        vectors = materialized.withColumns(updates).drop("product")
        objective = objective - step_size * norm
        previous_norm = norm

    movie_effects = system.per_movie(vectors, "value")
    tables = {
        MOVIE: movie_effects.select(MOVIE.key, "n", "effect"),
        USER: system.user_effects("deviation - shift", movie_effects),
        **{
            t: system.part(vectors, t).selectExpr(t.key, "n", "value AS effect")
            for t in feature_terms
        },
    }
    system.by_user.discard()
    system.by_movie.discard()
    model = EffectModel(ModelSpec.of(list(tables), penalty), n, mean, tables)
    return JointFit(model, iterations, objective)

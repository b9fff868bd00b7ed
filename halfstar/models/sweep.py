"""Fit additive models for many penalties at once in a single forward pass.

A group's effect is the regularized mean of its residuals after the earlier terms::

    effect = sum(rating - mean - earlier effects) / (rows + penalty)

The sum doesn't depend on the term's own penalty. Each term is therefore fitted by one aggregation,
a *stage*, that yields one sum per distinct setting of the earlier terms and is shared by model
specs with a common prefix. A full penalty grid scans the ratings no more often than a single fit.

Genres and year are functionally dependent on the movie. Unless the grid is wide, they are fitted
from per-movie sums, which avoids joining the ratings to the catalog or the movie effects. A pass
over the ratings then needs only one effects table, which can be joined in slices once it is too
large to broadcast whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import FINAL_PENALTY, MOVIE_USER_PENALTY
from halfstar.functions.literals import literal_array
from halfstar.functions.metrics import pooled_mean, total
from halfstar.models.effects import EffectModel
from halfstar.models.terms import (
    FINAL_TERMS,
    MOVIE,
    MOVIE_USER,
    USER,
    ModelSpec,
    Term,
    Terms,
    join_terms,
    model_name,
)
from halfstar.operators.combine import union_tables
from halfstar.operators.features import rated
from halfstar.operators.grouping import repartition_for_aggregation, rating_totals
from halfstar.operators.lookup import lookup_in_slices
from halfstar.operators.split import distinct_key_values
from halfstar.parallel import map_concurrently
from halfstar.scratch import discard, materialize

# Above this many sums, partial aggregates (a row per movie and task) shuffle more than the ratings.
_MAX_SUMS_PER_MOVIE = 4


@dataclass(frozen=True)
class _ResidualTotals:
    """Row counts and residual sums grouped by key, with SQL expressions to reference them.

    There is one residual sum per spec in ``after``, and those specs differ only in their penalties.
    Multiple sums are stored in an array column, a single sum in a scalar column.
    """

    name: str
    table: DataFrame
    after: Sequence[ModelSpec]

    @classmethod
    def of(
        cls, name: str, table: DataFrame, after: Sequence[ModelSpec]
    ) -> _ResidualTotals:
        """Wrap ``table``, prefixing ``_n`` and ``_sums`` to avoid column name collisions in joins."""
        columns = {"_n": f"_{name}_n", "_sums": f"_{name}_sums"}
        return cls(name, table.withColumnsRenamed(columns), after)

    @property
    def depth(self) -> int:
        """The number of terms already subtracted from the sums."""
        return len(self.after[0].terms)

    @property
    def count(self) -> str:
        return f"_{self.name}_n"

    def residual(self, spec: ModelSpec) -> str:
        """Return SQL for the residual sum after the leading terms of ``spec``."""
        return self._sum_at(self._slot(spec))

    def effect(self, spec: ModelSpec) -> str:
        """Return SQL for the effect of the next term of ``spec``."""
        return f"{self.residual(spec)} / ({self.count} + {spec.penalties[self.depth]}D)"

    def effect_by_lane(self, recipes: Sequence[ModelSpec | None]) -> str:
        """Return `effect` SQL for the spec indexed by column ``lane``. None marks an unused lane."""
        slots = [self._slot(spec) if spec else 0 for spec in recipes]
        penalties = [spec.penalties[self.depth] if spec else 0 for spec in recipes]
        residual = self._sum_at(f"{literal_array(slots, 'int')}[lane]")
        return (
            f"{residual} / ({self.count} + {literal_array(penalties, 'double')}[lane])"
        )

    def _slot(self, spec: ModelSpec) -> int:
        return self.after.index(spec.first(self.depth))

    def _sum_at(self, slot: int | str) -> str:
        return (
            f"_{self.name}_sums[{slot}]"
            if len(self.after) > 1
            else f"_{self.name}_sums"
        )


class Sweep:
    """Fits multiple model specs (``recipes``) to the same ratings, ignoring null ratings.

    ``movies`` supplies genres and release year if the ratings lack those columns.
    """

    def __init__(
        self,
        train: DataFrame,
        recipes: Iterable[ModelSpec],
        movies: DataFrame | None = None,
    ):
        self._train = rated(train)
        self._movies = movies

        # Per-movie totals are the usual first stage and give the global mean without another scan.
        by_movie = materialize(rating_totals(self._train, MOVIE.key))
        self._scratch = [by_movie]
        self.n, self.mean = by_movie.agg(total("n"), pooled_mean()).first()
        centered = by_movie.select(
            MOVIE.key, "n", F.col("total") - F.col("n") * self.mean
        )
        first_stage = _ResidualTotals.of(
            MOVIE.name, centered.toDF(MOVIE.key, "_n", "_sums"), [ModelSpec()]
        )
        self._computed = {((MOVIE,), frozenset(first_stage.after)): first_stage}
        base_residuals = centered.toDF(MOVIE.key, "_n", "_sums").withColumn(
            "_summed", F.col("_n")
        )
        self._leftovers = {
            frozenset([ModelSpec()]): _ResidualTotals.of(
                "leftover", base_residuals, [ModelSpec()]
            )
        }
        self._leftovers_lock = Lock()

        # Treat each rating as a group of size one with only the global mean subtracted.
        row_residuals = self._train.withColumns(
            {"_n": F.lit(1), "_sums": F.col("rating") - self.mean}
        )
        self._ratings = _ResidualTotals.of("row", row_residuals, [ModelSpec()])
        self.refit(recipes)

    def refit(self, recipes: Iterable[ModelSpec]) -> None:
        """Fit a new set of specs, reusing any stages that were already computed."""
        self.recipes = list(recipes)
        self._stages: dict[Terms, _ResidualTotals] = {}
        self._fit_from(0, self.recipes, self._ratings)
        # Branches finish in arbitrary order, so sort the stages to keep query plans deterministic.
        sorted_terms = sorted(
            self._stages, key=lambda terms: (len(terms), model_name(terms))
        )
        self._stages = {terms: self._stages[terms] for terms in sorted_terms}

    def model(self, spec: ModelSpec) -> EffectModel:
        """Return the fitted model for one of the sweep's specs."""
        tables = {
            term: stage.table.selectExpr(
                term.key, f"{stage.count} AS n", f"{stage.effect(spec)} AS effect"
            )
            for term, stage in zip(spec.terms, self._stages_of(spec.terms))
        }
        return EffectModel(spec, self.n, self.mean, tables)

    def predict(self, holdout: DataFrame, known_only: bool = False) -> DataFrame:
        """Return the rated rows with an array of ``predictions``, one per spec.

        Intended for a small number of specs. Unseen groups contribute 0. The ``<term>_n`` columns,
        such as ``movie_n``, hold each group's training row count.
        """
        predictions = []
        for spec in self.recipes:
            effects = (
                f"zeroifnull({s.effect(spec)})" for s in self._stages_of(spec.terms)
            )
            predictions.append(F.expr(" + ".join(effects) or "0D") + self.mean)
        count_cols = {
            f"{terms[-1].name}_n": stage.count for terms, stage in self._stages.items()
        }
        return self._join_stages(rated(holdout), known_only).select(
            *holdout.columns,
            F.array(*predictions).alias("predictions"),
            *(F.col(count).alias(name) for name, count in count_cols.items()),
        )

    def errors(self, holdout: DataFrame) -> DataFrame:
        """Score all specs in one pass over holdout rows whose user and movie appear in training.

        Returns one row per spec with its index ``recipe``, its ``rmse`` and the scored row count
        ``n``. Unseen groups of a coarse term contribute 0.
        """
        lanes, lane_indices = _assign_shared_lanes(self.recipes)
        models = list(dict.fromkeys(spec.terms for spec in self.recipes))
        model_indices = [models.index(spec.terms) for spec in self.recipes]

        # A global aggregate returns a row even for empty input, so every spec gets a result.
        summary = self._errors_by_lane(holdout, lanes, models).selectExpr(
            "map_from_entries(collect_list(struct(lane, rmses))) AS rmses",
            "zeroifnull(max(n)) AS n",
        )
        explode_specs = (
            f"posexplode({literal_array(lane_indices, 'int')}) AS (recipe, lane)"
        )
        rmse = f"rmses[lane][{literal_array(model_indices, 'int')}[recipe]] AS rmse"
        return summary.selectExpr("*", explode_specs).selectExpr("recipe", rmse, "n")

    def training_errors(self) -> DataFrame:
        """Compute `errors` on the training rows from the stage totals, avoiding joins.

        Subtracting an effect e from n residuals with sum s changes their sum of squares by
        e * (n * e - 2s).
        """
        if not self._train.filter(F.isnull(MOVIE.key) | F.isnull(USER.key)).isEmpty():
            # Null-key rows are fitted but never scored, so stage totals would give the wrong error.
            return self.errors(self._train)
        explode_specs = (
            f"explode({literal_array(range(len(self.recipes)), 'int')}) AS recipe"
        )
        total_sum_squares = F.sum(F.pow(F.col("rating") - self.mean, 2)).alias(
            "squares"
        )
        parts = [
            self._train.agg(total_sum_squares).selectExpr(explode_specs, "squares")
        ]
        for terms, stage in self._stages.items():
            deltas = ", ".join(
                f"struct({i} AS recipe, {stage.effect(spec)} * ({stage.count} * {stage.effect(spec)}"
                f" - 2 * {stage.residual(spec)}) AS squares)"
                for i, spec in enumerate(self.recipes)
                if spec.terms[: len(terms)] == terms
            )
            parts.append(stage.table.selectExpr(f"inline(array({deltas}))"))
        rmse = F.expr(f"sqrt(try_divide(greatest(sum(squares), 0), {self.n})) AS rmse")
        return (
            union_tables(parts).groupBy("recipe").agg(rmse, F.expr(f"{self.n}L AS n"))
        )

    def discard(self) -> None:
        """Release the materialized tables. Results that still depend on them become unusable."""
        discard(*self._scratch)

    def _errors_by_lane(
        self,
        holdout: DataFrame,
        lanes: Sequence[dict[Terms, ModelSpec]],
        models: Sequence[Terms],
    ) -> DataFrame:
        """Return the scored row count and an array of per-model RMSEs for each ``lane``."""
        columns = {"_deviation": F.col("rating") - self.mean}
        for terms, stage in self._stages.items():
            effect = stage.effect_by_lane([lane.get(terms) for lane in lanes])
            columns[f"_{stage.name}"] = F.expr(f"zeroifnull({effect})")
        rmses = []
        for terms in models:
            error = " - ".join(
                ["_deviation", *(f"_{s.name}" for s in self._stages_of(terms))]
            )
            rmses.append(F.expr(f"sqrt(avg(pow({error}, 2)))"))

        # Explode between the joins and the partial aggregation, so the extra rows aren't shuffled.
        return (
            self._join_stages(rated(holdout), known_only=True)
            .withColumn(
                "lane", F.expr(f"explode({literal_array(range(len(lanes)), 'int')})")
            )
            .withColumns(columns)
            .groupBy("lane")
            .agg(F.array(*rmses).alias("rmses"), F.count("*").alias("n"))
        )

    def _join_stages(self, df: DataFrame, known_only: bool) -> DataFrame:
        tables = [(terms[-1], stage.table) for terms, stage in self._stages.items()]
        if known_only:
            # Score every model on the same rows, even if it has no user or movie term.
            unfitted = [term for term in MOVIE_USER if term not in dict(tables)]
            train_keys = distinct_key_values(
                self._train, [term.key for term in unfitted]
            )
            tables += [(term, train_keys[term.key]) for term in unfitted]
        return join_terms(df, tables, self._movies, known_only)

    def _stages_of(self, terms: Terms) -> list[_ResidualTotals]:
        return [self._stages[terms[: i + 1]] for i in range(len(terms))]

    def _fit_from(
        self, depth: int, recipes: Sequence[ModelSpec], source: _ResidualTotals
    ) -> None:
        """Fit the remaining terms of specs that share an already fitted ``depth``-term prefix."""
        recipes = [spec for spec in recipes if len(spec.terms) > depth]
        remaining = tuple(
            dict.fromkeys(term for spec in recipes for term in spec.terms[depth:])
        )
        if (
            source is self._ratings
            and len(remaining) > 1
            and all(t.coarse for t in remaining)
        ):
            # Pre-aggregate by all coarse keys in one pass, then fit their terms from the result.
            source = self._sum_residuals("pool", source, remaining, recipes, depth)

        def fit_branch(terms: Terms) -> None:
            branch_specs = [
                spec for spec in recipes if spec.terms[: depth + 1] == terms
            ]
            name = model_name(terms)
            self._stages[terms] = self._sum_residuals(
                name, source, terms[-1:], branch_specs, depth
            )
            self._fit_from(depth + 1, branch_specs, source)

        branches = dict.fromkeys(spec.terms[: depth + 1] for spec in recipes)
        map_concurrently(self._train.sparkSession, fit_branch, branches)

    def _sum_residuals(
        self,
        name: str,
        source: _ResidualTotals,
        group_by: Terms,
        recipes: Sequence[ModelSpec],
        depth: int,
    ) -> _ResidualTotals:
        """Sum the residuals after each spec's first ``depth`` terms, by the ``group_by`` keys."""
        prefixes = list(dict.fromkeys(spec.first(depth) for spec in recipes))
        cache_key = (group_by, frozenset(prefixes))
        if cache_key in self._computed:
            return self._computed[cache_key]

        prefix_terms = prefixes[0].terms
        stages = self._stages_of(prefix_terms)[source.depth :]
        count_col = source.count
        if source is self._ratings and all(map(self._follows_from_movie, group_by)):
            row_stages = [
                s for s in stages if not self._follows_from_movie(prefix_terms[s.depth])
            ]
            row_depth = max((stage.depth + 1 for stage in row_stages), default=0)
            row_prefixes = list(
                dict.fromkeys(spec.first(row_depth) for spec in prefixes)
            )
            if len(row_prefixes) <= _MAX_SUMS_PER_MOVIE:
                source = self._leftover_per_movie(row_stages, row_prefixes)
                count_col = "_summed"
                stages = [
                    s for s in stages if self._follows_from_movie(prefix_terms[s.depth])
                ]
        totals = self._subtract(source, count_col, stages, group_by, prefixes)
        return self._computed.setdefault(
            cache_key, _ResidualTotals.of(name, totals, prefixes)
        )

    def _follows_from_movie(self, term: Term) -> bool:
        return term == MOVIE or term.key not in self._train.columns

    def _leftover_per_movie(
        self, stages: Sequence[_ResidualTotals], prefixes: Sequence[ModelSpec]
    ) -> _ResidualTotals:
        """Return per-movie residual sums after subtracting only the effects of ``stages``.

        The sums cover the rows that match those stages, which are counted in ``_summed``.
        """
        with self._leftovers_lock:
            if frozenset(prefixes) not in self._leftovers:
                source = self._ratings
                table = self._subtract(
                    source, source.count, stages, (MOVIE,), prefixes, count_known=True
                )
                self._leftovers[frozenset(prefixes)] = _ResidualTotals.of(
                    "leftover", table, prefixes
                )
            return self._leftovers[frozenset(prefixes)]

    def _subtract(
        self,
        source: _ResidualTotals,
        count_col: str,
        stages: Sequence[_ResidualTotals],
        group_by: Terms,
        prefixes: Sequence[ModelSpec],
        count_known: bool = False,
    ) -> DataFrame:
        """Subtract the stages' effects from ``source`` and materialize ``_n`` and ``_sums``.

        Effects are weighted by the row count in ``count_col``. ``count_known`` adds ``_summed``,
        the number of rows with non-null effects.
        """
        keys = [term.key for term in group_by]
        parts, effects = self._join_effects(source, stages, keys, prefixes)
        if source is self._ratings and not group_by[0].coarse:
            parts = [
                repartition_for_aggregation(df, group_by[0].key, self.n, len(prefixes))
                for df in parts
            ]
        counts = {"_n": f"sum({source.count})"}
        if count_known:
            counts["_summed"] = f"count({effects[0]})"
        residuals = [
            f"{source.residual(p)} - {count_col} * ({e})"
            for p, e in zip(prefixes, effects)
        ]
        totals = _materialize_sums(parts, keys, counts, residuals)
        self._scratch.append(totals)
        return totals

    def _join_effects(
        self,
        source: _ResidualTotals,
        stages: Sequence[_ResidualTotals],
        keys: list[str],
        prefixes: Sequence[ModelSpec],
    ) -> tuple[list[DataFrame], list[str]]:
        """Join ``keys`` and the stages to ``source``; return its parts and each spec's effect SQL."""
        tables = [(prefixes[0].terms[stage.depth], stage.table) for stage in stages]
        effects = [
            " + ".join(stage.effect(spec) for stage in stages) or "0"
            for spec in prefixes
        ]
        if (
            source is self._ratings
            and len(tables) == 1
            and len(prefixes) <= _MAX_SUMS_PER_MOVIE
        ):
            term, table = tables[0]
            if not term.coarse and {term.key, *keys} <= set(source.table.columns):
                if len(effects) <= len(stages[0].after):
                    # Precomputed effects are narrower than counts and sums, so need fewer slices.
                    effect_cols = {
                        f"_effect_{i}": F.expr(effect)
                        for i, effect in enumerate(effects)
                    }
                    table, effects = table.withColumns(effect_cols).select(
                        term.key, *effect_cols
                    ), list(effect_cols)
                return lookup_in_slices(source.table, table, term.key), effects
        return [join_terms(source.table, tables, self._movies, also_keys=keys)], effects


def _materialize_sums(
    parts: Sequence[DataFrame],
    keys: list[str],
    counts: dict[str, str],
    residuals: Sequence[str],
) -> DataFrame:
    """Aggregate ``counts`` and residual ``_sums`` into a scratch table, one part at a time."""
    sums = [F.expr(f"sum({residual})") for residual in residuals]
    columns = [F.expr(count).alias(name) for name, count in counts.items()]
    columns.append((F.array(*sums) if len(sums) > 1 else sums[0]).alias("_sums"))
    partials = [materialize(df.groupBy(*keys).agg(*columns)) for df in parts]
    if len(partials) == 1:
        return partials[0]
    sum_exprs = (
        [f"_sums[{i}]" for i in range(len(sums))] if len(sums) > 1 else ["_sums"]
    )
    totals = _materialize_sums(
        [union_tables(partials)], keys, {n: f"sum({n})" for n in counts}, sum_exprs
    )
    discard(*partials)
    return totals


def _assign_shared_lanes(
    recipes: Sequence[ModelSpec],
) -> tuple[list[dict[Terms, ModelSpec]], list[int]]:
    """Group specs into lanes, within which shared leading terms have identical penalties.

    A lane computes each effect once, however many nested models use it. Returns the lanes, each
    mapping a term prefix to its spec, and the lane index of each input spec.
    """
    lanes: list[dict[Terms, ModelSpec]] = []
    lane_indices = []
    for spec in recipes:
        prefixes = {
            spec.terms[: i + 1]: spec.first(i + 1) for i in range(len(spec.terms))
        }
        compatible = [
            all(lane.get(t, prefix) == prefix for t, prefix in prefixes.items())
            for lane in lanes
        ]
        if not any(compatible):
            lanes.append({})
            compatible.append(True)
        lane_indices.append(compatible.index(True))
        lanes[lane_indices[-1]].update(prefixes)
    return lanes, lane_indices


def fit_model(
    train: DataFrame,
    terms: Sequence[Term],
    penalty: float | Sequence[float],
    movies: DataFrame | None = None,
) -> EffectModel:
    """Fit ``terms`` in order, each on the residuals of the preceding terms."""
    spec = ModelSpec.of(terms, penalty)
    return Sweep(train, [spec], movies).model(spec)


def fit_movie_user_model(train: DataFrame) -> EffectModel:
    """Fit the movie and user model with its default penalty."""
    return fit_model(train, MOVIE_USER, MOVIE_USER_PENALTY)


def fit_final_model(train: DataFrame, movies: DataFrame) -> EffectModel:
    """Fit the movie, user, genres and release-year model with its default penalty."""
    return fit_model(train, FINAL_TERMS, FINAL_PENALTY, movies)

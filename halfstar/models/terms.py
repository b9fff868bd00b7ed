"""Terms and specs for additive models, and joins against per-term tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.operators.features import select_movie_features
from halfstar.operators.lookup import Lookup, lookup_all


@dataclass(frozen=True)
class Term:
    """A model term with one effect per value of the column ``key``.

    A ``coarse`` term has low cardinality compared with users or movies. Its key is nullable, and
    rows with a null key form a group of their own.
    """

    name: str
    key: str
    coarse: bool = False


Terms = tuple[Term, ...]

MOVIE = Term("movie", "movie_id")
USER = Term("user", "user_id")
GENRES = Term("genres", "genres", coarse=True)
YEAR = Term("year", "year_released", coarse=True)
MONTH = Term("month", "rated_month", coarse=True)

MOVIE_USER = (MOVIE, USER)
MOVIE_USER_YEAR = (MOVIE, USER, YEAR)
FINAL_TERMS = (MOVIE, USER, GENRES, YEAR)


@dataclass(frozen=True)
class ModelSpec:
    """Terms in fitting order, each with its penalty. An empty spec is the global mean model."""

    terms: Terms = ()
    penalties: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if len(self.terms) != len(self.penalties):
            raise ValueError("a recipe needs one penalty for each term")
        if any(penalty < 0 for penalty in self.penalties):
            raise ValueError(f"penalties can't be negative: {self.penalties}")

    @classmethod
    def of(cls, terms: Sequence[Term], penalty: float | Sequence[float]) -> ModelSpec:
        """Create a spec from a single shared penalty or one penalty per term."""
        penalties = penalty if isinstance(penalty, Sequence) else [penalty] * len(terms)
        return cls(tuple(terms), tuple(map(float, penalties)))

    @property
    def name(self) -> str:
        """The `model_name` of the terms."""
        return model_name(self.terms)

    def first(self, count: int) -> ModelSpec:
        """Return a spec containing only the first ``count`` terms."""
        return ModelSpec(self.terms[:count], self.penalties[:count])

    def with_penalty(self, index: int, penalty: float) -> ModelSpec:
        """Return a copy with the penalty at ``index`` replaced."""
        penalties = (*self.penalties[:index], penalty, *self.penalties[index + 1 :])
        return ModelSpec.of(self.terms, penalties)


def model_name(terms: Sequence[Term]) -> str:
    """Build a model name from the term names in fitting order, such as ``movie_user``."""
    return "_".join(term.name for term in terms) or "mean"


def join_terms(
    df: DataFrame,
    tables: Sequence[tuple[Term, DataFrame]],
    movies: DataFrame | None = None,
    known_only: bool = False,
    also_keys: Iterable[str] = (),
    catalog_last: bool = False,
) -> DataFrame:
    """Join each table to ``df`` on its term's key.

    Join keys (genres, release year) and ``also_keys`` missing from ``df`` are first fetched from
    ``movies``. With ``known_only``, rows with an unmatched user or movie are dropped.
    ``catalog_last`` suits narrow tables: it keeps the catalog columns out of any shuffle by user.
    """
    lookups = [
        Lookup(table, term.key, "inner" if known_only else "left")
        for term, table in tables
        if not term.coarse
    ]
    keys = dict.fromkeys([*(term.key for term, _ in tables), *also_keys])
    if missing := [key for key in keys if key not in df.columns]:
        if movies is None:
            raise ValueError(
                f"the rows lack {missing}; add the columns or pass the movies table"
            )
        lookups.append(
            Lookup(select_movie_features(movies).select(MOVIE.key, *missing), MOVIE.key)
        )

    # Keep lookups with the same join key adjacent so they share a shuffle.
    key_order = [step.on for step in lookups]
    lookups.sort(key=lambda step: key_order.index(step.on))
    coarse_lookups = [
        Lookup(table, term.key, null_safe=True) for term, table in tables if term.coarse
    ]
    added_cols = [
        name
        for step in lookups + coarse_lookups
        for name in step.table.columns
        if name != step.on
    ]
    if missing and catalog_last:
        lookups.sort(key=lambda step: step.on == MOVIE.key)
    return lookup_all(df, lookups + coarse_lookups).select(*df.columns, *added_cols)

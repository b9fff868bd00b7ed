"""A fitted additive model: the mean rating plus one table of effects per term."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.terms import ModelSpec, Term, join_terms
from halfstar.operators.combine import union_with_label
from halfstar.sources.store import Store, Version


@dataclass(frozen=True)
class EffectModel:
    """Predicts a rating as ``mean`` plus the effects of the row's groups.

    Each table contains its term's key, ``n`` (the group's training row count) and ``effect``.
    ``mean`` is None if the training set was empty.
    """

    recipe: ModelSpec
    n: int
    mean: float | None
    tables: Mapping[Term, DataFrame]

    @property
    def mean_column(self) -> Column:
        """``mean`` as a literal column."""
        return F.lit(self.mean).cast("double")

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        known_only: bool = False,
        extra_tables: Sequence[tuple[Term, DataFrame]] = (),
    ) -> DataFrame:
        """Add ``<term>_n`` and ``<term>_effect`` for each term, and two unclipped predictions.

        ``prediction`` is null if any of the row's groups had no training rows, whereas
        ``fallback_prediction`` treats missing effects as 0. ``movies`` supplies genres and release
        year if ``df`` lacks them. ``known_only`` drops rows with an unseen user or movie.
        ``extra_tables`` are keyed by user or movie and are joined in the same shuffles.
        """
        tables = [
            (
                term,
                table.selectExpr(
                    term.key, f"n {term.name}_n", f"effect {term.name}_effect"
                ),
            )
            for term, table in self.tables.items()
        ]
        effects = [F.col(f"{term.name}_effect") for term in self.tables]
        joined = join_terms(
            df, [*tables, *extra_tables], movies, catalog_last=not extra_tables
        )
        if known_only:
            joined = joined.dropna(
                subset=[f"{t.name}_n" for t in self.tables if not t.coarse]
            )
        return joined.withColumns(
            {
                "prediction": sum(effects, self.mean_column),
                "fallback_prediction": sum(
                    map(F.zeroifnull, effects), self.mean_column
                ),
            }
        )

    def effect_rows(self) -> DataFrame:
        """Union all effect tables. Each row populates only the key column of its own term."""
        unioned = union_with_label(
            "term", {term.name: table for term, table in self.tables.items()}
        )
        return unioned.select(
            "term", *(term.key for term in self.tables), "n", "effect"
        )

    def effects_by_id(self) -> DataFrame:
        """Return the effects of a movie and user model, with both keys coalesced into ``id``."""
        key = F.coalesce("movie_id", "user_id").alias("id")
        return self.effect_rows().select("term", key, "n", "effect")

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the effect tables keyed by the table names that `load` expects."""
        return {effect_table_name(term): table for term, table in self.tables.items()}

    def stored_notes(self) -> dict[str, Any]:
        """Return the metadata that `load` needs in addition to the tables."""
        return {
            "terms": [asdict(term) for term in self.recipe.terms],
            "penalties": list(self.recipe.penalties),
            "n": self.n,
            "mean": self.mean,
        }

    def save(self, store: Store) -> Version:
        """Publish the model atomically. Readers see the previous version until this succeeds."""
        return store.publish(self.stored_tables(), notes=self.stored_notes())

    @classmethod
    def load(cls, version: Version) -> EffectModel:
        """Load a stored model, for example ``EffectModel.load(Store(spark, path).current())``."""
        metadata = version.notes
        spec = ModelSpec.of(
            [Term(**term) for term in metadata["terms"]], metadata["penalties"]
        )
        tables = {term: version.read(effect_table_name(term)) for term in spec.terms}
        return cls(spec, metadata["n"], metadata["mean"], tables)


def effect_table_name(term: Term) -> str:
    """Return the name of a term's effect table in a store."""
    return f"{term.name}_effects"

"""Incrementally update a stored movie and user model so that it matches a full refit.

New ratings change the global mean, and therefore every effect. Both effects are linear in the
mean, however::

    pull, weight = total / (n + penalty), n / (n + penalty)    (per movie)
    movie effect = pull - mean * weight
    user effect  = (total - pulls - mean * (n - weights)) / (n + penalty)

Here ``pulls`` and ``weights`` are summed over the user's ratings. These sums are stored with the
effects, and an update applies deltas only for the movies that received new ratings.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MOVIE_USER_PENALTY
from halfstar.functions.metrics import pooled_mean, total
from halfstar.models.effects import EffectModel, effect_table_name
from halfstar.models.terms import MOVIE, MOVIE_USER, USER, ModelSpec
from halfstar.operators.combine import union_tables
from halfstar.operators.features import rated
from halfstar.operators.grouping import sum_by
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize
from halfstar.sources.store import Store, Version
from halfstar.sources.tables import monthly_batches

log = logging.getLogger(__name__)

# Table of the ratings applied so far, used to find the users affected by a changed movie.
_APPLIED = "applied"


def add_ratings(
    store: Store,
    ratings: DataFrame,
    penalty: float = MOVIE_USER_PENALTY,
    **metadata: Any,
) -> None:
    """Update the model in ``store`` with ``ratings`` and publish it. The store may be empty."""
    version = store.latest()
    spec = ModelSpec.of(MOVIE_USER, penalty)
    if version and EffectModel.load(version).recipe != spec:
        raise ValueError(
            f"{store.root} holds a model with penalties {version.notes['penalties']}"
        )
    new_ratings = rated(ratings).selectExpr(
        "user_id", "movie_id", "1L AS n", "rating AS total"
    )

    movie_sums = materialize(_update_movie_sums(new_ratings, version, penalty))
    n, mean = movie_sums.agg(total("n"), pooled_mean()).first()
    movie_effect = F.col("pull") - F.col("weight") * mean
    user_effect = (F.expr("total - pulls") - F.expr("n - weights") * mean) / (
        F.col("n") + penalty
    )
    tables = {
        MOVIE: movie_sums.drop("old_pull", "old_weight").withColumn(
            "effect", movie_effect
        ),
        USER: _update_user_sums(new_ratings, version, movie_sums).withColumn(
            "effect", user_effect
        ),
    }
    model = EffectModel(spec, n, mean, tables)
    store.publish(
        model.stored_tables(),
        append={_APPLIED: ratings.drop("ts")},
        notes={**model.stored_notes(), **metadata},
    )
    discard(movie_sums)


def _update_movie_sums(
    new_ratings: DataFrame, version: Version | None, penalty: float
) -> DataFrame:
    """Add ``new_ratings`` to the movie sums, keeping the prior ``old_pull`` and ``old_weight``."""
    dfs = [
        new_ratings.selectExpr(
            "movie_id", "n", "total", "0D AS old_pull", "0D AS old_weight"
        )
    ]
    if version:
        stored = version.read(effect_table_name(MOVIE)).drop("effect")
        dfs.append(
            stored.withColumnsRenamed({"pull": "old_pull", "weight": "old_weight"})
        )
    return sum_by(union_tables(dfs), "movie_id").selectExpr(
        "*", f"total / (n + {penalty}D) AS pull", f"n / (n + {penalty}D) AS weight"
    )


def _update_user_sums(
    new_ratings: DataFrame, version: Version | None, movie_sums: DataFrame
) -> DataFrame:
    """Add ``new_ratings`` and the deltas of previously rated movies to each user's stored sums."""
    current_values = movie_sums.selectExpr(
        "movie_id", "pull AS pulls", "weight AS weights"
    )
    dfs = [lookup(new_ratings, current_values, "movie_id")]
    if version:
        movie_deltas = movie_sums.filter(
            "pull != old_pull OR weight != old_weight"
        ).selectExpr(
            "movie_id", "pull - old_pull AS pulls", "weight - old_weight AS weights"
        )
        user_movie_pairs = rated(version.read(_APPLIED)).select("user_id", "movie_id")
        dfs.append(lookup(user_movie_pairs, movie_deltas, "movie_id", "inner"))
        dfs.append(version.read(effect_table_name(USER)))
    return sum_by(union_tables(dfs).drop("movie_id", "effect"), "user_id")


def refresh_by_month(
    store: Store,
    history: DataFrame,
    feed: DataFrame,
    penalty: float = MOVIE_USER_PENALTY,
) -> EffectModel:
    """Publish a model fitted on ``history``, then update it per calendar month of ``received_at``.

    Along with its tables, each version records the applied events and a digest for each of its
    ``months``. A rerun reprocesses any month whose digest has changed, regardless of age, and
    applies only the new events.
    """
    if store.latest() is None:
        add_ratings(store, union_tables([history, feed.limit(0)]), penalty, months={})
    for batch in monthly_batches(feed, done=store.current().notes["months"]):
        version = store.current()
        # Duplicate events are identical in every column, so they all fall in the same batch.
        applied = version.read(_APPLIED).filter(batch.arrived)
        new_events = materialize(
            batch.rows.distinct().join(applied, "event_id", "left_anti")
        )
        month_digests = {**version.notes["months"], batch.month: batch.digest}
        if new_events.isEmpty():
            store.publish(notes={"months": month_digests})
        else:
            add_ratings(store, new_events, penalty, months=month_digests)
        discard(new_events)
        log.info("applied the ratings received in %s", batch.month)
    return EffectModel.load(store.current())

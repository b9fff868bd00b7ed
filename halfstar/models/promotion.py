"""Retrain the final model and promote it to serving only if it predicts later ratings better."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import create_single_row_df
from halfstar.functions.metrics import rmse
from halfstar.models.effects import EffectModel
from halfstar.models.sweep import fit_final_model
from halfstar.operators.combine import union_with_label
from halfstar.operators.features import rated
from halfstar.operators.upsert import get_latest_per_key
from halfstar.parallel import map_concurrently
from halfstar.scratch import discard, materialize
from halfstar.sources.store import Store, Version

# Name of the table that holds the catalog snapshot a stored model was fitted with.
CATALOG = "movies"
MIN_GAIN = 1e-6


class _EvaluationResult(NamedTuple):
    stored: Version
    n_test: int
    rmse: float | None


def retrain_and_promote(
    history: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    updates: DataFrame,
    cutoff: datetime,
    store: Store,
    min_gain: float = MIN_GAIN,
) -> Version:
    """Evaluate two models on events received at or after ``cutoff`` (UTC) and promote the winner.

    The ``incumbent`` is trained on the history and the catalog; the ``candidate`` also uses events
    and catalog updates from before the cutoff. Each is stored in a subfolder named after it. The
    winner and the ``decision`` table are published atomically to ``serving``, and that version is
    returned.
    """
    cutoff_ts = F.expr(f"TIMESTAMP_NTZ '{cutoff}'")
    # Event IDs and timestamps make up most of the row size and aren't used to fit or predict.
    history = history.drop("ts")
    flagged = (
        rated(feed).distinct().withColumn("_is_test", F.col("received_at") >= cutoff_ts)
    )
    events = materialize(flagged.select(*history.columns, "_is_test"))
    train_events = events.filter("NOT _is_test").drop("_is_test")
    test_events = events.filter("_is_test").drop("_is_test")
    pre_cutoff_updates = updates.filter(F.col("updated_at") < cutoff_ts)
    latest = get_latest_per_key(
        pre_cutoff_updates, ["movie_id"], ["updated_at", "update_id"]
    )
    upserted = movies.join(latest, "movie_id", "left_anti").union(
        latest.select(movies.columns)
    )
    inputs = {
        "incumbent": (history, movies),
        "candidate": (history.union(train_events), upserted),
    }

    def train_and_evaluate(name: str) -> _EvaluationResult:
        train, catalog = inputs[name]
        model = fit_final_model(train, catalog)
        tables = {**model.stored_tables(), CATALOG: catalog}
        version = store.child(name).publish(tables, notes=model.stored_notes())
        predictions = EffectModel.load(version).predict(
            test_events, version.read(CATALOG)
        )
        return _EvaluationResult(
            version, *predictions.agg(F.count("*"), rmse("fallback_prediction")).first()
        )

    results = dict(
        zip(inputs, map_concurrently(store.spark, train_and_evaluate, inputs))
    )
    discard(events)
    old_rmse, new_rmse = (result.rmse for result in results.values())
    winner = (
        "candidate"
        if None not in (old_rmse, new_rmse) and old_rmse - new_rmse > min_gain
        else "incumbent"
    )
    decision_rows = {
        name: create_single_row_df(
            store.spark,
            n_train=F.lit(result.stored.notes["n"]).cast("bigint"),
            n_test=F.lit(result.n_test).cast("bigint"),
            rmse=F.lit(result.rmse).cast("double"),
            serving=F.lit(name == winner),
        )
        for name, result in results.items()
    }
    version = results[winner].stored
    tables = {name: version.read(name) for name in version.tables}
    tables["decision"] = union_with_label("model", decision_rows)
    return store.child("serving").publish(
        tables, notes={**version.notes, "cutoff": str(cutoff)}
    )

"""Jobs that update stored tables and models. Each is safe to interrupt and rerun."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.catalog import release_year
from halfstar.models import promotion
from halfstar.models.incremental import refresh_by_month
from halfstar.operators import catalog_history
from halfstar.operators.features import rated, join_movies
from halfstar.operators.upsert import KeyedTable, get_latest_per_key
from halfstar.scratch import discard, materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import monthly_batches, read_tables

RETRAINING_CUTOFF = datetime(2024, 3, 1)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed in monthly batches into a table of the latest rating per user and movie.

    The row with the latest ``ts`` is kept. Ties prefer feed rows over historical rows, which have
    no event ID, then the higher event ID, then (among historical rows) the higher rating. Reruns
    skip unchanged months.
    """
    history, feed = map(rated, read_tables(spark, data_dir, "ratings", "rating_feed"))
    store = Store(spark, output_dir)
    table = KeyedTable(
        store, keys=["user_id", "movie_id"], precedence=["ts", "event_id", "rating"]
    )
    initial_ratings = history.selectExpr(
        "*", "'history' AS source", "bigint(NULL) AS event_id"
    )
    table.create_if_missing(
        get_latest_per_key(initial_ratings, table.keys, table.precedence)
    )
    processed_months = store.current().notes.get("months", {})
    for batch in monthly_batches(feed, done=processed_months):
        processed_months[batch.month] = batch.digest
        events = batch.rows.selectExpr(*history.columns, "'feed' AS source", "event_id")
        table.merge(events, months=processed_months)
    table.compact()
    return table.read().drop("event_id")


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each movie's latest revision into the stored catalog and recompute its release year.

    ``status`` is inserted, updated or unchanged, relative to the ``movies`` table.
    """
    movies, updates = read_tables(spark, data_dir, "movies", "movie_updates")
    store = Store(spark, output_dir)
    catalog = KeyedTable(
        store, keys=["movie_id"], precedence=["updated_at", "update_id"]
    )
    catalog_cols = [*movies.columns, release_year().alias("year_released")]
    catalog.create_if_missing(
        movies.select(
            *catalog_cols,
            F.lit("unchanged").alias("status"),
            F.lit(None).cast("timestamp_ntz").alias("updated_at"),
            F.lit(None).cast("bigint").alias("update_id"),
        )
    )

    attributes = F.struct("title", "genres")
    status = (
        F.when(F.isnull("listed_as"), "inserted")
        .when(attributes == F.col("listed_as"), "unchanged")
        .otherwise("updated")
    )
    joined = join_movies(
        updates, movies.select("movie_id", attributes.alias("listed_as"))
    )
    catalog.merge(
        joined.select(*catalog_cols, status.alias("status"), *catalog.precedence)
    )
    catalog.compact()
    return catalog.read().drop(*catalog.precedence)


def build_catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SCD Type 2 movie ``versions`` and the feed ``events`` as-of joined to them.

    Returns every version with the count and mean of the ratings made during its validity interval.
    """
    movies, updates, feed = read_tables(
        spark, data_dir, "movies", "movie_updates", "rating_feed"
    )
    versions = materialize(catalog_history.build_catalog_versions(movies, updates))
    events = catalog_history.join_version_as_of(feed.distinct(), versions)
    published = Store(spark, output_dir).publish(
        {"versions": versions, "events": events}
    )
    discard(versions)
    return catalog_history.aggregate_ratings_by_version(
        published.read("versions"), published.read("events")
    )


def refresh_effects_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a stored movie and user model with each month of the feed, and return its effects."""
    history, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    return refresh_by_month(Store(spark, output_dir), history, feed).effects_by_id()


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETRAINING_CUTOFF,
) -> DataFrame:
    """Retrain on events before ``cutoff`` and serve the model that scores better on later events.

    Scoring jobs can then use the ``serving`` subdirectory as their ``model_dir``.
    """
    tables = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies", "movie_updates"
    )
    return promotion.retrain_and_promote(
        *tables, cutoff, Store(spark, output_dir)
    ).read("decision")

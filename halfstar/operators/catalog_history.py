"""Catalog history as a type 2 slowly changing dimension (SCD), and as-of joins against it.

Nothing here is partitioned by movie alone. Row numbers come from range partitioning on movie and
time, which tolerates any skew in updates or ratings. A rating joins to at most one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import utc_time
from halfstar.operators.combine import union_tables
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import with_row_number, running_total
from halfstar.operators.upsert import get_latest_per_key
from halfstar.scratch import discard, materialize

_VERSION_ORDER = ["movie_id", "valid_from"]


def build_catalog_versions(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each ``version`` of a movie's title and genres, valid in ``[valid_from, valid_to)``.

    ``valid_from`` is null for the initial row from ``movies``, and ``valid_to`` is null for the
    current version. Among updates with the same timestamp, the highest ID wins. No-op updates don't
    create a version. ``serial`` numbers all versions of all movies in order, starting at 1.
    """
    deduped_updates = get_latest_per_key(
        updates, ["movie_id", "updated_at"], ["update_id"]
    ).drop("update_id")
    states = union_tables(
        [movies, deduped_updates.withColumnRenamed("updated_at", "valid_from")]
    )
    states = materialize(with_row_number(states, _VERSION_ORDER, "serial"))
    state_expr = "struct(movie_id, title, genres)"
    prev_states = states.selectExpr("serial + 1 AS serial", f"{state_expr} AS earlier")
    changes = states.join(prev_states, "serial", "left").filter(
        f"{state_expr} IS DISTINCT FROM earlier"
    )
    versions = materialize(
        with_row_number(changes.drop("serial", "earlier"), _VERSION_ORDER, "serial")
    )
    discard(states)

    end_times = versions.selectExpr(
        "movie_id", "serial - 1 AS serial", "valid_from AS valid_to"
    )
    first_serials = materialize(
        versions.groupBy("movie_id").agg(F.min("serial").alias("first"))
    )
    intervals = lookup(versions, first_serials, "movie_id").join(
        end_times, ["movie_id", "serial"], "left"
    )
    version_col = F.expr("int(serial - first + 1) AS version")
    return intervals.select(
        "movie_id", version_col, "title", "genres", "valid_from", "valid_to", "serial"
    )


def join_version_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``version``, ``title`` and ``genres`` of each event's movie as of its ``ts``.

    They are null if the event has no timestamp or the movie wasn't in the catalog yet. ``events``
    must be unique on ``event_id``, and ``versions`` comes from `build_catalog_versions`.
    """
    version_starts = versions.selectExpr(
        "movie_id", "valid_from AS time", "1 AS starts"
    )
    timeline = union_tables(
        [events.withColumns({"time": utc_time(), "starts": F.lit(0)}), version_starts]
    )
    # The running count of version starts is the latest version's serial, possibly another movie's.
    sort_cols = ["movie_id", "time", F.desc("starts"), "event_id"]
    events_with_serial = running_total(timeline, sort_cols, "starts", "serial").filter(
        "starts = 0"
    )
    keyed_events = events_with_serial.selectExpr(
        *events.columns, "if(ts IS NULL, 0, serial) AS serial"
    )
    version_attrs = versions.select("movie_id", "serial", "version", "title", "genres")
    return lookup(
        materialize(keyed_events), version_attrs, ["movie_id", "serial"]
    ).drop("serial")


def aggregate_ratings_by_version(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Add each version's event count ``n`` and mean rating, given `join_version_as_of` output."""
    agg_exprs = F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    version_stats = events.groupBy("movie_id", "version").agg(*agg_exprs)
    joined_df = versions.drop("serial").join(
        version_stats, ["movie_id", "version"], "left"
    )
    return joined_df.withColumn("n", F.zeroifnull("n"))

"""Build, validate and publish training and validation splits from an export."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.functions.metrics import total
from halfstar.operators import split
from halfstar.operators.features import join_movies
from halfstar.operators.grouping import count_copies
from halfstar.parallel import map_concurrently
from halfstar.scratch import discard, materialize
from halfstar.sources import delimited
from halfstar.sources.exports import TextExport, ZippedExport
from halfstar.sources.store import Store, Version

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "validation")

_RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


class SplitValidationError(RuntimeError):
    """Raised when the written splits fail validation and are not published."""


def prepare_splits(
    export: ZippedExport | TextExport,
    store: Store,
    holdout_fraction: Fraction | float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Version:
    """Publish the export's ``train`` and ``validation`` splits, with its catalog as ``movies``.

    Rejected lines are written to ``quarantine``. The latest published version is reused if the
    input files, holdout fraction and seed are unchanged.
    """
    cache_key = {"input": export.digest(), "share": str(holdout_fraction), "seed": seed}
    latest_version = store.latest()
    if latest_version and latest_version.notes["origin"] == cache_key:
        log.info(
            "reusing version %d of the sets in %s", latest_version.number, store.root
        )
        return latest_version

    lines = export.lines()
    parsed = [
        count_copies(
            delimited.parse_valid_ratings(lines.ratings).select(*_RATING_COLUMNS)
        ),
        delimited.parse_movie_catalog(lines.movies, lines.position),
    ]
    rating_counts, movies = map_concurrently(store.spark, materialize, parsed)
    initial_split = split.stratified_split_from_counts(
        rating_counts, holdout_fraction, seed
    )
    initial_train = _select_split(initial_split, "train")
    # Both splits take rows from the holdout, so materialize it to run the cold-start check once.
    assigned_holdout = materialize(
        split.assign_holdout(_select_split(initial_split, "holdout"), initial_train)
    )

    tables = {
        "train": join_movies(
            initial_train.unionByName(_select_split(assigned_holdout, "train")), movies
        ),
        "validation": join_movies(
            _select_split(assigned_holdout, "validation"), movies
        ),
        "movies": movies,
        "quarantine": delimited.rejected_lines(lines.ratings, lines.movies),
        **lines.set_aside,
    }
    version = store.publish(
        tables,
        notes={"origin": cache_key},
        check=lambda v: validate_splits(v, rating_counts),
    )
    discard(rating_counts, movies, assigned_holdout, *lines.scratch)
    return version


def read_splits(version: Version) -> list[DataFrame]:
    """Read the training and validation splits (rating columns only) and the movie catalog."""
    return [
        *(version.read(name).select(*_RATING_COLUMNS) for name in SPLIT_NAMES),
        version.read("movies"),
    ]


def validate_splits(version: Version, rating_counts: DataFrame) -> None:
    """Raise if the splits don't match ``rating_counts`` or validation has cold-start rows."""
    train, validation, _ = read_splits(version)
    row_checksum = F.xxhash64(*_RATING_COLUMNS).cast("decimal(38, 0)") * F.col(
        "_copies"
    )
    count_and_checksum = F.struct(total("_copies"), F.sum(row_checksum))
    aggregates = [
        rating_counts.agg(count_and_checksum),
        train.unionByName(validation)
        .withColumn("_copies", F.lit(1))
        .agg(count_and_checksum),
        split.filter_cold_start_rows(validation, train).agg(F.count("*")),
    ]
    expected, actual, cold_start_count = map_concurrently(
        version.store.spark, lambda df: df.first()[0], aggregates
    )
    if actual != expected:
        raise SplitValidationError(
            f"{actual[0]} written ratings differ from {expected[0]} accepted"
        )
    if cold_start_count:
        raise SplitValidationError(
            f"training lacks the user or movie of {cold_start_count} validation ratings"
        )


def _select_split(ratings: DataFrame, split_name: str) -> DataFrame:
    return ratings.filter(F.col("split") == split_name).select(*_RATING_COLUMNS)

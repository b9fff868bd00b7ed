"""Read input tables from a data directory using explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
_MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
_LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "holdout_ratings": _RATING_SCHEMA,
    "movies": _MOVIE_SCHEMA,
    "movie_updates": f"update_id bigint, {_MOVIE_SCHEMA}, updated_at timestamp_ntz",
    "rating_feed": f"event_id bigint, {_RATING_SCHEMA}, received_at timestamp_ntz",
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
}

# Maximum files per micro-batch, which bounds batch size when a stream starts on a large backlog.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def files_digest(files: DataFrame) -> str | None:
    """Hash file metadata to detect added, removed or modified files. Return None if empty."""
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    count, digest = files.agg(F.count("*"), fingerprint).first()
    return f"{count}:{digest}" if count else None


def table_digest(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the `files_digest` of a table without opening its files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return files_digest(reader.load(table_path(data_dir, name)))


def read_model_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the training ratings, holdout ratings and movie catalog."""
    return read_tables(spark, data_dir, "ratings", "holdout_ratings", "movies")


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that includes files older than Spark's default 7-day maxFileAge."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, including files added later."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file stream source only accepts a single file as a glob, hence the braces.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


class MonthlyBatch(NamedTuple):
    """The ``rows`` received in one ``month``, such as ``2024-01``.

    ``arrived`` is the SQL predicate that selects them, and ``digest`` is used to detect changes.
    """

    month: str
    digest: str
    arrived: str
    rows: DataFrame


def monthly_batches(feed: DataFrame, done: Mapping[str, str]) -> list[MonthlyBatch]:
    """Split a feed into batches by calendar month of ``received_at``, oldest first.

    Months already in ``done`` with the same digest are skipped. Each batch uses a range filter, so
    predicate pushdown can skip the files of other months.
    """
    checksum = F.sum(F.xxhash64("event_id").cast("decimal(38, 0)"))
    monthly_stats = feed.groupBy(F.trunc(F.to_date("received_at"), "month")).agg(
        F.concat_ws(":", F.count("*"), checksum),
        F.min("received_at").cast("string"),
        F.max("received_at").cast("string"),
    )
    batches = []
    for month, digest, min_ts, max_ts in sorted(monthly_stats.collect()):
        predicate = (
            f"received_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
        )
        batches.append(
            MonthlyBatch(f"{month:%Y-%m}", digest, predicate, feed.filter(predicate))
        )
    return [batch for batch in batches if done.get(batch.month) != batch.digest]

"""Jobs that ingest text exports and zip archives into typed tables.

``data_dir`` holds the export as tables or as files (see `halfstar.sources.exports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.features import join_movies
from halfstar.scratch import ensure_size_stats
from halfstar.sources import delimited
from halfstar.sources.exports import TextExport, ZippedExport
from halfstar.sources.store import Store


def scan_zip_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the rating and movie files in every archive as numbered lines.

    Corrupt archives don't fail the job. They are quarantined in the ``unreadable_archives`` table.
    """
    lines = ZippedExport(spark, data_dir).lines()
    Store(spark, output_dir).publish(lines.set_aside)
    return lines.ratings.unionByName(lines.movies).drop("file_name")


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rating line into four typed columns, with nulls for non-numeric fields."""
    lines = TextExport(spark, data_dir).read("rating_lines")
    return delimited.parse_rating_lines(lines).drop("file_name", "line")


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog line into movie ID, title and genres."""
    lines = TextExport(spark, data_dir).read("movie_lines")
    return delimited.parse_movie_lines(lines).drop("file_name", "line")


def replace_delimiter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the rating files to tab-separated text, for readers that need a one-byte delimiter.

    The output path is recorded in the ``text_files`` metadata entry. The output is partitioned by
    source file, and its part files preserve line order; a large file is written by multiple tasks.
    File names can be too long for directory names, so partitions use a hash instead, and the
    ``sources`` table maps each ``file_name`` to its hash.
    """
    converted = delimited.to_tab_separated(
        TextExport(spark, data_dir).read("rating_lines")
    )
    source_hash = F.md5("file_name").alias("source")
    sort_keys = ["source", "line_id"]
    lines = converted.select(source_hash, "line_id", "line")
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    store = Store(spark, output_dir)
    relative_path = store.new_part("text_files")
    sorted_lines.drop("line_id").write.partitionBy("source").text(
        f"{store.root}/{relative_path}"
    )
    sources = converted.select("file_name").distinct().select("file_name", source_hash)
    store.publish({"sources": sources}, notes={"text_files": relative_path})
    return converted


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings joined with movies to ``ratings``, rejected lines to ``quarantine``."""
    lines = TextExport(spark, data_dir).lines()
    movies = ensure_size_stats(
        delimited.parse_movie_catalog(lines.movies, lines.position)
    )
    tables = {
        "ratings": join_movies(
            delimited.parse_valid_ratings(lines.ratings).drop("file_name"), movies
        ),
        "quarantine": delimited.rejected_lines(lines.ratings, lines.movies),
    }
    return Store(spark, output_dir).publish(tables).read("ratings")

"""Read and parse ``::``-delimited text with no header or quoting.

A rating line is ``user_id::movie_id::rating::ts`` and a movie line is ``movie_id::title::genres``.
The parsers take a DataFrame with a ``line`` column and pass its other columns through, so they work
on text files, zip members and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.combine import union_with_label
from halfstar.operators.upsert import get_latest_per_key
from halfstar.sources.tables import FILES_PER_BATCH, file_stream_reader

SEPARATOR = "::"

_LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS line")

# Numbers are ASCII digits with optional surrounding spaces. 18 digits always fit in a bigint.
_INTEGER_PATTERN = " *[0-9]{1,18} *"
_DECIMAL_PATTERN = r" *[0-9]{1,18}(?:\.[0-9]+)? *"
_RATING_FIELDS = (
    ("user_id", _INTEGER_PATTERN, "bigint"),
    ("movie_id", _INTEGER_PATTERN, "bigint"),
    ("rating", _DECIMAL_PATTERN, "double"),
    ("ts", _INTEGER_PATTERN, "bigint"),
)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files under ``path`` matching ``pattern`` as ``line_id``, ``file_name`` and ``line``.

    Sequential line numbers would require an extra pass, so ``line_id`` is a struct that sorts by
    file and position instead.
    """
    text = spark.read.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
    lines = text.selectExpr(*_LINE_COLUMNS, "_metadata.file_block_start AS block")
    line_id = F.struct(
        "file_name", "block", F.monotonically_increasing_id().alias("row")
    )
    return lines.select(line_id.alias("line_id"), "file_name", "line")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files arriving anywhere under ``input_dir``."""
    reader = file_stream_reader(spark, files_per_batch)
    return reader.text(str(input_dir), recursiveFileLookup=True).selectExpr(
        *_LINE_COLUMNS
    )


def is_rating_line() -> Column:
    """Return a predicate that is true when ``line`` consists of exactly four numeric fields."""
    return _is_full_match(
        F.col("line"), SEPARATOR.join(regex for _, regex, _ in _RATING_FIELDS)
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four rating columns and a ``well_formed`` flag to every line.

    Non-numeric fields become null. All four are null if the line has the wrong number of fields.
    """
    has_field_count = F.size("_fields") == len(_RATING_FIELDS)
    columns = {}
    for index, (name, regex, dtype) in enumerate(_RATING_FIELDS):
        field = F.get("_fields", index)
        # Short-circuit the per-field check for well-formed lines, which are the vast majority.
        is_numeric = F.col("well_formed") | (
            has_field_count & _is_full_match(field, regex)
        )
        columns[name] = F.when(is_numeric, field.cast(dtype))
    return (
        lines.withColumns(
            {"_fields": F.split("line", SEPARATOR), "well_formed": is_rating_line()}
        )
        .withColumns(columns)
        .select(*lines.columns, *columns, "well_formed")
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Filter to well-formed lines and replace ``line`` with the four rating columns."""
    # Valid lines only have colons in separators, and a single-character split avoids a regex.
    fields = F.split("line", ":")
    columns = {
        name: F.get(fields, 2 * index).try_cast(dtype)
        for index, (name, _, dtype) in enumerate(_RATING_FIELDS)
    }
    return lines.filter(is_rating_line()).withColumns(columns).drop("line")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines `parse_valid_ratings` drops, with the first failed check as ``reason``."""
    reason = F.when(F.trim("line") == "", "empty line").when(
        F.size(F.split("line", SEPARATOR)) != len(_RATING_FIELDS), "not four fields"
    )
    for name, _, _ in _RATING_FIELDS:
        reason = reason.when(F.isnull(name), f"{name} is not a number")
    rejected = parse_rating_lines(lines.filter(~is_rating_line()))
    return rejected.select(*lines.columns, reason.alias("reason"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genres`` to every line.

    Each line is split on its first two separators. Extra separators remain in ``genres``, missing
    fields become empty strings, and a non-numeric ID becomes null.
    """
    fields = F.split("line", SEPARATOR, 3)
    movie_id = F.substring_index("line", SEPARATOR, 1)
    return lines.withColumns(
        {
            "movie_id": F.when(
                _is_full_match(movie_id, _INTEGER_PATTERN), movie_id.cast("bigint")
            ),
            "title": F.coalesce(F.get(fields, 1), F.lit("")),
            "genres": F.coalesce(F.get(fields, 2), F.lit("")),
        }
    )


def parse_movie_catalog(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Parse the catalog, keeping the latest record per movie by the ``order_by`` columns."""
    valid_movies = parse_movie_lines(lines).filter("movie_id IS NOT NULL")
    versions = valid_movies.select("movie_id", "title", "genres", *order_by)
    return get_latest_per_key(versions, ["movie_id"], order_by).drop(*order_by)


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the lines without a valid ``movie_id``, each with a rejection ``reason``."""
    reason = F.when(F.trim("line") == "", "empty line").otherwise(
        "movie_id is not a number"
    )
    rejected = parse_movie_lines(lines).filter("movie_id IS NULL")
    return rejected.select(*lines.columns, reason.alias("reason"))


def rejected_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Union the rejected lines of both inputs, with ``kind`` set to ``rating`` or ``movie``."""
    ratings = rejected_rating_lines(rating_lines)
    movies = rejected_movie_lines(movie_lines)
    return union_with_label("kind", {"rating": ratings, "movie": movies})


def to_tab_separated(lines: DataFrame) -> DataFrame:
    """Replace each separator in ``line`` with a tab and add the field count as ``n_fields``."""
    converted = lines.withColumn(
        "line", F.replace("line", F.lit(SEPARATOR), F.lit("\t"))
    )
    tab_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit("\t")))
    return converted.withColumn("n_fields", tab_count + 1)

"""Readers for the two rating and catalog export formats: zip archives and plain text.

Both can be read from raw files or from the equivalent tables in a data directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.files import HadoopPath
from halfstar.operators.combine import union_tables
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import with_row_number
from halfstar.scratch import materialize
from halfstar.sources import archives, delimited
from halfstar.sources.tables import files_digest, read_table, table_path

# The two files that make up an export, whether zipped or not.
RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"

# Fallback glob pattern for each table, used when the table does not exist at the location.
_FILE_PATTERNS = {
    "rating_archives": "*.zip",
    "rating_lines": f"{RATINGS_FILE}{{,.gz,.bz2}}",
    "movie_lines": f"{MOVIES_FILE}{{,.gz,.bz2}}",
}


@dataclass(frozen=True)
class ExportLines:
    """An export's raw lines, their ordering columns, and tables of quarantined input.

    ``scratch`` holds the intermediate tables, which can be discarded once the lines are consumed.
    """

    ratings: DataFrame
    movies: DataFrame
    position: Sequence[str]
    set_aside: Mapping[str, DataFrame] = field(default_factory=dict)
    scratch: Sequence[DataFrame] = ()


@dataclass(frozen=True)
class _Export:
    spark: SparkSession
    location: str

    def _has_table(self, name: str) -> bool:
        return HadoopPath(self.spark, table_path(self.location, name)).exists()

    def _files(self, name: str) -> DataFrame:
        """Return a table's underlying files. ``content`` is only read if it is selected."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        if self._has_table(name):
            return reader.load(table_path(self.location, name))
        return reader.load(str(self.location), pathGlobFilter=_FILE_PATTERNS[name])

    def _digest(self, *names: str) -> str:
        digest = files_digest(union_tables(map(self._files, names)))
        if digest is None:
            expected = f"a {names[0]} table or files named {_FILE_PATTERNS[names[0]]}"
            raise FileNotFoundError(f"expected {expected} in {self.location}")
        return digest


class ZippedExport(_Export):
    """An export stored as a ``rating_archives`` table, a directory of zip files or one zip file."""

    def digest(self) -> str:
        """Return a digest that changes when a file is added, removed or modified."""
        return self._digest("rating_archives")

    def archives(self) -> DataFrame:
        """Read ``archive_id``, ``file_name`` and ``content``. Raw files get IDs in path order."""
        if self._has_table("rating_archives"):
            return read_table(self.spark, self.location, "rating_archives")
        files = self._files("rating_archives").selectExpr(
            "path AS file_name", "content"
        )
        archive_ids = with_row_number(
            files.select("file_name"), ["file_name"], "archive_id"
        )
        return lookup(files, archive_ids, "file_name").select(
            "archive_id", "file_name", "content"
        )

    def lines(self) -> ExportLines:
        """Unzip all archives once, quarantining corrupt ones as ``unreadable_archives``."""
        members = (RATINGS_FILE, MOVIES_FILE)
        blocks = materialize(archives.unzip_blocks(self.archives(), members))
        return ExportLines(
            *(
                archives.explode_member_lines(blocks.filter(F.col("member") == name))
                for name in members
            ),
            position=["archive_id", "line_no"],
            set_aside={"unreadable_archives": archives.unreadable_archives(blocks)},
            scratch=[blocks],
        )


class TextExport(_Export):
    """An export stored as ``rating_lines`` and ``movie_lines`` tables, or text files at any depth.

    Unlike zip archives, plain and bzip2 files are splittable, so large files are read in parallel.
    """

    def digest(self) -> str:
        """Return a digest that changes when a file is added, removed or modified."""
        return self._digest("rating_lines", "movie_lines")

    def read(self, name: str) -> DataFrame:
        """Read the rating or movie lines as ``line_id``, ``file_name`` and ``line``."""
        if self._has_table(name):
            return read_table(self.spark, self.location, name)
        return delimited.read_lines(
            self.spark, str(self.location), _FILE_PATTERNS[name]
        )

    def lines(self) -> ExportLines:
        """Read both the rating lines and the movie lines."""
        return ExportLines(
            self.read("rating_lines"), self.read("movie_lines"), ["line_id"]
        )

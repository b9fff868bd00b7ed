"""Features extracted from a movie's title and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is four ASCII digits in parentheses; genre tags are separated by a pipe.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"
TAG_SEPARATOR_PATTERN = r"\|"


def release_year(title_col: str = "title") -> Column:
    """Extract the first parenthesized year anywhere in the title, or null if there is none."""
    return F.regexp_extract(title_col, RELEASE_YEAR_PATTERN, 1).try_cast("int")


def split_genres(genres_col: str = "genres") -> Column:
    """Split the pipe-delimited genres as is, keeping empty and duplicate values."""
    return F.split(genres_col, TAG_SEPARATOR_PATTERN)


def genre_tags(genres_col: str = "genres") -> Column:
    """Return the distinct, non-empty genre tags. Case and whitespace are significant."""
    return F.array_distinct(F.array_remove(split_genres(genres_col), ""))

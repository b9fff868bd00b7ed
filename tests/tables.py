"""Helpers for building small input tables. All test data is synthetic."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def add_file(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to the input table ``table_name`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(rows, table_name), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_table_rows(data_dir: Path | str, table_name: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return [tuple(row.values()) for row in table.to_pylist()]


def build_zip_archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


LARGE_ID = 2**40
NOON = datetime(2024, 2, 1, 12)
NOON_TS = 1_706_788_800

# Edge cases that the test suite appends to the sample tables: IDs beyond 32 bits, nulls,
# duplicates, ties, boundary dates, and deliberately malformed titles, genres and lines.
EDGE_CASE_ROWS = {
    "movies": [
        (LARGE_ID, "2101: A (1984) B (1968)", "Drama|Drama||drama| Comedy"),
        (LARGE_ID + 1, None, None),
        (LARGE_ID + 2, "", ""),
        (LARGE_ID + 3, "Years (1994-1996) (12345) ( 1994 ) (１９９４)", "|"),
        (LARGE_ID + 4, "Twin (0001)", "Melodrama|\U0001f3ac"),
        (LARGE_ID + 5, "Twin (0001)", "Melodrama|Ａ"),
        (LARGE_ID + 6, "Never rated (9999)", "Unseen"),
    ],
    "ratings": [
        *[(LARGE_ID, LARGE_ID, 3.0, 948_023_999)] * 600,
        (LARGE_ID, LARGE_ID + 1, 10.0, 948_024_000),
        (LARGE_ID, LARGE_ID + 2, 0.0, 978_307_199),
        (LARGE_ID + 1, LARGE_ID + 3, 3.25, 0),
        (LARGE_ID + 1, LARGE_ID + 4, 4.0, 2**31 - 1),
        (LARGE_ID + 1, LARGE_ID + 5, 4.0, None),
        (LARGE_ID + 1, LARGE_ID + 99, 1.0, 950_616_000),
        (LARGE_ID + 2, LARGE_ID + 98, None, None),
        (-5, -5, 2.5, 946_684_800),
    ],
    "holdout_ratings": [
        *[(LARGE_ID, LARGE_ID + 3, 2.0, None)] * 2,
        (LARGE_ID + 1, LARGE_ID + 99, 5.0, 86_400 * 400),
        (LARGE_ID + 1, LARGE_ID + 1, None, 1),
        (LARGE_ID + 2, LARGE_ID, 3.5, 2),
        (LARGE_ID, LARGE_ID + 98, 1.25, 3),
        (LARGE_ID + 9, LARGE_ID + 6, 3.0, 4),
    ],
    "movie_updates": [
        *[(LARGE_ID, LARGE_ID, None, None, NOON)] * 2,
        (LARGE_ID + 1, LARGE_ID + 1, None, None, NOON),
        (LARGE_ID + 3, LARGE_ID + 2, "Later id (2001)", "A", NOON),
        (LARGE_ID + 2, LARGE_ID + 2, "Earlier id (2002)", "B", NOON),
        (LARGE_ID + 4, LARGE_ID + 50, "New (2024)", None, NOON),
        (LARGE_ID + 5, LARGE_ID + 50, "Late but old (2020)", "C", datetime(2024, 1, 1)),
    ],
    "rating_feed": [
        *[(LARGE_ID, LARGE_ID, LARGE_ID, 1.0, NOON_TS, NOON)] * 3,
        (LARGE_ID + 1, LARGE_ID, LARGE_ID, 2.0, NOON_TS, NOON),
        (LARGE_ID + 2, LARGE_ID, LARGE_ID, None, NOON_TS + 1800, NOON),
        (LARGE_ID + 3, LARGE_ID, LARGE_ID + 2, 4.0, NOON_TS + 3601, NOON),
        (LARGE_ID + 4, LARGE_ID, LARGE_ID, 4.5, NOON_TS + 86_400, NOON),
        (LARGE_ID + 5, LARGE_ID, LARGE_ID, 5.0, NOON_TS + 86_401, NOON),
        (LARGE_ID + 6, LARGE_ID, LARGE_ID + 1, 0.5, 948_024_000, datetime(2024, 3, 1)),
        (
            LARGE_ID + 7,
            LARGE_ID + 1,
            LARGE_ID + 5,
            1.5,
            None,
            datetime(2024, 2, 29, 23, 59, 59, 999_999),
        ),
        (
            LARGE_ID + 8,
            LARGE_ID + 7,
            LARGE_ID + 77,
            3.0,
            0,
            datetime(2024, 3, 10, 2, 30),
        ),
    ],
    "score_requests": [
        (LARGE_ID, LARGE_ID, LARGE_ID, NOON),
        (LARGE_ID + 1, LARGE_ID, LARGE_ID, NOON.replace(microsecond=1)),
        (LARGE_ID + 2, None, LARGE_ID, NOON),
        (LARGE_ID + 3, LARGE_ID + 2, LARGE_ID + 6, NOON),
        (LARGE_ID + 4, LARGE_ID + 1, LARGE_ID + 99, NOON),
    ],
    "rating_lines": [
        (LARGE_ID + i, "odd name/100%.dat", line)
        for i, line in enumerate(
            [
                "",
                " 007 :: 1 :: 3.50 :: 999999999999999999 ",
                "1::2::3::1000000000000000000",
                "1:::2::3::4",
                "1::2::3.::4",
                "1::2::NaN::4",
                "-1::+2::3e0::４",
                "1::2::3::4 ",
                "1::2::3::4\t",
                "1::2::3::4::",
                "5::2::0::0",
                "5::3::12.25::0",
            ]
        )
    ],
    "movie_lines": [
        (LARGE_ID + i, "odd name/movies.dat", line)
        for i, line in enumerate(
            [
                "1::Replaced (1990)::Drama",
                ' 01 ::"Quoted" Tale, The (1995):: Drama ',
                "2::A::B (1999)::Drama",
                "3",
                "3:::Colon",
                "x::No id::Drama",
                "",
            ]
        )
    ],
    "rating_archives": [
        (LARGE_ID, "none.zip", None),
        (LARGE_ID + 1, "text.zip", b"not a zip file"),
    ],
}

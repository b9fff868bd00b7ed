"""Read text members from zip archives.

Compressed members are not splittable, so each archive is decompressed by a single task. That task
only chunks the text into line-aligned blocks, which are repartitioned before being split and
parsed. This keeps a very large archive from causing a straggler task.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors can unzip without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 18

_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
        ("problem", pa.string()),
    ]
)
_BLOCKS_PER_BATCH = 64
# A corrupt archive must not emit any lines. Text up to this size is buffered until its checksum is
# verified; larger members are verified first in a separate decompression pass.
_HELD_BYTES = 128 << 20

# Errors raised by archives that are corrupt, encrypted or use an unsupported compression method.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_line_blocks(member: IO[bytes], block_bytes: int) -> Iterator[dict]:
    """Yield blocks of complete, LF-separated lines without the trailing newline."""
    line_no = 1
    while block := member.read(block_bytes) + member.readline():
        lines = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
        yield {"first_line_no": line_no, "text": lines.decode(errors="replace")}
        line_no += lines.count(b"\n") + 1


def _verify_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with archive.open(entry) as member:
        while member.read(BLOCK_BYTES):
            pass


def _unzip(
    content: bytes | None, members: Sequence[str], block_bytes: int
) -> Iterable[dict]:
    """Return the requested members' blocks, or one ``problem`` record for an unreadable archive."""
    if not content:
        return [{"problem": "no content"}]

    def iter_blocks() -> Iterator[dict]:
        for entry, name in selected_entries.items():
            with archive.open(entry) as member:
                for block in _iter_line_blocks(member, block_bytes):
                    yield {"member": name, **block}

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        basenames = {
            entry: entry.filename.rpartition("/")[2] for entry in archive.infolist()
        }
        selected_entries = {
            entry: name for entry, name in basenames.items() if name in members
        }
        for entry in basenames.keys() - selected_entries.keys():
            # Encryption or unsupported compression in an ignored member is not corruption.
            with suppress(RuntimeError):
                _verify_member(archive, entry)
        if sum(entry.file_size for entry in selected_entries) <= _HELD_BYTES:
            return list(iter_blocks())
        for entry in selected_entries:
            _verify_member(archive, entry)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return [{"problem": str(error) or type(error).__name__}]
    return iter_blocks()


def _unzip_batches(
    batches: Iterable[pa.RecordBatch], members: Sequence[str], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for archive in batch.to_pylist():
            for block in _unzip(archive.pop("content"), members, block_bytes):
                buffer.append({**archive, **block})
                if len(buffer) == _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def unzip_blocks(
    archives: DataFrame, members: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Decompress ``members``, matched by base name, into evenly partitioned blocks of text.

    Pass the result to `explode_member_lines` or `unreadable_archives`; materialize it to use both.
    """
    unzip = partial(_unzip_batches, members=tuple(members), block_bytes=block_bytes)
    return (
        archives.select("archive_id", "file_name", "content")
        .mapInArrow(unzip, from_arrow_schema(_BLOCK_SCHEMA))
        .repartition("archive_id", "member", "first_line_no")
    )


def explode_member_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with a 1-based ``line_no`` within each member."""
    source_cols = ["archive_id", "file_name", "member"]
    lines = blocks.select(
        *source_cols, "first_line_no", F.posexplode(F.split("text", "\n"))
    )
    return lines.selectExpr(
        *source_cols, "first_line_no + pos AS line_no", "col AS line"
    )


def unreadable_archives(blocks: DataFrame) -> DataFrame:
    """Return the archives that could not be read, with the error message in ``problem``."""
    return blocks.where("problem IS NOT NULL").select(
        "archive_id", "file_name", "problem"
    )

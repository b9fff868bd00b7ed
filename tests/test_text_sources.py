import gzip
import io
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest

from halfstar.plans import ingest
from halfstar.sources import archives, delimited
from halfstar.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import add_file, read_table_rows, build_zip_archive

ARCHIVE_MEMBERS = ("ratings.dat", "movies.dat")


def build_zip_with_unsupported_compression(member):
    """Build a ZIP archive whose central directory marks ``member`` as Deflate64-compressed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("ratings.dat", "1::2::3::4")
        archive.writestr("notes.txt", "notes")
        archive.getinfo(member).compress_type = 9
    return buffer.getvalue()


def test_rejected_lines_report_first_parse_error(table):
    # Synthetic, deliberately malformed lines.
    reason_by_line = {
        "  ": "empty line",
        "1,2,3,4": "not four fields",
        "1::2::3::4::web": "not four fields",
        "user::movie::rating::time": "user_id is not a number",
        "1:::2::3::4": "movie_id is not a number",
        "1::2::3,5::4": "rating is not a number",
        "1::2::3::2020-01-01": "ts is not a number",
    }
    lines = table(
        [[line] for line in [*reason_by_line, " 01 ::2:: 3.5::4 "]], "line string"
    )
    assert_same_rows(delimited.rejected_rating_lines(lines), reason_by_line.items())
    assert_same_rows(delimited.parse_valid_ratings(lines), [(1, 2, 3.5, 4)])


def test_ingest_loads_or_quarantines_each_line_once_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        loaded_df = ingest.ingest_rating_files(spark, odd_dir, tmp_path)
    quarantine_df = Store(spark, tmp_path).current().read("quarantine")
    rejected_df = quarantine_df.filter("kind = 'rating'")

    all_line_ids = [row[:1] for row in read_table_rows(odd_dir, "rating_lines")]
    assert_same_rows(
        loaded_df.select("line_id").union(rejected_df.select("line_id")), all_line_ids
    )
    assert quarantine_df.filter("file_name IS NULL OR reason IS NULL").isEmpty()
    assert (
        quarantine_df.filter("kind = 'movie' AND line = 'x::No id::Drama'").count() == 1
    )


def test_ingest_reads_plain_and_compressed_files_in_order(spark, tmp_path, configure):
    for subdir in ("a", "b"):
        (tmp_path / subdir).mkdir()
    revisions = "".join(
        f"{movie_id}::Take {revision}::\n"
        for revision in range(500)
        for movie_id in (1, 2)
    )
    (tmp_path / "a" / "movies.dat").write_text(revisions)
    (tmp_path / "b" / "movies.dat").write_text("2::Later file::X")
    (tmp_path / "a" / "ratings.dat").write_text("7::1::3::0\r\n")
    (tmp_path / "a" / "ratings.dat.bak").write_text("9::1::3::0\n")
    (tmp_path / "b" / "ratings.dat.gz").write_bytes(gzip.compress(b"8::2::4::0\n"))

    configure("spark.sql.files.maxPartitionBytes", "1000")
    loaded_df = ingest.ingest_rating_files(spark, tmp_path).select("user_id", "title")
    assert_same_rows(loaded_df, [(7, "Take 499"), (8, "Later file")])


def test_replace_delimiter_preserves_line_order(spark, odd_dir, tmp_path):
    lines = [
        *read_table_rows(odd_dir, "rating_lines"),
        (-1, "nested/" * 43 + "ratings.dat", "1::2"),
    ]
    add_file(tmp_path, "rating_lines", lines)
    ingest.replace_delimiter(spark, tmp_path, tmp_path / "output")
    expected = defaultdict(str)
    for _, file_name, line in sorted(lines):
        expected[file_name] += line.replace("::", "\t") + "\n"

    version = Store(spark, tmp_path / "output").current()
    actual = {}
    for file_name, source in version.read("sources").collect():
        part_files = Path(version.locate("text_files"), f"source={source}").glob(
            "part-*"
        )
        actual[file_name] = "".join(
            part.read_text("utf-8") for part in sorted(part_files)
        )
    assert actual == expected


@pytest.mark.parametrize("block_bytes", [1, 4, 1000])
def test_extracted_lines_are_independent_of_block_size(table, block_bytes):
    members = {
        "a/b/ratings.dat": "één\r\n\n\r\nx\ry\n last ",
        "movies.dat": "\n",
        "old_ratings.dat": "ignored",
        "ratings.dat.bak": "ignored",
    }
    rows = [
        (1, "a.zip", build_zip_archive(members)),
        (2, "b.zip", build_zip_archive({"ratings.dat": ""})),
    ]
    blocks = archives.unzip_blocks(
        table(rows, "rating_archives"), ARCHIVE_MEMBERS, block_bytes
    )
    lines = ["één", "", "", "x\ry", " last "]
    assert_same_rows(
        archives.explode_member_lines(blocks).drop("file_name"),
        [
            (1, "movies.dat", 1, ""),
            *((1, "ratings.dat", *line) for line in enumerate(lines, 1)),
        ],
    )


@pytest.mark.parametrize("held_bytes", [0, 1000])
def test_corrupt_archives_yield_no_lines_and_are_reported(
    table, monkeypatch, held_bytes
):
    monkeypatch.setattr(archives, "_HELD_BYTES", held_bytes)
    # Synthetic archives: the first is valid and the rest are deliberately corrupted.
    valid_zip = build_zip_archive(
        {"ratings.dat": "1::2::3::4\n", "notes.txt": "intact"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        None,
        b"",
        b"plain text",
        valid_zip[:-30],
        valid_zip.replace(b"intact", b"broken"),
    ]
    contents += [
        valid_zip.replace(b"::4", b"::5"),
        build_zip_with_unsupported_compression("ratings.dat"),
    ]
    rows = [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in enumerate(contents)
    ]
    blocks = archives.unzip_blocks(table(rows, "rating_archives"), ARCHIVE_MEMBERS)

    assert_same_rows(archives.explode_member_lines(blocks).select("archive_id"), [[0]])
    unreadable_df = archives.unreadable_archives(blocks).select("archive_id")
    assert_same_rows(unreadable_df, [[archive_id] for archive_id in range(1, 8)])


def test_unsupported_compression_is_allowed_for_ignored_members(table):
    df = table(
        [(1, "a.zip", build_zip_with_unsupported_compression("notes.txt"))],
        "rating_archives",
    )
    assert (
        archives.explode_member_lines(archives.unzip_blocks(df, ARCHIVE_MEMBERS))
        .first()
        .line
        == "1::2::3::4"
    )


def test_archive_scan_matches_sequential_read(spark, larger_dir, tmp_path):
    expected_lines, expected_unreadable = [], []
    for archive_id, _, content in read_table_rows(larger_dir, "rating_archives"):
        if not zipfile.is_zipfile(io.BytesIO(content or b"")):
            expected_unreadable.append([archive_id])
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for path in archive.namelist():
            if (member := path.split("/")[-1]) in ARCHIVE_MEMBERS:
                numbered_lines = enumerate(archive.read(path).splitlines(), 1)
                expected_lines += [
                    (archive_id, member, line_no, line.decode())
                    for line_no, line in numbered_lines
                ]

    assert_same_rows(ingest.scan_zip_lines(spark, larger_dir, tmp_path), expected_lines)
    unreadable_df = Store(spark, tmp_path).current().read("unreadable_archives")
    assert expected_unreadable
    assert_same_rows(unreadable_df.select("archive_id"), expected_unreadable)

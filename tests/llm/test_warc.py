import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from halfstar.llm.warc import read_archive_files, read_archives, write_archives
from halfstar.llm.warc_format import Compressor, parse_record, read_frames, build_record
from tests.faults import stopped_at_commit
from tests.llm.texts import generate_text

SCHEMA = (
    "page_id bigint, url string, html string, payload int, sha256 int, original_id int"
)


def generate_html_page(seed):
    """Generate a synthetic page with a short random body and boilerplate shared by all pages."""
    return f"<html><nav>{generate_text(0, 200)}</nav><p>{generate_text(seed, 15)}</p></html>"


@pytest.fixture
def archive(spark, table, tmp_path):
    def write_and_read(rows, name="archives", **options):
        pages_df = table([(*row, 0, 0, 0) for row in rows], SCHEMA).coalesce(2)
        write_archives(pages_df, str(tmp_path / name), **options)
        return read_archives(spark, str(tmp_path / name)).collect(), tmp_path / name

    return write_and_read


def test_round_trip_with_revisits_and_edge_cases(archive, either_size):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    special_chars = "\r\n\r\nWARC/1.1\r\n\x00😀"
    rows_with_original_ids = [
        *(
            ((i, f"http://example.org/{i}", generate_html_page(i)), None)
            for i in range(100, 130)
        ),
        *(((i, "http://example.org/same", at_threshold), 9) for i in (1, 5, 5, None)),
        *(((9, "http://example.org/last", at_threshold), None) for _ in range(2)),
        *(((i, None, below_threshold), None) for i in (2, 3)),
        *(((None, "", generate_html_page(1)), None) for _ in range(2)),
        ((10, "http://example.org/a b\r\nWARC-Type: revisit", special_chars), None),
        ((11, None, None), None),
        ((-12, None, ""), None),
        ((2**40, None, generate_text(1, 400_000)), None),
    ]
    records, _ = archive([row for row, _ in rows_with_original_ids])

    expected = Counter()
    for (page_id, _, html), original_id in rows_with_original_ids:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        expected[
            page_id,
            original_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_payload,
        ] += 1
    columns = (
        "page_id refers_to payload_bytes payload_digest record_type payload".split()
    )
    assert (
        Counter(tuple(record[name] for name in columns) for record in records)
        == expected
    )
    urls = {record.page_id: record.url for record in records}
    assert urls[10] == "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert urls[11] == "about:blank"


def test_records_decompress_independently_with_embedded_dictionary(archive):
    records, archive_dir = archive(
        [(i, f"u{i}", generate_html_page(i)) for i in range(300)], archive_bytes=100_000
    )
    files = {path.name: path.read_bytes() for path in archive_dir.rglob("*.warc.zst")}
    for record in records:
        data = files[record.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        headers, block = parse_record(decompressor.decompress(data[record.offset :]))
        assert headers["warc-target-uri"] == record.url and block.endswith(
            record.payload
        )
    decompressed = decompressor.stream_reader(
        io.BytesIO(data), read_across_frames=True
    ).readall()
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        b"</html>\r\n\r\n"
    )


def test_dictionary_improves_compression_and_archives_roll_over(archive):
    rows = [(i, f"u{i}", generate_html_page(i)) for i in range(2000)]
    _, with_dict_dir = archive(rows, "with")
    records, without_dict_dir = archive(
        rows, "without", sample_records=0, archive_bytes=200_000
    )
    sizes = [
        [p.stat().st_size for p in d.rglob("*.warc.zst")]
        for d in (with_dict_dir, without_dict_dir)
    ]
    assert sum(sizes[0]) < sum(sizes[1]) / 2
    assert len(records) == len(rows) and max(sizes[1]) < 205_000


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(None, None, None)] * 9])
def test_handles_empty_input_and_all_null_pages(archive, rows):
    assert len(archive(rows)[0]) == len(rows)


def test_archives_are_committed_atomically(spark, archive, tmp_path):
    first_batch, second_batch = (
        [(i, f"u{i}", generate_html_page(i)) for i in range(n)] for n in (250, 90)
    )
    archive_dir = str(tmp_path / "a b%é")
    with stopped_at_commit(1):
        archive(first_batch, archive_dir, archive_bytes=1)
    with pytest.raises(FileNotFoundError):
        read_archives(spark, archive_dir)
    assert len(archive(first_batch, archive_dir, archive_bytes=1)[0]) == 250

    with stopped_at_commit(1):
        archive(second_batch, archive_dir)
    assert read_archives(spark, archive_dir).count() == 250
    assert len(archive(second_batch, archive_dir)[0]) == 90


def test_ignores_orphaned_archives_and_rejects_truncated_archives(spark, archive):
    records, archive_dir = archive(
        [(i, f"u{i}", generate_html_page(i)) for i in range(20)]
    )
    (archive_path,) = archive_dir.rglob(records[-1].archive.rpartition("/")[2])
    archive_path.with_name("failed-attempt.warc.zst").write_bytes(
        archive_path.read_bytes()
    )
    assert read_archives(spark, str(archive_dir)).count() == 20
    assert read_archive_files(spark, str(archive_path.parent)).count() > 20

    # Deliberately truncate the file exactly at a record boundary.
    archive_path.write_bytes(archive_path.read_bytes()[: records[-1].offset])
    with pytest.raises(Exception, match="has changed since it was published"):
        read_archives(spark, str(archive_dir)).collect()


def test_detects_corrupted_frames():
    # Deliberately corrupt the archive by truncating it or flipping a bit.
    data = Compressor(b"", 3).frame(
        build_record({"WARC-Type": "response"}, generate_html_page(1).encode())
    )
    for corrupted in (data[:-3], data[:5], data[:-1] + bytes([data[-1] ^ 1])):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_frames(corrupted))

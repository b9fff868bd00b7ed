"""Read and write web pages as WARC files compressed with a Zstandard dictionary.

Records are too short to compress well individually. A dictionary, trained on a sample of records
and embedded in every archive, captures their common headers and markup.

Tasks write archives directly to their final paths, and Spark writes an index of them. A single
manifest then publishes the index atomically, so readers see all of a run's archives or none, and
never the orphaned files of a failed attempt::

    <folder>/archives/<run>/*.warc.zst
    <folder>/index/v000001-<id>/part-*.parquet
    <folder>/_versions/000001.json

Spark's built-in writers can't set a file extension, so tasks use Arrow's filesystem API. The folder
may be on HDFS, S3, Google Cloud Storage, Azure or a shared mount.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.files import HadoopPath
from halfstar.llm.warc_format import (
    Compressor,
    build_message,
    parse_message,
    parse_record,
    read_frames,
    build_record,
)
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize
from halfstar.sources.store import Store

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 << 20
_DICTIONARY_BYTES = 110 << 10
# Dictionary training limits: maximum bytes sampled per page and minimum number of samples.
_SAMPLE_PAGE_BYTES, _LEAST_SAMPLES = 32 << 10, 8
_BATCH_BYTES, _TASK_BYTES = 8 << 20, 128 << 20
_INDEX_SCHEMA = "archive string, n_bytes bigint, sha256 string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    sample_records: int = 1000,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and publish the archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisits of it. Null ids sort first, and rows
    tied for the largest id are all responses. A null html becomes an empty payload and a null url
    becomes ``about:blank``; invalid URL characters are percent-encoded. Other columns are ignored.

    The dictionary is trained on at most ``sample_records`` records. Very small inputs are written
    without one, and an empty table produces no archive. Archives roll over at ``archive_bytes``.
    Writing to the same folder again, even after an interrupted run, publishes a new version.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    warc_date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    dictionary = _train_dictionary(payloads_df, sample_records, warc_date, level)
    store = Store(pages.sparkSession, folder)
    archives_path = store.new_part("archives")
    uri = HadoopPath(store.spark, f"{store.root}/{archives_path}").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, (fs, directory) = Compressor(
            dictionary, level
        ), _resolve_file_system(uri)
        fs.create_dir(directory)
        records = (
            _build_page_record(warc_date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        frames = map(compressor.frame, records)
        for first_frame in frames:
            filename = uuid.uuid4().hex + SUFFIX
            content = bytearray(compressor.leading_frame + first_frame)
            while len(content) < archive_bytes and (frame := next(frames, None)):
                content += frame
            with fs.open_output_stream(
                f"{directory}/{filename}", compression=None
            ) as archive:
                archive.write(content)
            size = len(content)
            digest = hashlib.sha256(content).hexdigest()
            yield pa.record_batch(
                {"archive": [filename], "n_bytes": [size], "sha256": [digest]}
            )

    # Deduplicate payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    hashed_df = payloads_df.withColumn("sha256", F.sha2("payload", 256))
    targets_df = materialize(
        _find_revisit_targets(hashed_df.where(F.length("payload") >= min_revisit_bytes))
    )
    joined_df = lookup(hashed_df, targets_df, "sha256").drop("sha256")
    store.publish(
        {"index": joined_df.mapInArrow(write_partition, _INDEX_SCHEMA)},
        notes={"archives": archives_path},
    )
    discard(targets_df)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit record from a folder's latest published archives.

    Returns the ``archive`` and the record's ``offset`` in it, ``record_type``, ``page_id``, ``url``,
    the page that a revisit ``refers_to``, the declared ``payload_bytes`` and ``payload_digest``,
    and the ``payload``, which is null for a revisit. Raises an error if the folder has no published
    version. A missing or corrupt archive fails the job.
    """
    version = Store(spark, folder).current()
    uri = HadoopPath(spark, version.locate("archives")).uri()
    index_df = version.read("index")

    def load_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        fs, directory = _resolve_file_system(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{directory}/{entry['archive']}") as archive:
                content = archive.read()
            if hashlib.sha256(content).hexdigest() != entry["sha256"]:
                raise ValueError(
                    f"{entry['archive']} has changed since it was published"
                )
            yield f"{uri}/{entry['archive']}", content

    (total_bytes,) = index_df.agg(F.zeroifnull(F.sum("n_bytes"))).first()
    n_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    repartitioned_df = index_df.repartition(n_partitions)
    return repartitioned_df.mapInArrow(
        lambda batches: _read_record_batches(load_archives(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plain folder of archives that has no index, with the same schema as `read_archives`."""

    def load_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from (
                (path.as_py(), content.as_py()) for path, content in zip(*batch.columns)
            )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    archives_df = files_df.select("path", "content")
    return archives_df.mapInArrow(
        lambda batches: _read_record_batches(load_archives(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _find_revisit_targets(hashed_df: DataFrame) -> DataFrame:
    """Return the id and url of the canonical page (largest id) for each duplicated payload."""
    canonical_page = F.expr(
        "max(struct(page_id AS original_id, url AS original_url)) AS last"
    )
    grouped_df = hashed_df.groupBy("sha256").agg(
        canonical_page, F.count("*").alias("n")
    )
    return grouped_df.where("n > 1").select("sha256", "last.*")


def _train_dictionary(
    payloads_df: DataFrame, n_records: int, warc_date: str, level: int
) -> bytes:
    sample_key = F.pmod(
        F.xxhash64("page_id", "url"), F.lit(max(payloads_df.count(), 1))
    )
    truncated_df = payloads_df.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_PAGE_BYTES)
    )
    sample = (
        truncated_df.where(sample_key < n_records)
        .orderBy(sample_key, "page_id")
        .limit(n_records)
        .collect()
    )
    if len(sample) < _LEAST_SAMPLES:
        return b""
    records = [_build_page_record(warc_date, **page.asDict()) for page in sample]
    # Fixing the segment and match lengths skips the trainer's parameter search.
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=256, d=8, level=level
    )
    return dictionary.as_bytes()


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None = None,
    original_url: str | None = None,
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original_id is not None and original_id != page_id
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original_url),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return build_record(
        warc_headers,
        build_message("HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload),
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _read_record_batches(
    archives: Iterable[tuple[str, bytes]],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in archives:
        for offset, data in read_frames(content):
            warc_headers, block = parse_record(data)
            if warc_headers["warc-type"] in ("response", "revisit"):
                rows.append(
                    {
                        "archive": path,
                        "offset": offset,
                        **_parse_page(warc_headers, block),
                    }
                )
                buffered_bytes += len(data)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_page(warc_headers: dict[str, str], block: bytes) -> dict[str, object]:
    def parse_optional_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    http_headers, payload = parse_message(block)
    return {
        "record_type": warc_headers["warc-type"],
        "page_id": parse_optional_int(warc_headers.get("warc-page-id")),
        "url": warc_headers["warc-target-uri"],
        "refers_to": parse_optional_int(warc_headers.get("warc-refers-to-page-id")),
        "payload_bytes": parse_optional_int(http_headers.get("content-length")),
        "payload_digest": warc_headers.get("warc-payload-digest", "").removeprefix(
            "sha1:"
        )
        or None,
        "payload": payload if warc_headers["warc-type"] == "response" else None,
    }

"""Serialize and parse WARC 1.1 records and archives, using the WARC Zstandard framing.

An archive starts with a skippable frame containing a dictionary. Each record follows in its own
frame, compressed with that dictionary, which allows random access by offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import zstandard

# Skippable frames use magic numbers 0x184D2A50 to 0x184D2A5F; one of them marks the dictionary.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a message in the format shared by WARC and HTTP, omitting headers set to None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    header_parts = (
        line.partition(":") for line in header_bytes.decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in header_parts}, body


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record."""
    return build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    headers, body = parse_message(data)
    content_length = int(headers.get("content-length", 0))
    if not data.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("a frame doesn't hold exactly one WARC record")
    return headers, body[:content_length]


class Compressor:
    """Compresses records into frames with a shared ``dictionary``, or without one if it is empty."""

    def __init__(self, dictionary: bytes, level: int):
        header = struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY, len(dictionary))
        self.leading_frame = header + dictionary if dictionary else b""
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        self.frame = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        ).compress


def read_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record frame. Raises on corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        if len(archive) - position < _HEADER_BYTES:
            raise ValueError("the archive is cut off")
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, position)
        if magic & ~0xF == _SKIPPABLE:
            position += _HEADER_BYTES + size
            if position > len(archive):
                raise ValueError("the archive is cut off")
            if magic == _DICTIONARY:
                decompressor = _create_decompressor(archive[position - size : position])
            continue

        offset = position
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            if not (data := archive[position : position + _READ_BYTES]):
                raise ValueError("the archive is cut off")
            chunks.append(frame_decoder.decompress(data))
            position += len(data) - len(frame_decoder.unused_data)
        yield offset, b"".join(chunks)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    # Other writers may compress the dictionary itself.
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

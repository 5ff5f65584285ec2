"""Read and write WARC (ISO 28500) records: header lines and a content block, uncompressed or gzip-compressed."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Headers = dict[str, str]

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header with an 8-byte extra field, "YL", that stores the length of the compressed data.
# Other readers ignore the field. It allows a record to be skipped without decompressing it.
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"YL\x08\x00"
)
_LENGTH_BYTES = _TRAILER_BYTES = 8
_HEADER_CHUNK_BYTES = 1024


def compress_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Serialize a record as a gzip member, dropping null headers, escaping line breaks and setting Content-Length."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    escaped_lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_text = "\r\n".join(
        ["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}"]
    )
    record = b"".join([header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(record) + compressor.flush()
    return b"".join(
        [
            _SIZED_MEMBER_PREFIX,
            len(deflated).to_bytes(_LENGTH_BYTES, "little"),
            deflated,
            _gzip_trailer(record),
        ]
    )


def read_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that lazily reads its block.

    A block that is not read before advancing to the next record is skipped: by seeking in uncompressed files, without
    decompression in files written with :func:`compress_record`, and by decompressing and discarding in other gzip files.
    """
    while (prefix := file.read(len(_SIZED_MEMBER_PREFIX))) == _SIZED_MEMBER_PREFIX:
        length = int.from_bytes(_read_exactly(file, _LENGTH_BYTES), "little")
        yield _parse_sized_record(
            _read_exactly(file, length), _read_exactly(file, _TRAILER_BYTES)
        )
    file.seek(-len(prefix), io.SEEK_CUR)
    yield from _read_streamed_records(
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )


def split_http(headers: Headers, block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. The head is None for non-HTTP blocks."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _parse_sized_record(
    deflated: bytes, trailer: bytes
) -> tuple[Headers, Callable[[], bytes]]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    buffer = decompressor.decompress(deflated, _HEADER_CHUNK_BYTES)
    while not (header_end := _HEADER_END_PATTERN.search(buffer)):
        if not (
            chunk := decompressor.decompress(
                decompressor.unconsumed_tail, _HEADER_CHUNK_BYTES
            )
        ):
            raise ValueError("a record ends within its headers")
        buffer += chunk
    headers = _parse_headers(buffer[: header_end.start()])

    def read_block() -> bytes:
        record = buffer + decompressor.decompress(decompressor.unconsumed_tail)
        if _gzip_trailer(record) != trailer:
            raise ValueError("a record does not match its checksum")
        return record[
            header_end.end() : header_end.end() + int(headers["content-length"])
        ]

    return headers, read_block


def _read_streamed_records(
    stream: BinaryIO,
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    lines: list[bytes] = []
    for line in iter(stream.readline, b""):
        if line.strip():
            lines.append(line)
            if not lines[0].startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
        elif lines:
            headers = _parse_headers(b"".join(lines).rstrip())
            lines = []
            length, block_offset = int(headers["content-length"]), stream.tell()
            yield headers, lambda size=length: _read_exactly(stream, size)
            if length and stream.tell() == block_offset:
                stream.seek(length - 1, io.SEEK_CUR)
                _read_exactly(stream, 1)
    if lines:
        raise ValueError("a record ends within its headers")


def _parse_headers(raw_headers: bytes) -> Headers:
    """Parse the headers after the version line, joining the values of repeated headers with commas."""
    headers: Headers = {}
    for line in _FOLDED_LINE_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


def _gzip_trailer(record: bytes) -> bytes:
    return struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the file ends within a record")
    return data

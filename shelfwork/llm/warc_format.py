"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from gzip import BadGzipFile, GzipFile
from hashlib import sha1
from io import BufferedReader
from typing import BinaryIO

# Input whose headers reach this size is rejected as not being a WARC record.
MAX_HEADER_BYTES = 16 << 20

_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t\r]*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised when WARC, gzip or HTTP data is malformed."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        fields.encode(),
        len(block),
        block,
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, with lowercase names, and the content block of each record in a plain or gzipped stream.

    Only one record is held in memory at a time. I/O errors propagate unchanged and are not treated as corruption.
    """
    stream = BufferedReader(archive, _READ_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = GzipFile(fileobj=stream)
    try:
        while version_line := stream.readline(MAX_HEADER_BYTES):
            if version_line.isspace():
                continue
            if not version_line.startswith(b"WARC/"):
                raise FormatError("not a WARC record")
            headers = _read_headers(stream)
            yield headers, _read_block(stream, headers.get("content-length", ""))
    except (BadGzipFile, EOFError, zlib.error) as error:
        raise FormatError("broken compression") from error


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTML response with chunked transfer encoding, or only its header section if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoding any chunked transfer encoding and discarding chunk extensions and trailers."""
    header_separator = _BLANK_LINE.search(response)
    if not header_separator:
        raise FormatError("no HTTP head")
    position, chunks = header_separator.end(), []
    if not _IS_CHUNKED.search(response, 0, header_separator.start()):
        return response[position:]
    while size_line := _CHUNK_SIZE.match(response, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if response[end : end + 2] != b"\r\n":
            break
        chunks.append(response[size_line.end() : end])
        position = end + 2
    raise FormatError("broken chunk framing")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    lines, remaining_bytes = [], MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)).strip():
        lines.append(
            lines.pop().rstrip() + line if lines and line[:1] in b" \t" else line
        )
        remaining_bytes -= len(line)
    if not remaining_bytes:
        raise FormatError("not a WARC record")
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r\n") for name, _, value in fields}


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so memory use is bounded by the remaining data even if ``content_length`` is wrong."""
    chunks = []
    remaining_bytes = int(content_length) if content_length.isdecimal() else -1
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, _READ_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise FormatError("truncated record")
    return b"".join(chunks)

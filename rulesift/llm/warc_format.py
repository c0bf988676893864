"""Encode and decode individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

type Headers = dict[str, list[str]]

# A gzip member ends with its uncompressed size as four little-endian bytes. Keeping the size
# below 16 MiB guarantees that the last byte is zero.
_MAX_MEMBER_BYTES = (1 << 24) - 1


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, or several if it exceeds ``_MAX_MEMBER_BYTES``.

    The output always ends with a NUL byte.
    """
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    record = b"".join([head.encode(), block, b"\r\n\r\n"])
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], level=1, wbits=31)
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )


def _read_headers(stream: io.BufferedReader) -> Headers:
    headers: Headers = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    return headers


def decode_records(archive: pa.Buffer) -> Iterator[tuple[Headers, bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed or gzipped archive.

    Header names are lowercased.
    """
    source = pa.BufferReader(archive)
    if archive[:2].to_pybytes() == b"\x1f\x8b":
        source = pa.CompressedInputStream(source, "gzip")
    stream = io.BufferedReader(source, 1 << 16)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        headers = _read_headers(stream)
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record is cut short or states no length")
        yield headers, block

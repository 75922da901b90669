"""Read and write WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 15
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class Record(NamedTuple):
    """A parsed WARC record and the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None


class _FramingError(ValueError):
    """Raised when a valid gzip member does not contain exactly one record."""


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def compress_record(
    headers: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Encode one gzip member, omitting null headers and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, one chunk at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""

    def next_offset(self) -> int | None:
        """Return the byte offset of the next member, or None at the end of the stream."""
        self._unread = self._unread or self._stream.read(_CHUNK_BYTES)
        return self._stream.tell() - len(self._unread) if self._unread else None

    def inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            compressed = self._unread or self._stream.read(_CHUNK_BYTES)
            chunk = decompressor.decompress(compressed, _CHUNK_BYTES)
            if not (compressed or chunk or decompressor.eof):
                raise zlib.error("the file ends within it")
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def skip_damage(self, offset: int) -> None:
        """Skip corrupt data by advancing to the next gzip magic bytes after ``offset``."""
        self._stream.seek(offset + 1)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (chunk := self._stream.read(_CHUNK_BYTES)):
            buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        self._unread = b"".join(buffer.partition(_GZIP_MAGIC)[1:])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member's headers and block, stopping decompression if it exceeds Content-Length."""
    data = bytearray()
    for chunk in chunks:
        data += chunk
        if _BLANK_LINE in data[-len(chunk) - 3 :] or not b"WARC/".startswith(data[:5]):
            break
    raw_headers, separator, body = data.partition(_BLANK_LINE)
    if not (separator and raw_headers.startswith(b"WARC/")):
        raise _FramingError("no WARC header")
    headers = _parse_headers(raw_headers)
    length = parse_header_int(headers.get("content-length"))
    if length is None or length < 0:
        raise _FramingError("no valid Content-Length")
    for chunk in chunks:
        body += chunk
        if len(body) > length + len(_BLANK_LINE):
            break
    if body[length:] != _BLANK_LINE:
        raise _FramingError("the block does not end where Content-Length says")
    return headers, bytes(body[:length])


def parse_header_int(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if missing or invalid."""
    try:
        number = int(value or "")
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def _check_digest(
    headers: Mapping[str, str], part: str, content: bytes | None
) -> str | None:
    digest_header = headers.get(f"warc-{part}-digest")
    if digest_header is None or content is None:
        return None
    label, _, value = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return f"the {part} digest has an unknown algorithm"
    digest = hashlib.new(algorithm, content).digest()
    encodings = base64.b32encode(digest).decode().rstrip("="), digest.hex().upper()
    return (
        None
        if value.upper().rstrip("=") in encodings
        else f"the {part} digest does not match"
    )


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    if headers.get("warc-type") == "revisit":
        payload = None
    digest_error = _check_digest(headers, "block", block)
    digest_error = digest_error or _check_digest(headers, "payload", payload)
    return Record(offset, headers, http_headers, payload, digest_error)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding only one in memory at a time.

    Corrupt data is reported as a record with ``problem`` set; reading resumes at the next member.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.next_offset()) is not None:
        try:
            yield _build_verified_record(offset, *_parse_member(reader.inflate()))
        except (_FramingError, zlib.error) as error:
            reader.skip_damage(offset)
            yield Record(offset, {}, {}, None, f"unreadable member: {error}")

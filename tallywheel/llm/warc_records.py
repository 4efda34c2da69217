"""The WARC file format (ISO 28500): reading records lazily, headers first, and writing them as gzip members."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from io import SEEK_CUR
from typing import BinaryIO
from urllib.parse import quote

GZIP_MAGIC, GZIP_HAS_EXTRA = b"\x1f\x8b", 4
# A gzip header with the format's optional "sl" field: the member's compressed and uncompressed lengths.
GZIP_HEADER_FORMAT = "<2sBBIBBH2sHII"
GZIP_HEADER_BYTES = struct.calcsize(GZIP_HEADER_FORMAT)
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
FIELD_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})")
CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
RECORD_END = b"\r\n\r\n"
HEAD_STEP = 1 << 9
READ_STEP = 1 << 12
SKIP_STEP = 1 << 20
MAX_HEADER_BYTES = 16 << 20


class MalformedArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated mid-record."""


class Record:
    """A WARC record with parsed headers, keyed by lowercase name. The content block is read lazily."""

    def __init__(self, headers: dict[str, str], stream: _DecompressingReader):
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError("A record has no valid Content-Length.")
        self.headers = headers
        self.unread = int(headers["content-length"])
        self._stream = stream
        self._http: tuple[int | None, dict[str, str]] | None = None

    def http(self) -> tuple[int | None, dict[str, str]]:
        """Return the status code and headers of the block's HTTP message, if there is one."""
        if self._http is None:
            is_http = (
                self.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            )
            header_bytes = (
                self._stream.read_head(min(self.unread, MAX_HEADER_BYTES))
                if is_http
                else b""
            )
            self.unread -= len(header_bytes)
            first_line, fields = _parse_headers(header_bytes)
            status_match = STATUS_LINE_PATTERN.match(first_line)
            self._http = (int(status_match[1]) if status_match else None, fields)
        return self._http

    def read_payload(self) -> bytes:
        """Read the block after any HTTP headers, decoding chunked transfer encoding if present."""
        is_chunked = "chunked" in self.http()[1].get("transfer-encoding", "").lower()
        body, self.unread = self._stream.read(self.unread), 0
        return _decode_chunked_body(body) if is_chunked else body


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file. Each record is readable only until the iterator advances."""
    stream = _DecompressingReader(file)
    while stream.skip_line_ends():
        version, headers = _parse_headers(stream.read_head(MAX_HEADER_BYTES))
        if not version.startswith("WARC/"):
            raise MalformedArchiveError(f"A record starts with {version[:40]!r}.")
        record = Record(headers, stream)
        yield record
        stream.skip(record.unread)


def serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting null fields. Control characters are percent-encoded to prevent CRLF injection."""
    lines = [first_line]
    for name, value in fields.items():
        if not FIELD_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot be the name of a header.")
        if value is not None:
            lines.append(
                f"{name}: {CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
            )
    return "\r\n".join(lines).encode() + RECORD_END


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member whose header stores its length, so readers can seek past it."""
    record = (
        serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + RECORD_END
    )
    deflater = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body_and_trailer = (
        deflater.compress(record)
        + deflater.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    lengths = (GZIP_HEADER_BYTES + len(body_and_trailer), len(record))
    return (
        struct.pack(
            GZIP_HEADER_FORMAT,
            GZIP_MAGIC,
            zlib.DEFLATED,
            GZIP_HAS_EXTRA,
            0,
            0,
            255,
            12,
            b"sl",
            8,
            *lengths,
        )
        + body_and_trailer
    )


class _DecompressingReader:
    """A buffered reader for a plain or gzipped file that decompresses on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._zipped = file.read(2) == GZIP_MAGIC
        file.seek(0)
        self._buffer = bytearray()
        self._inflater = None
        # The current gzip member's end offset in the file, if declared, and its remaining uncompressed bytes.
        self._member_end: int | None = None
        self._member_left = 0

    def skip_line_ends(self) -> bool:
        """Skip line endings up to the next record. Return False at end of file."""
        self._buffer = self._buffer.lstrip(b"\r\n")
        while not self._buffer and self._fill(HEAD_STEP):
            self._buffer = self._buffer.lstrip(b"\r\n")
        return bool(self._buffer)

    def read_head(self, limit: int) -> bytes:
        """Read up to and including the next blank line, but at most ``limit`` bytes."""
        while (
            not (blank_line := BLANK_LINE_PATTERN.search(self._buffer, 0, limit))
            and len(self._buffer) < limit
        ):
            if not self._fill(max(HEAD_STEP, len(self._buffer))):
                raise MalformedArchiveError("The file ends within a record's headers.")
        return self.read(blank_line.end() if blank_line else limit)

    def read(self, count: int) -> bytes:
        while len(self._buffer) < count:
            if not self._fill(min(count - len(self._buffer), SKIP_STEP)):
                raise MalformedArchiveError("The file ends within a record.")
        data = bytes(self._buffer[:count])
        del self._buffer[:count]
        return data

    def skip(self, count: int) -> None:
        """Skip ``count`` bytes by seeking where possible, otherwise by decompressing and discarding them in chunks."""
        unbuffered_bytes = count - len(self._buffer)
        ends_member = (
            self._member_end is not None
            and self._member_left - unbuffered_bytes == len(RECORD_END)
        )
        if unbuffered_bytes > 0 and (ends_member or not self._zipped):
            self._file.seek(
                (
                    self._member_end
                    if self._zipped
                    else self._file.tell() + unbuffered_bytes
                )
                - 1
            )
            if not self._file.read(1):
                raise MalformedArchiveError("The file ends within a record.")
            self._buffer, self._inflater = bytearray(), None
            return
        while count:
            count -= len(self.read(min(count, SKIP_STEP)))

    def _fill(self, max_bytes: int) -> bool:
        data = self._inflate(max_bytes) if self._zipped else self._file.read(max_bytes)
        self._buffer += data
        return bool(data)

    def _inflate(self, max_bytes: int) -> bytes:
        while True:
            if self._inflater is not None and not self._inflater.eof:
                raw = self._inflater.unconsumed_tail or self._file.read(
                    max(max_bytes, READ_STEP)
                )
            elif not (raw := self._begin_member()):
                return b""
            data = self._inflater.decompress(raw, max_bytes)
            self._member_left -= len(data)
            if data:
                return data
            if not raw and not self._inflater.eof:
                raise MalformedArchiveError("The file ends within a gzip member.")

    def _begin_member(self) -> bytes:
        if self._inflater is not None:
            self._file.seek(-len(self._inflater.unused_data), SEEK_CUR)
        start = self._file.tell()
        raw = self._file.read(READ_STEP)
        self._inflater, self._member_end = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if raw else None
        ), None
        if len(raw) >= GZIP_HEADER_BYTES:
            (
                _,
                _,
                flags,
                *_,
                field_id,
                field_size,
                compressed_size,
                uncompressed_size,
            ) = struct.unpack_from(GZIP_HEADER_FORMAT, raw)
            if (
                flags & GZIP_HAS_EXTRA
                and (field_id, field_size) == (b"sl", 8)
                and compressed_size > GZIP_HEADER_BYTES
            ):
                self._member_end, self._member_left = (
                    start + compressed_size,
                    uncompressed_size,
                )
        return raw


def _parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    """Return the first line and the fields keyed by lowercase name. Values of a repeated field are joined by commas."""
    first_line, *lines = FOLDED_LINE_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if it isn't validly chunked, as many crawlers store it decoded."""
    chunks, position = [], 0
    while match := CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        position = min(match.end() + size, len(body))
        chunks.append(body[match.end() : position])
    return body

"""WARC 1.1 record serialization (plain or one gzip member each) and byte-range archive reads."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa

from cohortlake.sources.object_store import open_file

BLANK_LINE = b"\r\n\r\n"

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)++\r\n")
_MAX_HEADER_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 13


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, adding the ``Content-Length`` header."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, 1, _GZIP_WINDOW) if compress else record


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields (keyed by lowercase name) and content block."""
    record = zlib.decompress(raw, _GZIP_WINDOW) if raw.startswith(_GZIP_MAGIC) else raw
    header, _, rest = record.partition(BLANK_LINE)
    return _parse_header_fields(header), rest[: -len(BLANK_LINE)]


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


class Split:
    """A buffered byte range of an archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._data = file.read_at(
            min(end + _READ_CHUNK_BYTES, self._size) - start, start
        )

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes from an offset in or after this split, or fewer at end of file."""
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if offset + length <= self._start + len(self._data):
            return self._data[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed candidate starting in this split."""
        magic = re.compile(re.escape(_GZIP_MAGIC if self._is_gzip else _MAGIC))
        find_end = self._member_end if self._is_gzip else self._record_end
        for match in magic.finditer(self._data):
            offset = self._start + match.start()
            if offset < self._end and (successor := find_end(offset)):
                yield offset, successor

    def _record_end(self, offset: int) -> int | None:
        prefix = self.read(offset, _READ_CHUNK_BYTES)
        while _may_be_truncated(prefix) and (
            chunk := self.read(offset + len(prefix), len(prefix))
        ):
            prefix += chunk
        if length := _record_length(prefix):
            end = offset + length
            return (
                end
                if self.read(end - len(BLANK_LINE), len(BLANK_LINE)) == BLANK_LINE
                else None
            )
        return None

    def _member_end(self, offset: int) -> int | None:
        """Return a gzip member's end offset, or ``None`` unless it holds exactly one record.

        Decompresses in small chunks and buffers only enough to parse the header.
        """
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        prefix = b""
        length = 0
        while not decompressor.eof:
            if not (compressed := self.read(offset, _READ_CHUNK_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if _may_be_truncated(prefix):
                prefix += decompressed
            offset = offset + len(compressed)
            length = length + len(decompressed)
        return (
            offset - len(decompressor.unused_data)
            if _record_length(prefix) == length
            else None
        )


@contextmanager
def open_split(path: str, start: int, end: int) -> Iterator[Split]:
    """Open an archive's byte range from ``start`` to ``end`` as a :class:`Split`."""
    with open_file(path) as file:
        yield Split(file, start, end)


def _may_be_truncated(prefix: bytes) -> bool:
    return (
        BLANK_LINE not in prefix
        and b"\n" + _MAGIC not in prefix
        and len(prefix) < _MAX_HEADER_BYTES
    )


def _record_length(prefix: bytes) -> int | None:
    """Return a record's total length from its leading bytes, or ``None`` for a malformed header."""
    header = _HEADER.match(prefix)
    length_match = header and re.search(
        rb"(?i)\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", header[0]
    )
    return (
        header.end() + int(length_match[1]) + len(BLANK_LINE) if length_match else None
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}

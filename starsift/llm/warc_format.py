"""Encode WARC records (ISO 28500) and read them from files, either uncompressed or as one gzip member each."""

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote, urlparse

from pyarrow import NativeFile, fs

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 16
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields that are None and percent-encoding control characters in values."""
    header_fields = {
        name: value for name, value in fields.items() if value is not None
    } | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in header_fields.items()]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line)
                for line in lines
            ),
        ]
    )
    record = b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


class ArchiveSplit:
    """A byte range of an archive file, buffered in memory. Records that start in the range may be read past its end."""

    def __init__(self, file: NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._held = file.read_at(end - start + _MAX_READ_BYTES, start)
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def magic_offsets(self) -> Iterator[int]:
        """Yield every offset in the range that matches the record magic bytes, including those inside payloads."""
        for match in re.finditer(
            re.escape(_GZIP_MAGIC if self._compressed else _PLAIN_MAGIC), self._held
        ):
            if self._start + match.start() < self._end:
                yield self._start + match.start()

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at ``offset``."""
        if self._compressed:
            return self._inflate(offset)
        header = _parse_header(lambda size: self._read(offset, size))
        if (
            header is None
            or self._read(offset + header.block_end, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
        ):
            return None
        return offset + header.block_end + len(_DOUBLE_CRLF)

    def record(self, offset: int) -> tuple[WarcRecord, int]:
        """Return the record at ``offset`` and the next offset. Raises ``ValueError`` unless it is one complete record."""
        parts = []
        end = (
            self._inflate(offset, parts) if self._compressed else self.successor(offset)
        )
        if end is not None:
            content = (
                b"".join(parts)
                if self._compressed
                else self._read(offset, end - offset)
            )
            header = _parse_header(lambda size: content[:size])
            if header is not None and content[header.block_end :] == _DOUBLE_CRLF:
                return (
                    WarcRecord(
                        header.fields, content[header.block_start : header.block_end]
                    ),
                    end,
                )
        raise ValueError(f"no whole WARC record at byte {offset}")

    def _read(self, offset: int, size: int) -> bytes:
        size = max(0, min(size, self._size - offset))
        buffer_offset = offset - self._start
        if size and buffer_offset + size > len(self._held):
            return self._file.read_at(size, offset)
        return self._held[buffer_offset : buffer_offset + size]

    def _inflate(self, offset: int, parts: list[bytes] | None = None) -> int | None:
        """Decompress the gzip member at ``offset``, into ``parts`` if given. Return its end offset, or None if invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        size = _INITIAL_READ_BYTES
        while not decompressor.eof and (chunk := self._read(offset, size)):
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if parts is not None:
                parts.append(content)
            offset = offset + len(chunk)
            size = _MAX_READ_BYTES
        return offset - len(decompressor.unused_data) if decompressor.eof else None


class _Header(NamedTuple):
    fields: dict[str, str]
    block_start: int
    block_end: int


def _parse_header(read_prefix) -> _Header | None:
    """Parse a record header, or return None if invalid. ``read_prefix(n)`` returns the record's first n bytes."""
    head = read_prefix(_INITIAL_READ_BYTES)
    if not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return None
    head, separator, _ = (
        head if _DOUBLE_CRLF in head else read_prefix(_MAX_HEADER_BYTES)
    ).partition(_DOUBLE_CRLF)
    lines = _LINE_FOLDING.sub(" ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not separator or not re.fullmatch(
        "[0-9]{1,18}", length := fields.get("content-length", "")
    ):
        return None
    return _Header(
        fields, len(head) + len(separator), len(head) + len(separator) + int(length)
    )

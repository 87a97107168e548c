"""Locate and parse the WARC records in a file's byte range, uncompressed or gzipped per record.

All positions are relative to the start of the range.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_READ_AHEAD = 1 << 12
_INFLATE_BYTES = 1 << 13
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAGIC = re.compile(rb"WARC/\d\.\d\d?\r\n")
_MAGIC_BYTES = len(b"WARC/0.18\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


class Record(NamedTuple):
    """A WARC record's header and content block, and the position of the next record."""

    head: bytes
    block: bytes
    successor: int

    def parts(self) -> tuple[str, str | None, bytes]:
        """Return the WARC headers, the HTTP headers (None if absent) and the payload."""
        warc_headers = self.head.decode(errors="replace")
        if _HTTP_CONTENT_TYPE.search(self.head):
            http_headers, separator, payload = self.block.partition(_BLANK_LINE)
            if separator:
                return warc_headers, http_headers.decode("latin-1"), payload
        return warc_headers, None, self.block


def open_range(file: pa.NativeFile, start: int, size: int) -> PlainRange | GzipRange:
    """Open a range of ``size`` bytes at ``start``, detecting gzip from the file's magic bytes."""
    is_gzipped = file.read_at(min(len(_GZIP_MAGIC), file.size()), 0) == _GZIP_MAGIC
    return (GzipRange if is_gzipped else PlainRange)(file, start, size)


class _Range:
    """A buffered byte range that grows on demand to read its last record."""

    def __init__(self, file: pa.NativeFile, start: int, size: int) -> None:
        self._file = file
        self._start = start
        self._size = size
        self._limit = file.size() - start
        self._data = file.read_at(min(size + _READ_AHEAD, self._limit), start)

    def _read_on(self, pos: int) -> bool:
        """Double the number of bytes buffered from ``pos`` onward. Return False at EOF."""
        buffered_bytes = len(self._data)
        bytes_to_read = min(
            max(buffered_bytes - pos, _READ_AHEAD), self._limit - buffered_bytes
        )
        if bytes_to_read > 0:
            self._data += self._file.read_at(
                bytes_to_read, self._start + buffered_bytes
            )
        return len(self._data) > buffered_bytes


class PlainRange(_Range):
    """A range of uncompressed records, delimited by their declared Content-Length."""

    def candidates(self) -> Iterator[int]:
        """Yield candidate record start positions.

        Each must follow a blank line, since every record ends with one. Candidates therefore never
        share a header, so framing them all takes linear time regardless of payload contents.
        """
        for match in _MAGIC.finditer(self._data):
            pos = match.start()
            if pos < self._size and _BLANK_LINE.endswith(
                self._data[max(pos - 4, 0) : pos]
            ):
                yield pos

    def successor(self, pos: int) -> int | None:
        """Return the position after the record at ``pos``, without reading its content block."""
        frame = self._frame(pos)
        return frame and frame.successor

    def record(self, pos: int) -> Record | None:
        """Return the record at ``pos`` if the range fully contains it."""
        frame = self._frame(pos)
        return frame and frame.cut(self._data, pos, frame.successor)

    def _frame(self, pos: int) -> _Frame | None:
        if not _MAGIC.match(self._data, pos):
            return None
        while self._data.find(_BLANK_LINE, pos) < 0:
            if not self._read_on(pos):
                return None
        frame = _Frame.declared(self._data, pos)
        return frame if frame and frame.successor <= self._limit else None


class GzipRange(_Range):
    """A range with one gzip member per record. Finding a member's end requires decompressing it."""

    def candidates(self) -> Iterator[int]:
        """Return candidate gzip member start positions."""
        positions = (match.start() for match in re.finditer(_GZIP_MAGIC, self._data))
        return (pos for pos in positions if pos < self._size)

    def successor(self, pos: int) -> int | None:
        """Return the position after the gzip member at ``pos`` if it is a valid record."""
        record = self.record(pos)
        return record and record.successor

    def record(self, pos: int) -> Record | None:
        """Decompress the gzip member at ``pos``, aborting if it extends past a single record."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        data = bytearray()
        frame = None
        end = pos
        while not decompressor.eof:
            if end == len(self._data) and not self._read_on(pos):
                return None
            chunk = self._data[end : end + _INFLATE_BYTES]
            end += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if len(data) >= _MAGIC_BYTES and not _MAGIC.match(data):
                return None
            if frame or _BLANK_LINE in data:
                frame = frame or _Frame.declared(data, 0)
                if not frame or len(data) > frame.successor:
                    return None
        return frame and frame.cut(bytes(data), 0, end - len(decompressor.unused_data))


class _Frame(NamedTuple):
    """The start and end positions of a record's content block."""

    block: int
    end: int

    @classmethod
    def declared(cls, data: bytes | bytearray, pos: int) -> _Frame | None:
        """Build a frame from Content-Length. Requires the full header, including its blank line."""
        block_start = data.index(_BLANK_LINE, pos) + len(_BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(data, pos, block_start)
        return length_match and cls(block_start, block_start + int(length_match[1]))

    @property
    def successor(self) -> int:
        return self.end + len(_BLANK_LINE)

    def cut(self, data: bytes, pos: int, successor: int) -> Record | None:
        """Extract the record, or return None if the blank line after its block is missing."""
        if data[self.end : self.successor] != _BLANK_LINE:
            return None
        return Record(data[pos : self.block], data[self.block : self.end], successor)

"""Read and write individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_MAGIC = b"WARC/"
_HEADER_CHUNK_BYTES = 512
_READ_CHUNK_BYTES = 4096
_SKIP_CHUNK_BYTES = 1 << 20

# Characters that could terminate a header line or be stripped from it during parsing.
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record, percent-encoding header control characters. Gzip unless ``level`` is None."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [
        VERSION,
        *(
            f"{_escape_header_value(name)}: {_escape_header_value(value)}"
            for name, value in fields.items()
        ),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


def _escape_header_value(value: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


class RecordStream:
    """A cursor over a WARC file that reads and decompresses data on demand."""

    def __init__(self, file: BinaryIO, name: str):
        self._file, self._name = file, name
        self._compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._end = file.seek(0, io.SEEK_END)
        self.jump(0)

    def confine(self, start: int, stop: int) -> None:
        """Restrict the stream to records that appear to start in the byte range ``[start, stop)``.

        The stream ends exactly where the next split begins. If a record nested in a payload is
        mistaken for that boundary, the outer record is truncated and reading it raises an error.
        """
        first_offset = self._search(start, stop) if start else 0
        self._end = (
            self._search(stop, self._end) if first_offset < stop else first_offset
        )
        self.jump(first_offset)

    def jump(self, offset: int) -> None:
        """Seek to the record that starts at the given byte offset."""
        self._place = self._file.seek(offset)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._packed = self._ready = b""

    def headers(self) -> dict[str, str] | None:
        """Return the next record's header fields keyed by lowercase name, or None at EOF."""
        buffer = self._ready.lstrip(b"\r\n")
        while BLANK_LINE not in buffer:
            chunk = self._next(max(_HEADER_CHUNK_BYTES, len(buffer)))
            if not chunk and not buffer:
                return None
            if not chunk or len(buffer) > MAX_HEADER_BYTES:
                raise ValueError(f"{self._name} has a record header without an end")
            buffer = (buffer + chunk).lstrip(b"\r\n")
        header_bytes, _, self._ready = buffer.partition(BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
        ).split("\r\n")
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{self._name} holds something other than a WARC record")
        return fields

    def block(self, length: int) -> bytes:
        """Read ``length`` bytes of the content block that follows the header."""
        chunks, self._ready = [self._ready[:length]], self._ready[length:]
        remaining_bytes = length - len(chunks[0])
        while remaining_bytes:
            chunks.append(self._next(remaining_bytes))
            if not chunks[-1]:
                raise ValueError(f"{self._name} ends inside a record")
            remaining_bytes -= len(chunks[-1])
        return b"".join(chunks)

    def skip(self, length: int) -> None:
        """Skip a content block. Only gzipped blocks must be read through to find their end."""
        unread_bytes = length - len(self._ready)
        if not self._compressed and unread_bytes > 1:
            self.jump(self._place + unread_bytes - 1)
            length = 1
        while length:
            length -= len(self.block(min(length, _SKIP_CHUNK_BYTES)))

    def verify(self) -> None:
        """After a block, read just past the end of the record to trigger gzip checksum validation."""
        for _ in range(len(BLANK_LINE) + 1):
            self._ready += self._next(1)

    def _search(self, start: int, stop: int) -> int:
        """Return the first apparent record offset in ``[start, stop)``, or ``stop`` if none."""
        marker, prefix_len = (
            (_GZIP_MAGIC, 0) if self._compressed else (b"\n" + _RECORD_MAGIC, 1)
        )
        for chunk_start in range(start, stop, _SKIP_CHUNK_BYTES):
            self._file.seek(chunk_start - prefix_len)
            chunk = self._file.read(
                min(_SKIP_CHUNK_BYTES, stop - chunk_start) + len(marker) - 1
            )
            for match in re.finditer(re.escape(marker), chunk):
                if self._begins_record(chunk_start + match.start()):
                    return chunk_start + match.start()
        return stop

    def _begins_record(self, offset: int) -> bool:
        self.jump(offset)
        try:
            self._ready = self.block(len(_RECORD_MAGIC))
            return self._ready == _RECORD_MAGIC and bool(self.headers())
        except ValueError:
            return False

    def _read(self, max_bytes: int) -> bytes:
        data = self._file.read(max(0, min(max_bytes, self._end - self._place)))
        self._place += len(data)
        return data

    def _next(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` of decompressed content, or empty bytes at end of stream."""
        if not self._compressed:
            return self._read(max_bytes)
        while True:
            if self._inflater.eof:
                self._packed = self._inflater.unused_data
                self._inflater = zlib.decompressobj(_GZIP_WBITS)
            compressed_data = self._packed or self._read(
                max(_READ_CHUNK_BYTES, max_bytes // 2)
            )
            try:
                content = self._inflater.decompress(compressed_data, max_bytes)
            except zlib.error as error:
                raise ValueError(f"{self._name} is damaged: {error}") from error
            self._packed = self._inflater.unconsumed_tail
            if content or not compressed_data:
                return content

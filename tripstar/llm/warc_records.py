"""Read and write WARC records (ISO 28500), decoding content blocks lazily.

Records are written as one gzip member each. A member stores its length in the extra field ``sl``
of its gzip header, which other readers ignore and this one uses to skip the member. The reader
also supports archives that lack this field, are compressed as a whole or are uncompressed.
"""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_VERSION = "WARC/1.1"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate, no timestamp, and 12 extra bytes holding the 8-byte "sl" field.
_GZIP_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_LENGTHS_STRUCT = struct.Struct("<II")
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + _LENGTHS_STRUCT.size

_HEADER_READ_AHEAD = 512
_CHUNK_BYTES = 2**14
_MAX_LINE_BYTES = 2**24


class WarcError(ValueError):
    """Raised when an archive or a record being written violates the WARC format."""


def encode_record(
    fields: Iterable[tuple[str, str]], block: bytes, level: int = 6
) -> bytes:
    """Encode a record as one gzip member, adding ``Content-Length`` to its header fields."""
    lines = [
        f"{name}: {value}" for name, value in (*fields, ("Content-Length", len(block)))
    ]
    if any("\n" in line or "\r" in line for line in lines):
        raise WarcError("a header field may not hold a line break")
    record = "\r\n".join([_VERSION, *lines, "", ""]).encode() + block + b"\r\n\r\n"
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    lengths = _LENGTHS_STRUCT.pack(
        _GZIP_HEADER_BYTES + len(deflated) + _LENGTHS_STRUCT.size, len(record)
    )
    trailer = _LENGTHS_STRUCT.pack(zlib.crc32(record), len(record))
    return _GZIP_HEADER_PREFIX + lengths + deflated + trailer


class Record:
    """A WARC record with parsed header ``fields``, keyed by lowercase name.

    The content block is readable only until the reader advances to the next record. The values of
    a repeated field are joined by commas.
    """

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        self.fields = _read_fields(stream)
        length = self.fields.get("content-length", "")
        if not length.isdecimal():
            raise WarcError(f"the record at byte {offset} has no valid Content-Length")
        self.length = self.unread = int(length)
        self._stream = stream

    def content(self) -> tuple[str | None, bytes]:
        """Return the HTTP status line and headers (``None`` if not HTTP) and the payload."""
        block = self._read(self.unread)
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_head, _, payload = block.partition(b"\r\n\r\n")
        return http_head.decode(errors="replace"), payload

    def discard(self) -> None:
        while self.unread:
            self._read(min(self.unread, _CHUNK_BYTES))

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcError(f"the record at byte {self.offset} is cut short")
        self.unread -= size
        return data


def read_records(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield records that begin in bytes ``[start, stop)``. ``start`` must be a record boundary."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(start)
    while (offset := file.tell()) < (file_size if stop is None else stop):
        prefix = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        if len(prefix) == _GZIP_HEADER_BYTES and prefix.startswith(_GZIP_HEADER_PREFIX):
            length, _ = _LENGTHS_STRUCT.unpack_from(prefix, len(_GZIP_HEADER_PREFIX))
            end = _validate_record_end(offset, offset + length, file_size)
            stream = _open_gzip_member(file)
            if record := _read_next_record(stream, offset):
                yield record
                if not record.unread:
                    # Read to the end of the member to verify its checksum.
                    stream.read()
            file.seek(end)
        elif prefix.startswith(_GZIP_MAGIC):
            stream = _open_gzip_member(file)
            while record := _read_next_record(stream, offset):
                yield record
                record.discard()
        elif newline_bytes := len(prefix) - len(prefix.lstrip(b"\r\n")):
            file.seek(offset + newline_bytes)
        else:
            record = _read_next_record(file, offset)
            end = _validate_record_end(offset, file.tell() + record.length, file_size)
            yield record
            file.seek(end)


def _validate_record_end(offset: int, end: int, file_size: int) -> int:
    if not offset < end <= file_size:
        raise WarcError(f"the record at byte {offset} is cut short")
    return end


def _read_next_record(stream: BinaryIO, offset: int) -> Record | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise WarcError(f"no record begins at byte {offset}")
    return Record(stream, offset) if line else None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip(' \t')}"
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _open_gzip_member(file: BinaryIO) -> BinaryIO:
    return io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_AHEAD)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At its end, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise WarcError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)

"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record.

Headers are read before the content block, so an unneeded block can be skipped with a seek. This
requires a gzip member to store its size in the ``sl`` extra field, as those written here do. Other
members must be decompressed to find their end, but skipped blocks are not retained or parsed.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A gzip header with one extra field, which holds the member's compressed and uncompressed sizes.
_MEMBER_HEADER = struct.Struct("<4s6xH2sHII")
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_GZIP_TRAILER = struct.Struct("<II")

_HEADER_BYTES = 1024
_CHUNK_BYTES = 64 * 1024

# Header values keyed by lowercase header name.
Headers = dict[str, str]


class WarcFormatError(ValueError):
    """Raised when a file is truncated or contains data that is not a valid WARC record."""


class Record(NamedTuple):
    """A WARC record's file offset, headers and, if requested, content block."""

    offset: int
    headers: Headers
    block: bytes | None


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record to bytes. Line breaks in header values are percent-encoded."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    warc_header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join((warc_header.encode(), block, b"\r\n\r\n"))
    if not compress:
        return record
    compressed = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    member_size = _MEMBER_HEADER.size + len(compressed) + _GZIP_TRAILER.size
    gzip_header = _MEMBER_HEADER.pack(
        _GZIP_WITH_EXTRA, 12, b"sl", 8, member_size, len(record)
    )
    return (
        gzip_header + compressed + _GZIP_TRAILER.pack(zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO,
    start: int,
    end: int,
    predicate: Callable[[Headers], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    """Yield the records between ``start`` and ``end`` whose headers match ``predicate``.

    The file must be seekable, and both offsets must be record boundaries.
    """
    is_compressed = file.read(2) == _GZIP_WITH_EXTRA[:2]
    file.seek(start)
    while (offset := file.tell()) < end:
        member = _GzipMember(file) if is_compressed else None
        stream = io.BufferedReader(member, _HEADER_BYTES) if member else file
        # A file that was compressed as a whole has all its records in one member.
        while (headers := _read_headers(stream)) is not None:
            is_match = predicate(headers)
            block = (
                _read_block(stream, headers) if is_match and include_blocks else None
            )
            if is_match:
                yield Record(offset, headers, block)
            if block is None and member and member.size:
                file.seek(offset + member.size)
                break
            if block is None:
                _skip(stream, _block_length(headers))
            if stream.read(4) != b"\r\n\r\n":
                raise WarcFormatError(
                    f"the record at {offset} does not end where it says"
                )
            if not member:
                break
    if offset > end:
        raise WarcFormatError("the last record is cut short")


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    while (version := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcFormatError(f"expected a WARC record, found {version[:40]!r}")
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _block_length(headers: Headers) -> int:
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise WarcFormatError(f"a record has the length {length!r}")
    return int(length)


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    block = stream.read(length := _block_length(headers))
    if len(block) < length:
        raise WarcFormatError("the last record is cut short")
    return block


def _skip(stream: BinaryIO, length: int) -> None:
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
    else:
        while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
            length -= len(chunk)


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._unread = file.read(_HEADER_BYTES)
        header = self._unread.ljust(_MEMBER_HEADER.size)
        magic, _, field_id, _, size, _ = _MEMBER_HEADER.unpack_from(header)
        self.size = size if (magic, field_id) == (_GZIP_WITH_EXTRA, b"sl") else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._unread or self._file.read(
                max(len(buffer), _HEADER_BYTES)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            self._unread = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise WarcFormatError("the last record is cut short")
        buffer[: len(data)] = data
        return len(data)

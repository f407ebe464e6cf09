"""Locate the members of a ZIP file without extracting it, using a few range reads at the end of the file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not self.is_at(data, offset):
            raise ValueError("The ZIP directory is damaged.")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, offset))


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_UTF8_FLAG = 0x800


class Member(NamedTuple):
    """A ZIP member's name, compression method, compressed size and local header offset."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Reads the local header, as its length is not stored elsewhere."""
        return (
            self.header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, self.header_offset))
        )


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raise ``ValueError`` if the file is not a valid ZIP file."""
    directory = file.read_at(*_find_directory(file))
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = _CENTRAL_DIRECTORY_ENTRY.unpack(directory, pos)
        extra_start = pos + _CENTRAL_DIRECTORY_ENTRY.size + name_len
        name = directory[extra_start - name_len : extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        zip64_values = _zip64_values(directory[extra_start : extra_start + extra_len])
        _, size, offset = (
            next(zip64_values, value) if value == _SEE_ZIP64 else value
            for value in (uncompressed_size, size, offset)
        )
        yield Member(name, method, size, offset)
        pos = extra_start + extra_len + comment_len


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 record if present."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail_size
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        # The archive comment may contain the signature, so check that the record and its comment end exactly at EOF.
        if (
            _EOCD.is_at(tail, pos)
            and pos + _EOCD.size + _EOCD.unpack(tail, pos)[2] == tail_size
        ):
            if _ZIP64_LOCATOR.is_at(tail, locator_pos := pos - _ZIP64_LOCATOR.size):
                return _ZIP64_EOCD.read(file, *_ZIP64_LOCATOR.unpack(tail, locator_pos))
            return _EOCD.unpack(tail, pos)[:2]
    raise ValueError("The file has no ZIP directory.")


def _zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and 4 + size <= len(extra):
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]

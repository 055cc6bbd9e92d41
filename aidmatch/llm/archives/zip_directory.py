"""List the members of a ZIP file using a few range reads. Layouts follow PKWARE's APPNOTE."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record's signature and the struct layout of the required fields.
_END_RECORD = b"PK\x05\x06", struct.Struct("<4x8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x4xQ4x")
_ZIP64_END_RECORD = b"PK\x06\x06", struct.Struct("<4x36xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ZipMember(NamedTuple):
    """A file in a ZIP package. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset. Reads the local header, whose length is not stored elsewhere."""
        fixed_size = _LOCAL_HEADER[1].size
        lengths = _fields(_LOCAL_HEADER, file.read_at(fixed_size, self.header_offset))
        return self.header_offset + fixed_size + sum(lengths)


def _fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, pos) or pos + layout.size > len(data):
        raise ValueError("The ZIP directory is damaged")
    return layout.unpack_from(data, pos)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    (signature, end_layout), (locator_signature, locator_layout) = (
        _END_RECORD,
        _ZIP64_LOCATOR,
    )
    n_bytes = min(
        file.size(), locator_layout.size + end_layout.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(n_bytes, file.size() - n_bytes)
    # The signature may also appear in the ZIP comment. The real end record's comment ends at EOF.
    pos = tail.rfind(signature, 0, max(len(tail) - end_layout.size + len(signature), 0))
    while pos >= 0 and pos + end_layout.size + _fields(_END_RECORD, tail, pos)[
        2
    ] != len(tail):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("The file has no ZIP directory")
    if pos >= locator_layout.size and tail.startswith(
        locator_signature, pos - locator_layout.size
    ):
        [offset] = _fields(_ZIP64_LOCATOR, tail, pos - locator_layout.size)
        return _fields(
            _ZIP64_END_RECORD, file.read_at(_ZIP64_END_RECORD[1].size, offset)
        )
    return _fields(_END_RECORD, tail, pos)[:2]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the entry's ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ValueError("A ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield each entry in the central directory."""
    directory = file.read_at(*_locate_central_directory(file))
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
        ) = _fields(_DIRECTORY_ENTRY, directory, pos)
        pos += _DIRECTORY_ENTRY[1].size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, size, offset = _resolve_zip64_values(
            (uncompressed_size, size, offset), extra
        )
        yield ZipMember(name, method, size, offset)
        pos += name_len + extra_len + comment_len

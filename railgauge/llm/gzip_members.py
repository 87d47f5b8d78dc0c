"""Gzip members that record their own size, so readers can skip them without decompressing.

The compressed and uncompressed sizes are stored in the header's extra field ``sl``
("skip lengths"). Other gzip readers ignore this field (RFC 1952).
"""

from __future__ import annotations

import gzip
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

# Header layout: magic bytes and flags, the extra field's id and length, then the two sizes.
_MAGIC = b"\x1f\x8b\x08\x04"
_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER = struct.Struct("<4s6x6sII")
_BASE_HEADER_BYTES = 10


def compress_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a single gzip member with its sizes in the header."""
    body = gzip.compress(content, level)[_BASE_HEADER_BYTES:]
    return _HEADER.pack(_MAGIC, _FIELD, _HEADER.size + len(body), len(content)) + body


def open_members(file: BinaryIO) -> Iterator[tuple[BinaryIO, int | None]]:
    """Yield a lazily decompressed stream and the uncompressed size for each member.

    If a member's sizes are missing or do not match its trailer, that member and the rest of the
    file are yielded as a single stream of unknown size.
    """
    while member := file.read(_HEADER.size):
        magic, field, compressed_size, uncompressed_size = _HEADER.unpack(
            member.ljust(_HEADER.size)
        )
        if (
            has_sizes := (magic, field) == (_MAGIC, _FIELD)
            and compressed_size > _HEADER.size
        ):
            member += file.read(compressed_size - _HEADER.size)
        if not (
            has_sizes
            and len(member) == compressed_size
            and member[-4:] == struct.pack("<I", uncompressed_size)
        ):
            file.seek(-len(member), io.SEEK_CUR)
            yield gzip.open(file), None
            return
        yield gzip.open(io.BytesIO(member)), uncompressed_size

"""Read a ZIP file by byte range: stream its central directory and read members individually.

The standard library's reader loads the entire central directory before opening a member. Every
task sharing a large archive would repeat that work, and a directory with millions of members would
not fit in memory.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipExtFile, ZipInfo


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# Signatures and struct layouts of the ZIP records. Unused fields are skipped.
_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<12xII2x")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xI8xI")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIR_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

# Extra field tags (ZIP64 and Unicode Path) and general-purpose flag masks.
_LONG_NUMBERS, _UNICODE_NAME = 0x0001, 0x7075
_ENCRYPTED_OR_PATCHED = 0x0061
_NAME_IS_UTF8 = 0x0800

_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF


class CentralDirectory(NamedTuple):
    """Location of the central directory. ``shift`` counts the bytes prepended to the archive."""

    start: int
    size: int
    shift: int


class DirectoryEntry(NamedTuple):
    """A member's central directory metadata, with the raw ``record`` it was parsed from."""

    name: str
    stored_name: bytes
    flags: int
    method: int
    crc: int
    size: int
    packed_size: int
    offset: int
    record: bytes


def find_central_directory(file: BinaryIO) -> CentralDirectory:
    """Locate the central directory from the end of the file. Supports ZIP64 archives."""
    tail_start = file.seek(
        max(
            file.seek(0, io.SEEK_END) - _END_OF_CENTRAL_DIR.size - _MAX_COMMENT_BYTES, 0
        )
    )
    tail = file.read()
    eocd_index = tail.rfind(
        _END_OF_CENTRAL_DIR.signature,
        0,
        max(
            len(tail) - _END_OF_CENTRAL_DIR.size + len(_END_OF_CENTRAL_DIR.signature), 0
        ),
    )
    if eocd_index < 0:
        raise BadZipFile("not a ZIP file, or cut off")
    end, (size, offset) = tail_start + eocd_index, struct.unpack_from(
        _END_OF_CENTRAL_DIR.fields, tail, eocd_index
    )

    file.seek(max(end - _ZIP64_LOCATOR.size, 0))
    locator = file.read(_ZIP64_LOCATOR.size)
    zip64_eocd_offset = end - _ZIP64_LOCATOR.size - _ZIP64_END_OF_CENTRAL_DIR.size
    if zip64_eocd_offset >= 0 and locator.startswith(_ZIP64_LOCATOR.signature):
        first_disk, num_disks = struct.unpack(_ZIP64_LOCATOR.fields, locator)
        if first_disk or num_disks > 1:
            raise BadZipFile("the archive spans several files")
        end = file.seek(zip64_eocd_offset)
        _, (size, offset) = _read_record(file, _ZIP64_END_OF_CENTRAL_DIR)
    if size > end:
        raise BadZipFile("the directory is larger than the file")
    return CentralDirectory(end - size, size, end - size - offset)


def iter_file_entries(
    file: BinaryIO, directory: CentralDirectory
) -> Iterator[DirectoryEntry]:
    """Yield the central directory's file entries, skipping folders."""
    file.seek(directory.start)
    total_bytes, prev_range = 0, range(0)
    for entry in read_entries(file, directory.size):
        start = entry.offset + directory.shift
        end = (
            start + _LOCAL_FILE_HEADER.size + len(entry.stored_name) + entry.packed_size
        )
        total_bytes += end - start
        if start in prev_range or max(end, total_bytes) > directory.start:
            raise BadZipFile("the members overlap, or are cut off")
        prev_range = range(start, end)
        if not entry.name.endswith("/"):
            yield entry


def read_entries(file: BinaryIO, size: int) -> Iterator[DirectoryEntry]:
    """Parse the central directory entries in the next ``size`` bytes."""
    while size > 0:
        header, (flags, method, crc, compressed_size, file_size, *lengths, offset) = (
            _read_record(file, _CENTRAL_DIR_HEADER)
        )
        stored_name, extra, comment = (
            _read_exactly(file, length) for length in lengths
        )
        extra_fields = dict(_parse_extra_fields(extra))
        record = header + stored_name + extra + comment
        zip64_extra = io.BytesIO(extra_fields.get(_LONG_NUMBERS, b""))
        sizes_and_offset = [
            (
                int.from_bytes(_read_exactly(zip64_extra, 8), "little")
                if n == _ZIP64_SENTINEL
                else n
            )
            for n in (file_size, compressed_size, offset)
        ]
        name = _decode_name(stored_name, flags, extra_fields.get(_UNICODE_NAME, b""))
        yield DirectoryEntry(
            name, stored_name, flags, method, crc, *sizes_and_offset, record
        )
        size -= len(record)


def seek_member(file: BinaryIO, entry: DirectoryEntry, shift: int) -> None:
    """Seek to a member's compressed data, validating its local header against ``entry``."""
    file.seek(entry.offset + shift)
    _, (name_length, extra_length) = _read_record(file, _LOCAL_FILE_HEADER)
    if (
        _read_exactly(file, name_length + extra_length)[:name_length]
        != entry.stored_name
    ):
        raise BadZipFile(f"another member lies where {entry.name!r} should")
    if entry.flags & _ENCRYPTED_OR_PATCHED:
        raise BadZipFile(f"{entry.name!r} is encrypted or a patch")


def read_compressed_bytes(file: BinaryIO, entry: DirectoryEntry, shift: int) -> bytes:
    """Read a member's raw bytes without decompressing them."""
    seek_member(file, entry, shift)
    return _read_exactly(file, entry.packed_size)


def inflating(file: BinaryIO, entry: DirectoryEntry) -> ZipExtFile:
    """Open a decompressing stream at the current position. The member's CRC is verified at EOF."""
    info = ZipInfo(entry.name)
    info.compress_type, info.compress_size = entry.method, entry.packed_size
    info.file_size, info.CRC = entry.size, entry.crc
    return ZipExtFile(file, "r", info)


def _decode_name(stored_name: bytes, flags: int, unicode_field: bytes) -> str:
    if (
        unicode_field[:5] == struct.pack("<BI", 1, zlib.crc32(stored_name))
        and unicode_field[5:]
    ):
        return unicode_field[5:].decode()
    return stored_name.decode("utf-8" if flags & _NAME_IS_UTF8 else "cp437")


def _parse_extra_fields(extra: bytes) -> Iterator[tuple[int, bytes]]:
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        yield tag, extra[4 : 4 + length]
        extra = extra[4 + length :]


def _read_record(file: BinaryIO, layout: _RecordLayout) -> tuple[bytes, tuple]:
    record = _read_exactly(file, layout.size)
    if not record.startswith(layout.signature):
        raise BadZipFile("a header is garbled")
    return record, struct.unpack(layout.fields, record)


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    content = file.read(size)
    if len(content) < size:
        raise BadZipFile("a record is cut off")
    return content

"""Executor-side functions that split ZIP archives into parts and decompress each part.

A part is a batch of consecutive central directory entries. For an archive stored as a file at
``location``, the part holds only those entries, and its task reads the members' byte ranges
directly. For an archive stored in a ``content`` column, the part also holds the compressed members.

Corruption is reported as a row with an ``error``. If it is detected before any part is emitted, the
error goes on the archive's status row, numbered 0. Otherwise the row has a member number.
"""

import hashlib
import io
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO
from zipfile import ZipExtFile

from scorebook.sources.file_access import StorageError, open_file
from scorebook.sources.row_batches import batch_by_size
from scorebook.sources.zip_format import (
    DirectoryEntry,
    iter_file_entries,
    find_central_directory,
    inflating,
    read_compressed_bytes,
    read_entries,
    seek_member,
)

ORIGIN_COLUMNS = ("archive_id", "file_name", "fetched_at")

# Limit the read size: for read(n), the bzip2 and LZMA readers expand n compressed bytes at once.
_READ_BLOCK_BYTES = 1 << 18

# Corruption raises many unrelated, codec-specific exceptions. Only the ones below do not indicate a
# corrupt archive, so they must fail the task for Spark to retry it.
_NON_CORRUPTION_ERRORS = (MemoryError, StorageError)


def cut(archives: Iterator[dict], part_bytes: int) -> Iterator[dict]:
    """Yield each archive's parts of about ``part_bytes`` and status row, without decompressing."""
    for archive in archives:
        metadata = {name: value for name, value in archive.items() if name != "content"}
        member_number, error_message = 1, None
        with _open_archive(archive) as file:
            try:
                directory = find_central_directory(file)
                for entries in batch_by_size(
                    iter_file_entries(file, directory),
                    _estimate_entry_bytes,
                    part_bytes,
                ):
                    yield {
                        **metadata,
                        "first_number": member_number,
                        **_build_part(archive, entries, directory.shift),
                    }
                    member_number += len(entries)
            except _NON_CORRUPTION_ERRORS:
                raise
            except Exception as error:
                error_message = _format_error(error)
        if error_message and member_number > 1:
            yield {**metadata, "first_number": member_number, "error": error_message}
        yield {
            **metadata,
            "first_number": 0,
            "error": error_message if member_number == 1 else None,
        }


def inflate(parts: Iterator[dict], chunk_bytes: int) -> Iterator[dict]:
    """Decompress each part into member rows, stopping at its first invalid member."""
    for part in parts:
        metadata = {name: part[name] for name in ORIGIN_COLUMNS}
        if part["content"] is None:
            yield {
                **metadata,
                "member_number": part["first_number"],
                "error": part["error"],
            }
        else:
            yield from ({**metadata, **row} for row in _members(part, chunk_bytes))


def _open_archive(row: dict) -> BinaryIO:
    return (
        open_file(row["location"])
        if row.get("location")
        else io.BytesIO(row["content"])
    )


def _estimate_entry_bytes(entry: DirectoryEntry) -> int:
    return max(entry.size, entry.packed_size) + len(entry.record)


def _build_part(archive: dict, entries: list[DirectoryEntry], shift: int) -> dict:
    content = [b"".join(entry.record for entry in entries)]
    if not archive.get("location"):
        buffer = _open_archive(archive)
        content += [read_compressed_bytes(buffer, entry, shift) for entry in entries]
    return {
        "entry_bytes": len(content[0]),
        "shift": shift,
        "content": b"".join(content),
    }


def _members(part: dict, chunk_bytes: int) -> Iterator[dict]:
    entries = read_entries(io.BytesIO(part["content"]), part["entry_bytes"])
    member_number = part["first_number"]
    data_offset = part["entry_bytes"]
    with _open_archive(part) as file:
        try:
            for entry in entries:
                if part["location"]:
                    seek_member(file, entry, part["shift"])
                else:
                    data_offset = file.seek(data_offset) + entry.packed_size
                member = {
                    "member_number": member_number,
                    "source_path": f"{part['stem']}/{entry.name}",
                }
                chunks = _read_chunks(inflating(file, entry), chunk_bytes)
                yield from ({**member, **chunk} for chunk in chunks)
                member_number += 1
        except _NON_CORRUPTION_ERRORS:
            raise
        except Exception as error:
            yield {"member_number": member_number, "error": _format_error(error)}


def _read_chunks(stream: ZipExtFile, chunk_bytes: int) -> Iterator[dict]:
    size, digest = 0, hashlib.sha256()
    for chunk_index in count():
        content = b"".join(_read_blocks(stream, chunk_bytes))
        size += len(content)
        digest.update(content)
        if not stream.peek(1):
            member_stats = {"size_bytes": size, "sha256": digest.hexdigest()}
            yield {"chunk": chunk_index or None, "content": content, **member_stats}
            return
        yield {"chunk": chunk_index, "content": content}


def _read_blocks(stream: ZipExtFile, size: int) -> Iterator[bytes]:
    while size and (block := stream.read(min(size, _READ_BLOCK_BYTES))):
        size -= len(block)
        yield block


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"

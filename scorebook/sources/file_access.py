"""Open and list files on executors, where Spark's own readers are unavailable.

Locations are URIs on any file system that Arrow supports: local or mounted, HDFS, S3, GCS or Azure.
"""

import io
import os
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

# Small reads are buffered into a single request of this size.
_BUFFER_BYTES = 1 << 20


class StorageError(Exception):
    """Raised on an I/O failure. It does not imply that the file's content is invalid."""


class FolderEntry(NamedTuple):
    """A directory entry. ``modified_at`` is in microseconds since the Unix epoch."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified_at: int | None


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI. Supports Hadoop's ``s3a`` and ``s3n`` schemes."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


def open_file(location: str) -> BinaryIO:
    """Open a seekable file that fetches byte ranges on demand."""
    fs, path = resolve_file_system(location)
    return io.BufferedReader(_ByteRangeReader(fs.open_input_file(path)), _BUFFER_BYTES)


def list_folder(fs: FileSystem, path: str) -> Iterator[FolderEntry]:
    """Yield the files and subdirectories of a directory, non-recursively.

    Local and mounted listings are streamed. For other file systems, Arrow loads the entire listing
    into memory.
    """
    if isinstance(fs, LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_dir() or entry.is_file():
                    size, modified_at = (
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns // 1000,
                    )
                    yield FolderEntry(entry.name, entry.is_dir(), size, modified_at)
    else:
        for info in fs.get_file_info(FileSelector(path)):
            modified_at = info.mtime_ns and info.mtime_ns // 1000
            yield FolderEntry(
                info.base_name, info.type == FileType.Directory, info.size, modified_at
            )


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise ValueError("Cannot seek to before the start of a file")
        self._at = origin + offset
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._size - self._at)
        if size <= 0:
            return 0
        try:
            content = self._file.read_at(size, self._at)
        except (OSError, ValueError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._at += len(content)
        return len(content)

    def close(self) -> None:
        self._file.close()
        super().close()

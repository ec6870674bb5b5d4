"""Write and read web archives (WARC, ISO 28500), uncompressed or one gzip member per record."""

import base64
import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, when, xxhash64

from scorebook.functions.numbers import total
from scorebook.llm.texts import sanitize_text
from scorebook.sources.folders import (
    BYTES_PER_TASK,
    FILE_OPEN_COST_BYTES,
    list_files,
    build_file_uri,
)
from scorebook.sources.tables import union_all

TARGET_ARCHIVE_BYTES = 4 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_VERSION_PREFIX))
_HEADER_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)
_VERSION_LINE = re.compile(rb"WARC/1\.[0-9]+\r\n")
_HEADER_LINE = re.compile(rb"(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14

# Each task packs one partition (series) of pages, about this many times the target archive size
# before compression.
_ARCHIVES_PER_SERIES = 16


class WarcRecord(NamedTuple):
    """A byte range of an archive. It is ``intact`` if it is a record that passes integrity checks.

    ``digest`` is the SHA-256 of its raw stored bytes.
    """

    offset: int
    length: int
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None
    digest: str = hashlib.sha256().hexdigest()


def pack_archives(
    pages: DataFrame, date: str, archive_bytes: int = TARGET_ARCHIVE_BYTES
) -> DataFrame:
    """Pack pages into WARC files of about ``archive_bytes``: ``archive`` name and gzip ``content``.

    Every row, including duplicates, becomes one resource record with the given ISO ``date``. A null
    ``url`` or ``html`` is treated as empty. Pages are assigned to files by id and URL, regardless of
    the input partitioning, and each file is named after its content digest.
    """
    sanitized_pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    total_bytes = pages.agg(F.sum(octet_length("html"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / (_ARCHIVES_PER_SERIES * archive_bytes))
    page_hash = xxhash64("page_id", "url", when(col("page_id").isNull(), col("html")))
    return (
        sanitized_pages.withColumn("series", pmod(page_hash, lit(num_partitions)))
        .repartitionById(num_partitions, col("series").cast("int"))
        .sortWithinPartitions("series", "page_id", "url", "html")
        .mapInArrow(
            partial(_pack_partition, date, archive_bytes),
            "archive string, content binary",
        )
    )


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List all ``*.warc`` and ``*.warc.gz`` files per replica, including empty and hidden ones.

    Each row has the ``replica`` name, the path relative to its folder as ``archive``, and the
    ``location`` a task can stream it from. Files are not opened here and may be of any size.
    """
    files = union_all(
        list_files(spark, folder, (".warc", ".warc.gz"), hidden=True).select(
            lit(replica).alias("replica"),
            col("path").alias("archive"),
            build_file_uri(spark, folder).alias("location"),
            "size_bytes",
        )
        for replica, folder in folders.items()
    )
    num_files, cost_bytes = files.agg(
        count("*"), total(col("size_bytes") + FILE_OPEN_COST_BYTES)
    ).first()
    num_tasks = max(
        math.ceil(cost_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return files.drop("size_bytes").repartition(max(min(num_files, num_tasks), 1))


def build_resource_record(record_name: str, url: str, date: str, block: bytes) -> bytes:
    """Build an uncompressed WARC resource record for one page."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_name)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def scan_records(archive: bytes | BinaryIO) -> Iterator[WarcRecord]:
    """Split an archive (bytes or a seekable file) into records that cover every byte exactly once.

    Unparseable bytes up to the next parseable record are reported as one corrupt record. A gzip
    member with several records counts as one, which is intact only if all of them are. Only record
    headers are held in memory, and an uncorrupted file is read in a single sequential pass.
    """
    source = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    with io.BufferedReader(source, _READ_BYTES) as file:
        size = file.seek(0, io.SEEK_END)
        corrupt_start = offset = 0
        while offset < size:
            record = _read_record_at(file, offset)
            if record is None:
                offset = _find_next_record_start(file, offset + 1, size)
                continue
            if corrupt_start < offset:
                yield _make_corrupt_record(file, corrupt_start, offset)
            yield record
            corrupt_start = offset = offset + record.length
        if corrupt_start < offset:
            yield _make_corrupt_record(file, corrupt_start, offset)


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    for chunk_start in range(offset, size, _READ_BYTES):
        file.seek(chunk_start)
        if match := _RECORD_START.search(
            file.read(_READ_BYTES + len(_VERSION_PREFIX) - 1)
        ):
            return chunk_start + match.start()
    return size


def _make_corrupt_record(file: BinaryIO, start: int, end: int) -> WarcRecord:
    file.seek(start)
    hasher = hashlib.sha256()
    for chunk in _read_chunks(file, end - start):
        hasher.update(chunk)
    return WarcRecord(start, end - start, False, digest=hasher.hexdigest())


def _read_record_at(file: io.BufferedReader, offset: int) -> WarcRecord | None:
    file.seek(offset)
    hasher = hashlib.sha256()
    if file.peek()[0] == _GZIP_MAGIC[0]:
        try:
            result = _validate_gzip_member(
                io.BufferedReader(_GzipMemberReader(file, hasher.update), _READ_BYTES)
            )
        except zlib.error:
            return None
    else:
        result = _validate_record(file, hasher.update)
    return result and WarcRecord(
        offset, file.tell() - offset, *result, hasher.hexdigest()
    )


class _ValidationResult(NamedTuple):
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """Decompresses only the gzip member at the file position, passing its bytes to ``on_read``."""

    def __init__(self, file: io.BufferedReader, on_read: Callable[[bytes], None]):
        self._file = file
        self._took = on_read
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            if not (compressed := self._file.peek()):
                raise zlib.error("The member is cut off")
            data = inflater.decompress(compressed, len(buffer))
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._took(self._file.read(len(compressed) - len(unconsumed)))
        buffer[: len(data)] = data
        return len(data)


def _validate_gzip_member(stream: io.BufferedReader) -> _ValidationResult | None:
    """Return the result for a member's first corrupt record, or its first if all are intact."""
    first_result = result = _validate_record(stream)
    if not first_result:
        return None
    while result and result.intact:
        if not stream.peek():
            return first_result
        result = _validate_record(stream)
    while stream.read(_READ_BYTES):
        pass
    return result or _ValidationResult(False)


def _validate_record(
    stream: BinaryIO, on_read: Callable[[bytes], None] = lambda _: None
) -> _ValidationResult | None:
    """Read one record and verify its hex or Base32 block digest, if the algorithm is supported."""
    lines = [stream.readline(_READ_BYTES)]
    if not _VERSION_LINE.fullmatch(lines[0]):
        return None
    while _HEADER_LINE.fullmatch(line := stream.readline()):
        lines.append(line)
    header = b"".join([*lines, line])
    pairs = _HEADER_FIELD.findall(header) if line == b"\r\n" else ()
    fields = {
        name.decode().lower(): value.decode(errors="replace") for name, value in pairs
    }
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None

    on_read(header)
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    block_hasher = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
    for chunk in _read_chunks(stream, int(fields["content-length"])):
        on_read(chunk)
        if block_hasher:
            block_hasher.update(chunk)
    if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
        return None
    on_read(_HEADER_TERMINATOR)
    intact = not block_hasher or _digest_matches(block_hasher.digest(), expected_digest)
    return _ValidationResult(
        intact, fields.get("warc-record-id"), fields.get("warc-target-uri")
    )


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size and (chunk := stream.read(min(size, _READ_BYTES))):
        size -= len(chunk)
        yield chunk


def _digest_matches(digest: bytes, expected: str) -> bool:
    return expected == digest.hex() or expected.rstrip("=") == _encode_base32(digest)


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _pack_partition(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def finalize_archive(content: bytearray) -> pa.RecordBatch:
        name = f"pages-{hashlib.sha256(content).hexdigest()[:24]}.warc.gz"
        return pa.record_batch({"archive": [name], "content": [bytes(content)]})

    pages = (page for batch in batches for page in zip(*batch.columns))
    for _, series_pages in groupby(pages, itemgetter(3)):
        content = bytearray()
        for page_id, url, html, _ in series_pages:
            record = build_resource_record(
                f"{page_id} {url}", url.as_py(), date, html.as_py().encode()
            )
            content += gzip.compress(record, compresslevel=3, mtime=0)
            if len(content) >= archive_bytes:
                yield finalize_archive(content)
                content = bytearray()
        if content:
            yield finalize_archive(content)

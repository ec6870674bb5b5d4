"""Extract ZIP archives on the executors into one row per member.

A few archives may hold most of the data, so each is split across tasks to avoid skew:

1. One task reads the archive's central directory and splits the archive into parts.
2. Many tasks decompress the parts, verify each member's checksum, and write to a staging directory.
3. A commit moves the staged files into a table. Each archive is stored all-or-nothing, so files
   containing members of a corrupt archive are first rewritten without those members.

Each member is decompressed once, and written once unless it shares a file with a corrupt archive.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from scorebook.functions.numbers import total
from scorebook.functions.text import last_segment, strip_extension
from scorebook.operators.joins import broadcast_if_small, join_lookup
from scorebook.schemas import (
    ARCHIVE_MEMBERS_SCHEMA,
    BINARY,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    record,
)
from scorebook.session import session_settings
from scorebook.sources.documents import DOCUMENT_SUFFIX
from scorebook.sources.folders import FILE_OPEN_COST_BYTES, list_files, build_file_uri
from scorebook.sources.row_batches import CHUNK_BYTES, flat_map
from scorebook.sources.storage import (
    NO_SUCCESS_MARKER_OPTIONS,
    mark_complete,
    move_data_files,
    new_scratch_path,
    staged,
    temporary_folder,
    write_parquet,
)
from scorebook.sources.tables import (
    has_table,
    propagate_if_empty,
    create_empty_df,
    read_table,
    table_path,
)
from scorebook.sources.zip_parts import ORIGIN_COLUMNS, cut, inflate

INVALID_ARCHIVES_SCHEMA = record(archive_id=LONG, file_name=STRING, error=STRING)

# Small row groups let many tasks parse a large archive's members in parallel. Content statistics
# are disabled because the writer keeps each row group's min/max in memory until it closes the file.
MEMBER_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled#content": "false",
    "parquet.block.size": 2 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

# Target uncompressed size of each archive part.
PART_BYTES = 8 * 1024 * 1024

# Target compressed input size per task. Match documents expand about 30x when decompressed.
PACKED_BYTES_PER_TASK = 16 * 1024 * 1024

# A Python worker holds several copies of each Arrow batch it receives, so keep batches small.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_STAGED_FILE_KEY = ("archive_id", "staged_file")

_PARTS_SCHEMA = record(
    archive_id=LONG,
    file_name=STRING,
    fetched_at=TIMESTAMP,
    stem=STRING,
    location=STRING,
    first_number=INT,
    entry_bytes=LONG,
    shift=LONG,
    content=BINARY,
    error=STRING,
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``match_archives`` table, falling back to a recursive listing of ``*.zip`` files."""
    if has_table(spark, folder, "match_archives"):
        return read_table(spark, folder, "match_archives")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str, hidden: bool = False) -> DataFrame:
    """List ``*.zip`` files of any size, with a ``location`` column instead of their content.

    A file gets a new ``archive_id`` when its size or modification time changes.
    """
    return list_files(spark, folder, ".zip", hidden).select(
        xxhash64("path", "modified_at", "size_bytes").alias("archive_id"),
        last_segment("path").alias("file_name"),
        col("modified_at").alias("fetched_at"),
        "size_bytes",
        build_file_uri(spark, folder).alias("location"),
    )


def get_latest_download_ids(archives: DataFrame) -> DataFrame:
    """Return the ``archive_id`` of the latest download per file name, without reading content."""
    latest_id = max_by("archive_id", struct("fetched_at", "archive_id"))
    return archives.groupBy("file_name").agg(latest_id.alias("archive_id"))


def drop_superseded_downloads(archives: DataFrame) -> DataFrame:
    """Keep only the latest download per file name, including its content."""
    latest_ids_df = get_latest_download_ids(archives)
    superseded_ids_df = archives.select("archive_id").join(
        latest_ids_df, "archive_id", "left_anti"
    )
    # Stage the IDs so that Spark knows their size and can broadcast them instead of shuffling content.
    return archives.join(
        staged(superseded_ids_df, "superseded"), "archive_id", "left_anti"
    )


@dataclass(frozen=True)
class StagedMembers:
    """Extracted ``rows`` in a staging ``folder``, possibly including members of corrupt archives."""

    folder: str
    rows: DataFrame

    def receipts(self) -> DataFrame:
        """Return one status row per archive, with the first ``error`` from any of its parts."""
        return _build_status_rows(
            self.rows.filter("member_number = 0 OR error IS NOT NULL")
        )

    def commit(self, path: str, left_out: DataFrame | None = None) -> DataFrame:
        """Overwrite the dataset at ``path`` with all status rows and the members of valid archives.

        Archives whose ``archive_id`` is in ``left_out`` are excluded entirely. The dataset is
        marked complete only after all its files are in place.
        """
        spark = self.rows.sparkSession
        errors_df = self.rows.filter("member_number > 0 AND error IS NOT NULL")
        corrupt_status_df = _build_status_rows(propagate_if_empty(errors_df))
        excluded_ids_df = corrupt_status_df.select("archive_id")
        if left_out is not None:
            excluded_ids_df = excluded_ids_df.union(
                propagate_if_empty(left_out).select("archive_id")
            )
            corrupt_status_df = corrupt_status_df.join(
                left_out, "archive_id", "left_anti"
            )

        file_keys_df = _with_staged_file(self.rows).select(*_STAGED_FILE_KEY).distinct()
        excluded_keys_df = file_keys_df.join(excluded_ids_df, "archive_id", "left_semi")
        # This collects at most one file name per task, regardless of the number of members.
        files_to_rewrite = {
            name
            for (name,) in excluded_keys_df.select("staged_file").distinct().collect()
        }
        rewritten_df = create_empty_df(spark, ARCHIVE_MEMBERS_SCHEMA)
        if files_to_rewrite:
            retained_df = self._rest_of(
                files_to_rewrite, staged(excluded_keys_df, "dropped")
            )
            rewritten_df = retained_df.unionByName(
                corrupt_status_df, allowMissingColumns=True
            )
        write_parquet(
            rewritten_df, path, **MEMBER_WRITE_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS
        )
        move_data_files(spark, self.folder, path, leave=files_to_rewrite)
        mark_complete(spark, path)
        return spark.read.schema(ARCHIVE_MEMBERS_SCHEMA).parquet(path)

    def _rest_of(self, file_names: set[str], excluded_keys_df: DataFrame) -> DataFrame:
        """Read the given staged files, dropping rows that match ``excluded_keys_df``.

        Content is shuffled only if the keys are too large to broadcast. The join key includes both
        file and archive, because otherwise one task would have to sort all of a large archive.
        """
        paths = (f"{self.folder}/{name}" for name in file_names)
        members_df = self.rows.sparkSession.read.schema(ARCHIVE_MEMBERS_SCHEMA).parquet(
            *paths
        )
        keys_df = broadcast_if_small(excluded_keys_df)
        return join_lookup(
            _with_staged_file(members_df), keys_df, _STAGED_FILE_KEY, "left_anti"
        ).drop("staged_file")


@contextmanager
def unpacking(
    archives: DataFrame,
    out_dir: str,
    part_bytes: int = PART_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[StagedMembers]:
    """Extract archives from ``content`` or ``location``, staged for one commit into ``out_dir``."""
    source_col = "location" if "location" in archives.columns else "content"
    input_df = archives.select(
        *ORIGIN_COLUMNS, strip_extension("file_name").alias("stem"), source_col
    )
    split_archive = partial(cut, part_bytes=part_bytes)
    if source_col == "content":
        parts_df = flat_map(input_df, split_archive, _PARTS_SCHEMA).repartition(
            "archive_id", "first_number"
        )
    else:
        # These rows are small but expensive, so set explicit partition counts to prevent AQE coalescing.
        num_files, cost_bytes = archives.agg(
            count("*"), total(col("size_bytes") + FILE_OPEN_COST_BYTES)
        ).first()
        parallelism = archives.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(cost_bytes / PACKED_BYTES_PER_TASK), parallelism)
        repartitioned_df = input_df.repartition(max(min(num_files, num_tasks), 1))
        parts_df = flat_map(repartitioned_df, split_archive, _PARTS_SCHEMA).repartition(
            num_tasks
        )
    members_df = flat_map(
        parts_df, partial(inflate, chunk_bytes=chunk_bytes), ARCHIVE_MEMBERS_SCHEMA
    )
    with temporary_folder(archives.sparkSession, "unpacking", out_dir) as staging_dir:
        with session_settings(archives.sparkSession, SMALL_ARROW_BATCH_CONF):
            staged_df = write_parquet(members_df, staging_dir, **MEMBER_WRITE_OPTIONS)
        yield StagedMembers(staging_dir, staged_df)


def unpack(
    archives: DataFrame,
    part_bytes: int = PART_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract archives into a status row each and, if fully readable, a row per file member.

    A member's ``source_path`` is ``<archive stem>/<member name>``. The rows overwrite the
    ``archive_members`` table in ``out_dir``, which defaults to a scratch directory.
    """
    out_dir = out_dir or new_scratch_path(archives.sparkSession, "members")
    with unpacking(archives, out_dir, part_bytes, chunk_bytes) as staged_members:
        return staged_members.commit(table_path(out_dir, "archive_members"))


def invalid_archives(members_df: DataFrame) -> DataFrame:
    """Return the unreadable archives and their errors."""
    return members_df.filter(col("error").isNotNull()).select(
        *INVALID_ARCHIVES_SCHEMA.names
    )


def list_members(members_df: DataFrame) -> DataFrame:
    """Return one row per member and one per invalid archive, distinguished by a ``valid`` flag."""
    is_valid = col("error").isNull()
    return members_df.filter(col("size_bytes").isNotNull() | ~is_valid).withColumn(
        "valid", is_valid
    )


def summarize_archives(members_df: DataFrame) -> DataFrame:
    """Return one row per archive, with its error or its member counts and total size."""
    is_document = col("source_path").endswith(DOCUMENT_SUFFIX)
    return members_df.groupBy("file_name", "archive_id").agg(
        F.max("error").alias("error"),
        count("size_bytes").alias("members"),
        count(when(is_document, col("size_bytes"))).alias("json_members"),
        total("size_bytes").alias("member_bytes"),
    )


def _with_staged_file(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn("staged_file", col("_metadata.file_name"))


def _build_status_rows(df: DataFrame) -> DataFrame:
    first_error = min_by("error", when(col("error").isNotNull(), col("member_number")))
    return df.groupBy(*ORIGIN_COLUMNS).agg(
        lit(0).alias("member_number"), first_error.alias("error")
    )

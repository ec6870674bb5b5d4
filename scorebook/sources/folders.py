"""Distributed listing and reading of the files in a directory tree.

Spark's built-in file sources skip empty files and names that start with an underscore, and they
hold every path on the driver. Here the listing is a DataFrame, built one directory level at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    lit,
    replace,
    sequence,
    url_encode,
)

from scorebook.schemas import BINARY, BOOLEAN, TIMESTAMP, INT, LONG, STRING, record
from scorebook.sources.file_access import resolve_file_system, list_folder
from scorebook.sources.row_batches import MAX_VALUE_BYTES, flat_map
from scorebook.sources.storage import staged, path_to_uri
from scorebook.sources.tables import union_all

# Target input size per task. Each file adds a fixed open cost, expressed in bytes.
BYTES_PER_TASK = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10

_ENTRY_SCHEMA = record(
    path=STRING, is_folder=BOOLEAN, size_bytes=LONG, modified_at=TIMESTAMP
)
_FILE_SCHEMA = record(
    path=STRING, size_bytes=LONG, modified_at=TIMESTAMP, content=BINARY
)
_CHUNK_SCHEMA = record(path=STRING, size_bytes=LONG, chunk=INT, content=BINARY)


def list_files(
    spark: SparkSession,
    root_dir: str,
    suffix: str | tuple[str, ...],
    hidden: bool = False,
) -> DataFrame:
    """Recursively list files with a suffix, returning relative path, size and modification time.

    Files and directories whose names start with a dot are skipped unless ``hidden`` is set. No
    files are opened.
    """
    list_partition = partial(
        _list_entries, path_to_uri(spark, root_dir), suffix, hidden
    )
    dirs_df = spark.createDataFrame(pa.table({"path": [""]}))
    file_dfs, num_dirs = [], 1
    while num_dirs:
        partitioned_df = dirs_df.repartition(
            min(num_dirs, 4 * spark.sparkContext.defaultParallelism), "path"
        )
        entries_df = staged(
            flat_map(partitioned_df, list_partition, _ENTRY_SCHEMA), "listing"
        )
        file_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        dirs_df = entries_df.filter("is_folder")
        num_dirs = dirs_df.count()
    return union_all(file_dfs)


def with_content(files_df: DataFrame, root_dir: str) -> DataFrame:
    """Read the listed files. ``content`` is null for files too large for a single value."""
    partitioned_df = files_df.select("path", "size_bytes", "modified_at").repartition(
        _estimate_num_partitions(files_df), "path"
    )
    return flat_map(
        partitioned_df,
        partial(_read_contents, path_to_uri(files_df.sparkSession, root_dir)),
        _FILE_SCHEMA,
    )


def read_file_chunks(files_df: DataFrame, root_dir: str, chunk_bytes: int) -> DataFrame:
    """Read the listed files, which must be non-empty, as rows indexed by ``chunk``.

    ``size_bytes`` is set only on the last chunk of each file.
    """
    chunk_indices = sequence(lit(0), floor((col("size_bytes") - 1) / chunk_bytes))
    ranges_df = files_df.select(
        "path", "size_bytes", explode(chunk_indices).alias("chunk")
    )
    read_partition = partial(
        _read_chunks, path_to_uri(files_df.sparkSession, root_dir), chunk_bytes
    )
    return flat_map(
        ranges_df.repartition(_estimate_num_partitions(files_df)),
        read_partition,
        _CHUNK_SCHEMA,
    )


def build_file_uri(spark: SparkSession, root_dir: str) -> Column:
    """Build a column with the full URI of each listed file from its relative ``path``."""
    encoded_path = replace(url_encode("path"), lit("+"), lit("%20"))
    root = lit(f"{path_to_uri(spark, root_dir).rstrip('/')}/")
    return concat(root, replace(encoded_path, lit("%2F"), lit("/")))


def _estimate_num_partitions(files_df: DataFrame) -> int:
    total_bytes = (
        files_df.agg(F.sum(col("size_bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    return max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )


def _list_entries(
    root: str, suffix: str | tuple[str, ...], hidden: bool, folders: Iterator[dict]
) -> Iterator[dict]:
    fs, base_path = resolve_file_system(root)
    for folder in folders:
        for entry in list_folder(fs, f"{base_path}/{folder['path']}".rstrip("/")):
            is_candidate = entry.is_folder or entry.name.endswith(suffix)
            if is_candidate and (hidden or not entry.name.startswith(".")):
                yield {
                    **entry._asdict(),
                    "path": f"{folder['path']}/{entry.name}".lstrip("/"),
                }


def _read_contents(root: str, entries: Iterator[dict]) -> Iterator[dict]:
    fs, base_path = resolve_file_system(root)
    for entry in entries:
        with fs.open_input_file(f"{base_path}/{entry['path']}") as file:
            yield (
                {**entry, "content": file.read()}
                if file.size() <= MAX_VALUE_BYTES
                else entry
            )


def _read_chunks(root: str, chunk_bytes: int, ranges: Iterator[dict]) -> Iterator[dict]:
    fs, base_path = resolve_file_system(root)
    for row in ranges:
        offset = row["chunk"] * chunk_bytes
        file_size = row["size_bytes"]
        with fs.open_input_file(f"{base_path}/{row['path']}") as file:
            content = file.read_at(min(chunk_bytes, file_size - offset), offset)
        is_last = file_size - offset <= chunk_bytes
        yield {**row, "content": content, "size_bytes": file_size if is_last else None}

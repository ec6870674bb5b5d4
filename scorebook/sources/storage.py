"""Shared storage helpers for scratch folders, checkpoints, Parquet datasets and progress markers.

Paths may refer to any Hadoop-compatible file system.
"""

import json
import tempfile
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from scorebook.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Suppress the _SUCCESS marker when a write is only the first step in populating its folder.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and intermediate tables.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="scorebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage so that executor loss cannot change them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the rows and return them with the value of ``agg_expr`` computed over them."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.agg(agg_expr).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame over the written files."""
    writer = rows.write.options(**{"partitionOverwriteMode": "static", **options})
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch table and read them back.

    This costs more than a checkpoint, but gives Spark accurate size statistics for join planning.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged_for_now(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a scratch table deleted on exit. Lazy plans that read it must run inside the block."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield write_parquet(rows, folder)


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique path in ``parent`` (default: the shared folder) and delete it on exit."""
    folder = (
        f"{parent}/{label}-{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, label)
    )
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_version(spark: SparkSession, path: str) -> dict:
    """Return a file's length and modification time, used to detect when it is replaced."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return {"length": status.getLen(), "modified": status.getModificationTime()}


def move_data_files(
    spark: SparkSession, source: str, target: str, leave: Collection[str] = ()
) -> None:
    """Move staged Parquet files not in ``leave`` to ``target`` without overwriting. Idempotent."""
    fs, pattern = _resolve_hadoop_path(spark, f"{source}/*.parquet")
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path)
    for status in fs.globStatus(pattern) or ():
        name = status.getPath().getName()
        if name not in leave and not fs.rename(
            status.getPath(), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"Could not move {status.getPath()} to {target}")


def require_distinct_dirs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Raise if the directories are the same, so a job cannot overwrite same-named input tables."""
    if qualify_path(spark, data_dir) == qualify_path(spark, out_dir):
        raise ValueError(f"This job would overwrite its own input in {data_dir}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker for a folder that was populated in several steps."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(hadoop_path, True).close()


def list_partition_values(spark: SparkSession, path: str, label: str) -> list[int]:
    """Return the integer values of partition column ``label`` under ``path``, sorted ascending."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/{label}=*")
    names = (status.getPath().getName() for status in fs.globStatus(pattern) or ())
    return sorted(int(name.partition("=")[2]) for name in names)


def get_partition_sizes(spark: SparkSession, path: str, label: str) -> dict[int, int]:
    """Return the total Parquet bytes in each ``label=n`` partition of ``path``, keyed by ``n``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/{label}=*/*.parquet")
    sizes = Counter()
    for status in fs.globStatus(pattern) or ():
        sizes[
            int(status.getPath().getParent().getName().partition("=")[2])
        ] += status.getLen()
    return sizes


def write_note(spark: SparkSession, path: str, progress: dict) -> None:
    """Write a job's progress to a small JSON marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(progress).encode())
    finally:
        stream.close()


def read_progress_marker(spark: SparkSession, path: str) -> dict:
    """Read a progress marker, returning ``{}`` if it is missing or was truncated by a crash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()

"""Acquisition jobs: find the wanted archives on index pages and unpack their downloads.

Fetching happens outside Spark. The fetcher populates ``index_pages``, and downloads the files in
the manifest written here into ``match_archives``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    floor,
    lit,
    when,
)

from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.links import (
    extract_download_links,
    get_pending_downloads,
    mark_wanted,
    page_links,
)
from scorebook.operators.ordered import OrderedGroups
from scorebook.operators.partitioning import range_partition_id, repartition_small_scan
from scorebook.schemas import ARCHIVE_MEMBERS_SCHEMA
from scorebook.sources.archives import (
    summarize_archives,
    invalid_archives,
    get_latest_download_ids,
    list_archives,
    list_members,
    read_archives,
    unpack,
    unpacking,
)
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.link_catalogue import update_link_catalogue
from scorebook.sources.storage import (
    checkpoint,
    list_partition_values,
    require_distinct_dirs,
    new_scratch_path,
    staged,
    write_parquet,
)
from scorebook.sources.tables import read_table, table_path, write_table

# Default archive bytes per core in each commit, sized to keep all cores busy.
BATCH_BYTES_PER_CORE = 32 << 20


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every anchor in the index pages with its text, absolute URL and file name."""
    return page_links(
        repartition_small_scan(read_table(spark, data_dir, "index_pages"), "page_id")
    )


def select_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last JSON download link per file name, flagged with whether it is wanted."""
    download_links = extract_download_links(extract_links(spark, data_dir))
    return mark_wanted(download_links, read_table(spark, data_dir, "wanted_archives"))


def pending_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``manifest`` of archives that are wanted, available and not yet completed.

    Links are persisted in ``link_catalogue``, so a rerun with the same ``out_dir`` parses only
    new pages.
    """
    out_dir = out_dir or new_scratch_path(spark, "manifest")
    pending = get_pending_downloads(
        update_link_catalogue(read_table(spark, data_dir, "index_pages"), out_dir),
        read_table(spark, data_dir, "wanted_archives"),
        read_table(spark, data_dir, "fetch_ledger"),
    )
    return write_table(pending, out_dir, "manifest")


def expand_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack every download into ``archive_members``, and record failures in ``invalid_archives``.

    Returns each member's size and digest, and one row numbered 0 for each invalid archive.
    """
    out_dir = out_dir or new_scratch_path(spark, "expand")
    unpacked = unpack_and_write_archives(read_archives(spark, data_dir), out_dir)
    return list_members(unpacked).select(
        "archive_id", "member_number", "valid", "source_path", "size_bytes", "sha256"
    )


def unpack_archive_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    commit_bytes: int | None = None,
) -> DataFrame:
    """Unpack every ``*.zip`` file in a download folder, of any size, into ``archive_members``.

    An archive is split across tasks, each reading only the byte ranges of its own members. It is
    either stored in full, or listed in ``invalid_archives`` and not stored at all. Small archives are
    batched into commits of about ``commit_bytes``, and a larger one gets its own. A rerun with the
    same ``out_dir`` opens only uncommitted files. A modified file counts as a new archive, and the
    members of its old version remain under their old ``archive_id``.

    Returns the size and digest of each member of the folder's archives, and one row without a path
    for each invalid archive.
    """
    out_dir = out_dir or new_scratch_path(spark, "unpack")
    commit_bytes = (
        commit_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    files = list_archives(spark, data_dir, hidden=True)
    members_table = BatchedTable(
        spark, table_path(out_dir, "archive_members"), ARCHIVE_MEMBERS_SCHEMA
    )

    processed_archives = members_table.read().filter(col("member_number") == 0)
    unprocessed = staged(
        files.join(processed_archives, "archive_id", "left_anti"), "due"
    )
    for batch in _split_into_batches_by_size(unprocessed, commit_bytes):
        with unpacking(batch, out_dir) as members:
            members.commit(members_table.next_folder())

    current_ids = broadcast_if_small(files.select("archive_id"))
    current_members = list_members(members_table.read()).join(
        current_ids, "archive_id", "left_semi"
    )
    write_table(invalid_archives(current_members), out_dir, "invalid_archives")
    return current_members.select(
        col("file_name").alias("archive"),
        "source_path",
        "valid",
        "size_bytes",
        "sha256",
    )


def unpack_and_write_archives(archives: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``archive_members`` and ``invalid_archives``, and return the former."""
    unpacked = unpack(archives, out_dir=out_dir)
    write_table(invalid_archives(unpacked), out_dir, "invalid_archives")
    return unpacked


def acquire_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_per_commit: int = 100_000,
) -> DataFrame:
    """Unpack the latest download of every pending archive, and record the completed ones.

    Writes the ``manifest``, ``archive_members``, ``invalid_archives`` and a new ``fetch_ledger``.
    Only fully unpacked archives are added to the ledger, so a corrupt download is retried
    once it has been fetched again. Members are committed in batches, and a rerun with the same
    ``out_dir`` resumes after the last committed batch.

    Returns each pending file name with its status: 'unpacked', 'invalid' or 'missing'.
    """
    out_dir = out_dir or new_scratch_path(spark, "acquire")
    require_distinct_dirs(spark, data_dir, out_dir)
    manifest = pending_downloads(spark, data_dir, out_dir)
    archives = read_archives(spark, data_dir)
    members_table = BatchedTable(
        spark, table_path(out_dir, "archive_members"), ARCHIVE_MEMBERS_SCHEMA
    )

    latest_downloads = get_latest_download_ids(archives).join(
        manifest, "file_name", "left_semi"
    )
    unprocessed = staged(
        _get_unprocessed_downloads(latest_downloads, members_table.read()), "due"
    )
    for batch in _split_into_batches(archives, unprocessed, archives_per_commit):
        with unpacking(batch, out_dir) as members:
            members.commit(members_table.next_folder())

    summaries = checkpoint(summarize_archives(members_table.read()))
    input_ledger = read_table(spark, data_dir, "fetch_ledger")
    run_concurrently(
        spark,
        lambda: write_table(invalid_archives(summaries), out_dir, "invalid_archives"),
        lambda: write_table(
            _append_to_ledger(input_ledger, summaries), out_dir, "fetch_ledger"
        ),
    )
    return _build_download_statuses(manifest, latest_downloads, summaries)


def _split_into_batches(
    archives: DataFrame, unprocessed: DataFrame, batch_size: int
) -> list[DataFrame]:
    """Split the ``unprocessed`` archives into batches of about ``batch_size``, in a single scan."""
    spark = archives.sparkSession
    num_batches = math.ceil(unprocessed.count() / batch_size)
    selected = archives.join(unprocessed, "archive_id", "left_semi")
    if num_batches <= 1:
        return [selected] * num_batches
    path = new_scratch_path(spark, "commits")
    batch_id = range_partition_id(unprocessed, "archive_id", num_batches)
    partitioned = write_parquet(
        selected.withColumn("commit", batch_id), path, ["commit"]
    )
    return [
        partitioned.filter(col("commit") == n)
        for n in list_partition_values(spark, path, "commit")
    ]


def _split_into_batches_by_size(files: DataFrame, commit_bytes: int) -> list[DataFrame]:
    """Batch archive files, smallest first. No batch holds two files of ``commit_bytes`` or more."""
    num_files, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    if not num_files or total_bytes <= commit_bytes:
        return [files] if num_files else []
    by_size = OrderedGroups(["queue"], ["size_bytes", "archive_id"])
    ranged_df = by_size.split(files.withColumn("queue", lit(0)))
    cumulative_sizes = by_size.running_sums(ranged_df, end=col("size_bytes"))
    batched = staged(
        cumulative_sizes.withColumn("commit", floor(col("end") / commit_bytes)),
        "commits",
    )
    batch_ids = sorted(batched.agg(collect_set("commit")).first()[0])
    return [batched.filter(col("commit") == batch_id) for batch_id in batch_ids]


def _get_unprocessed_downloads(downloads: DataFrame, unpacked: DataFrame) -> DataFrame:
    processed_archives = unpacked.filter(col("member_number") == 0)
    return downloads.join(processed_archives, "archive_id", "left_anti").join(
        processed_archives.filter(col("error").isNull()), "file_name", "left_anti"
    )


def _append_to_ledger(ledger: DataFrame, summaries: DataFrame) -> DataFrame:
    newly_completed = summaries.filter(col("error").isNull()).join(
        ledger, "file_name", "left_anti"
    )
    new_entries = newly_completed.select(
        "file_name", current_timestamp().alias("finished_at")
    )
    return ledger.unionByName(new_entries)


def _build_download_statuses(
    manifest: DataFrame, downloads: DataFrame, summaries: DataFrame
) -> DataFrame:
    unpacked = summaries.filter(col("error").isNull())
    status = (
        when(col("archive_id").isNotNull(), "unpacked")
        .when(col("download_id").isNotNull(), "invalid")
        .otherwise("missing")
    )
    metric_cols = ["members", "json_members", "member_bytes"]
    return (
        manifest.join(
            downloads.withColumnRenamed("archive_id", "download_id"),
            "file_name",
            "left",
        )
        .join(unpacked, "file_name", "left")
        .select(
            "file_name",
            "href",
            coalesce("archive_id", "download_id").alias("archive_id"),
            status.alias("status"),
            *metric_cols,
        )
        .fillna(0, metric_cols)
    )

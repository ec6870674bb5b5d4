"""Full rebuild: run every stage, from downloaded archives to the four warehouse tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from scorebook.analytics.summaries import summarize_seasons
from scorebook.concurrency import run_concurrently
from scorebook.operators.repair import repair
from scorebook.plans.acquire import unpack_and_write_archives
from scorebook.schemas import MEMBER_KEY
from scorebook.sources.archives import read_archives, drop_superseded_downloads
from scorebook.sources.flattened import flatten_members
from scorebook.sources.storage import (
    checkpoint,
    read_progress_marker,
    new_scratch_path,
    write_note,
)
from scorebook.sources.tables import (
    read_table,
    read_warehouse,
    table_path,
    write_matches,
    write_table,
)

log = logging.getLogger(__name__)


def rebuild_from_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the four warehouse tables from the latest download of every archive.

    The unpack, flatten and repair stages pass data through intermediate tables in ``out_dir``.
    A rerun into the same directory skips completed stages, unless the downloads have changed.
    Invalid archives and rejected documents are recorded there and do not fail the job.

    Returns a summary of the written tables per format and season.
    """
    out_dir = out_dir or new_scratch_path(spark, "rebuild")
    archives = read_archives(spark, data_dir)
    stages = {
        "unpack": partial(_unpack, archives, out_dir),
        "flatten": partial(_flatten, spark, out_dir),
        "repair": partial(_repair, spark, out_dir),
    }

    marker_path = f"{out_dir}/_rebuild.json"
    progress = read_progress_marker(spark, marker_path)
    fingerprint = _fingerprint(archives)
    if progress.get("downloads") != fingerprint:
        progress = {"downloads": fingerprint, "finished": []}
        write_note(spark, marker_path, progress)
    for name, run_stage in stages.items():
        if name in progress["finished"]:
            log.info("Stage %s is already finished", name)
            continue
        run_stage()
        progress["finished"].append(name)
        write_note(spark, marker_path, progress)
    return summarize_seasons(*read_warehouse(spark, out_dir))


def _fingerprint(archives: DataFrame) -> list[int | None]:
    """Return a count and checksum that detect added or removed downloads. Reads only metadata."""
    row_hash = xxhash64("archive_id", "file_name", "fetched_at")
    return list(archives.agg(count("*"), bit_xor(row_hash)).first())


def _unpack(archives: DataFrame, out_dir: str) -> None:
    unpack_and_write_archives(drop_superseded_downloads(archives), out_dir)


def _flatten(spark: SparkSession, out_dir: str) -> None:
    raw_matches, deliveries, rejected_files = flatten_members(
        read_table(spark, out_dir, "archive_members")
    )
    run_concurrently(
        spark,
        partial(write_table, raw_matches, out_dir, "raw_matches"),
        partial(write_table, deliveries.drop(*MEMBER_KEY), out_dir, "deliveries"),
        partial(write_table, rejected_files, out_dir, "rejected_files"),
    )


def _repair(spark: SparkSession, out_dir: str) -> None:
    raw_matches = spark.read.parquet(table_path(out_dir, "raw_matches"))
    write_matches(checkpoint(repair(raw_matches, MEMBER_KEY)), out_dir)

"""Streaming job that extracts downloaded archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, when

from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import with_group_aggregates
from scorebook.schemas import ARCHIVE_MEMBERS_SCHEMA, TABLE_SCHEMAS
from scorebook.sources.archives import (
    INVALID_ARCHIVES_SCHEMA,
    summarize_archives,
    invalid_archives,
    unpacking,
)
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.storage import require_distinct_dirs, new_scratch_path, staged
from scorebook.sources.tables import read_table, table_path
from scorebook.streaming.feeds import ordered_feed, table_feed
from scorebook.streaming.sinks import run_stream


def stream_unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Extract the first valid download of each file name that is not yet in the ledger.

    Appends to ``archive_members``, ``invalid_archives`` and a copy of ``fetch_ledger``. An invalid
    download does not mark its file name as finished. Stored downloads are processed in
    ``archive_id`` order, or in file arrival order with ``follow``.

    Returns each extracted file name with its member count and total member size.
    """
    out_dir = out_dir or new_scratch_path(spark, "unpack")
    require_distinct_dirs(spark, data_dir, out_dir)
    members_table = BatchedTable(
        spark, table_path(out_dir, "archive_members"), ARCHIVE_MEMBERS_SCHEMA
    )
    invalid_table = BatchedTable(
        spark, table_path(out_dir, "invalid_archives"), INVALID_ARCHIVES_SCHEMA
    )
    # The input ledger is batch 0 of the copy, so micro-batch n is written as ledger batch n + 1.
    ledger = BatchedTable(
        spark, table_path(out_dir, "fetch_ledger"), TABLE_SCHEMAS["fetch_ledger"]
    )
    if not ledger.has(0):
        ledger.write(0, read_table(spark, data_dir, "fetch_ledger"))

    def unpack_batch(archives_df: DataFrame, batch_id: int) -> None:
        finished_df = ledger.read(before=batch_id + 1).select("file_name").distinct()
        with unpacking(
            archives_df.join(finished_df, "file_name", "left_anti"), out_dir
        ) as members:
            first_valid_id = F.min(when(col("error").isNull(), col("archive_id")))
            status_df = with_group_aggregates(
                members.receipts(), ["file_name"], first=first_valid_id
            )
            status_df = staged(status_df, "receipts")
            # Skip downloads after a file name's first valid one, regardless of batch boundaries.
            is_skipped = col("archive_id") > coalesce("first", "archive_id")
            unpacked_df = status_df.filter(col("archive_id") == col("first"))
            ledger_entries_df = unpacked_df.withColumn(
                "finished_at", current_timestamp()
            )
            run_concurrently(
                spark,
                partial(
                    members.commit,
                    members_table.folder(batch_id),
                    left_out=status_df.filter(is_skipped),
                ),
                partial(
                    invalid_table.write,
                    batch_id,
                    invalid_archives(status_df.filter(~is_skipped)),
                ),
                partial(ledger.write, batch_id + 1, ledger_entries_df),
            )

    if follow:
        streams = [table_feed(spark, data_dir, "match_archives", out_dir)]
    else:
        streams = ordered_feed(spark, data_dir, "match_archives", out_dir, "archive_id")
    for stream_df in streams:
        run_stream(stream_df, out_dir, unpack_batch, follow)
    summary_df = summarize_archives(members_table.read()).filter(col("error").isNull())
    return summary_df.select("file_name", "archive_id", "members", "member_bytes")

"""Streaming jobs that process incoming match documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length
from pyspark.sql.types import StructField, StructType

from scorebook.analytics.summaries import with_ball_totals
from scorebook.concurrency import run_concurrently
from scorebook.functions.dates import to_utc_date
from scorebook.functions.text import top_folder
from scorebook.operators.flatten import flatten_balls, match_rows
from scorebook.operators.issues import REVISION_KEY, get_latest_revisions
from scorebook.schemas import DELIVERIES_SCHEMA, LONG, RAW_MATCHES_SCHEMA
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.documents import (
    REJECTED_FILES_SCHEMA,
    filter_accepted,
    parse_documents,
    parse_for_reuse,
    filter_rejected,
)
from scorebook.sources.storage import cached, new_scratch_path
from scorebook.sources.tables import table_path
from scorebook.streaming.feeds import table_feed
from scorebook.streaming.sinks import upsert_stream, run_stream

_FILE_ID_FIELD = StructField("file_id", LONG)


def stream_ingest_match_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Append every document to ``raw_matches`` and ``deliveries``, or to ``rejected_files``.

    Returns each appended match with the delivery totals for its source file.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")

    def open_table(name: str, *fields: StructField) -> BatchedTable:
        return BatchedTable(spark, table_path(out_dir, name), StructType(list(fields)))

    matches_table = open_table("raw_matches", _FILE_ID_FIELD, *RAW_MATCHES_SCHEMA)
    deliveries_table = open_table("deliveries", _FILE_ID_FIELD, *DELIVERIES_SCHEMA)
    rejected_table = open_table("rejected_files", *REJECTED_FILES_SCHEMA)

    def append_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(parse_for_reuse(files_df)) as documents_df:
            run_concurrently(
                spark,
                partial(
                    matches_table.write,
                    batch_id,
                    match_rows(filter_accepted(documents_df)),
                ),
                partial(
                    deliveries_table.write,
                    batch_id,
                    flatten_balls(filter_accepted(documents_df)),
                ),
                partial(rejected_table.write, batch_id, filter_rejected(documents_df)),
            )

    run_stream(
        table_feed(spark, data_dir, "match_files", out_dir),
        out_dir,
        append_batch,
        follow,
    )
    matches_df = matches_table.read().select("file_id", "match_id", "match_type")
    return with_ball_totals(matches_df, deliveries_table.read(), ["file_id"])


def stream_latest_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Upsert each match's latest revision into ``latest_matches``; older ones are only counted."""
    out_dir = out_dir or new_scratch_path(spark, "latest")
    documents_df = filter_accepted(
        parse_documents(table_feed(spark, data_dir, "match_files", out_dir))
    )
    winner = col("info.outcome.winner").alias("outcome_winner")
    latest_df = get_latest_revisions(
        documents_df.select(*REVISION_KEY, "info.city", winner)
    )
    return upsert_stream(latest_df, out_dir, "latest_matches", ["match_id"], follow)


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Upsert file, byte and reject counts per UTC date and top folder into ``daily_arrivals``."""
    out_dir = out_dir or new_scratch_path(spark, "arrivals")
    documents_df = parse_documents(table_feed(spark, data_dir, "match_files", out_dir))
    counts_df = documents_df.groupBy(
        to_utc_date("modified_at").alias("modified_date"),
        top_folder("source_path").alias("folder"),
    ).agg(
        count("*").alias("files"),
        F.sum(length("content")).alias("total_bytes"),
        count_if(col("status") == "rejected").alias("rejected"),
    )
    return upsert_stream(
        counts_df, out_dir, "daily_arrivals", ["modified_date", "folder"], follow
    )

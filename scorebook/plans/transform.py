"""Transform stage: validate match documents and flatten them into tables.

``data_dir`` contains either a ``match_files`` table or the raw ``*.json`` files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct, when

from scorebook.analytics.summaries import with_ball_totals
from scorebook.concurrency import map_concurrently, run_concurrently
from scorebook.operators.flatten import (
    ball_count,
    flatten_balls,
    match_rows,
    wicket_rows,
    with_officials_as_array,
)
from scorebook.operators.issues import build_version_history
from scorebook.operators.repair import repair
from scorebook.schemas import (
    FORMATS,
    TIMESTAMP,
    LONG,
    MATCH_TABLES,
    TABLE_SCHEMAS,
    STRING,
    record,
)
from scorebook.sources.csv_files import csv_path, write_csv
from scorebook.sources.documents import (
    DOCUMENT_SUFFIX,
    REJECTED_FILES_SCHEMA,
    filter_accepted,
    parse_documents,
    parse_for_reuse,
    read_listed_files,
    read_match_files,
    read_split_files,
    filter_rejected,
)
from scorebook.sources.flattened import flatten_files
from scorebook.sources.folders import list_files
from scorebook.sources.merge_target import (
    ChangeSet,
    KeyedTable,
    MergeTarget,
    create_empty_table,
)
from scorebook.sources.storage import (
    checkpoint,
    require_distinct_dirs,
    new_scratch_path,
    staged_for_now,
    path_to_uri,
)
from scorebook.sources.tables import create_empty_df, filter_by_format, write_table

FILE_LISTING_SCHEMA = record(
    source_path=STRING,
    folder=STRING,
    size_bytes=LONG,
    modified_at=TIMESTAMP,
    match_id=STRING,
    sha256=STRING,
    status=STRING,
    deliveries=LONG,
)


def ingest_match_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the ``match_files`` table with the ``*.json`` files in a directory tree.

    Invalid documents, including empty ones, go to ``rejected_files`` instead. ``file_listing``
    tracks every file found. A rerun with the same ``out_dir`` reads only files that are new or
    whose size or modification time has changed, and removes the rows of deleted files. All three
    tables are updated atomically.

    Returns every file with its size, checksum, status and delivery count.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    merge_key = ["source_path"]
    require_distinct_dirs(spark, data_dir, out_dir)
    tables = {
        "match_files": KeyedTable(
            create_empty_df(spark, TABLE_SCHEMAS["match_files"]),
            merge_key,
            gathered=False,
        ),
        "rejected_files": create_empty_table(spark, REJECTED_FILES_SCHEMA, merge_key),
        "file_listing": create_empty_table(spark, FILE_LISTING_SCHEMA, merge_key),
    }
    target = MergeTarget(spark, out_dir, tables)
    with staged_for_now(
        _detect_changed_files(spark, data_dir, target), "changes"
    ) as changes_df:
        if not changes_df.isEmpty():
            _ingest(changes_df, data_dir, target)
    listing_df = target.read("file_listing").withColumnRenamed("source_path", "path")
    return listing_df.select(
        "path", "match_id", "size_bytes", "sha256", "status", "deliveries"
    )


def validate_match_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each file against the document schema and write failures to ``rejected_files``."""
    documents_df = parse_for_reuse(read_match_files(spark, data_dir))
    results_df = checkpoint(documents_df.drop("info", "innings"))
    write_table(
        filter_rejected(results_df),
        out_dir or new_scratch_path(spark, "validate"),
        "rejected_files",
    )
    return results_df.select("file_id", "match_id", "status", "reason")


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted document's header into the match columns, without any repair."""
    return with_officials_as_array(match_rows(_read_valid_documents(spark, data_dir)))


def flatten_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted documents into one row per delivery."""
    return flatten_balls(_read_valid_documents(spark, data_dir))


def flatten_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wicket in the accepted documents, even if two fell on one delivery."""
    return wicket_rows(_read_valid_documents(spark, data_dir))


def match_file_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``match_history``: each version of a match document with its validity interval."""
    history_df = build_version_history(_read_valid_documents(spark, data_dir))
    return write_table(
        history_df, out_dir or new_scratch_path(spark, "history"), "match_history"
    )


def transform_match_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Transform match documents into three repaired match tables and ``deliveries``, as CSV.

    Each document is parsed once, invalid ones go to ``rejected_files``, and deliveries are never
    shuffled. A match missing its format, season or event name is dropped, but its deliveries are
    kept; ``keep_unkeyed`` retains matches that are only missing a season or event name.

    Returns each written match with the delivery totals of its source file.
    """
    out_dir = out_dir or new_scratch_path(spark, "transform")
    raw_matches, balls, rejected_df = flatten_files(read_split_files(spark, data_dir))
    matches_df, *_ = run_concurrently(
        spark,
        partial(_write_matches, raw_matches, balls, out_dir, keep_unkeyed),
        partial(write_csv, balls.drop("file_id"), csv_path(out_dir, "deliveries")),
        partial(write_table, rejected_df, out_dir, "rejected_files"),
    )
    return matches_df.select(
        "file_id",
        "format",
        "match_id",
        "season",
        "venue",
        "city",
        "teams",
        "outcome_result",
        "outcome_winner",
        "outcome_type",
        "outcome_by",
        "event_name",
        "event_match_number",
        "deliveries",
        "total_runs",
        "wickets",
    )


def _detect_changed_files(
    spark: SparkSession, data_dir: str, target: MergeTarget
) -> DataFrame:
    """Return the paths whose current version (``now``) differs from the stored one (``seen``).

    ``seen`` is null for new files, and ``now`` is null for deleted files.
    """
    version = struct("folder", "size_bytes", "modified_at")
    listing_df = list_files(spark, data_dir, DOCUMENT_SUFFIX).withColumnRenamed(
        "path", "source_path"
    )
    current_df = listing_df.withColumn("folder", lit(path_to_uri(spark, data_dir)))
    previous_df = target.read("file_listing").select(
        "source_path", version.alias("seen")
    )
    joined_df = current_df.select("source_path", version.alias("now")).join(
        previous_df, "source_path", "full"
    )
    return joined_df.filter(~col("now").eqNullSafe(col("seen")))


def _ingest(changes_df: DataFrame, data_dir: str, target: MergeTarget) -> None:
    current_df = changes_df.filter("now IS NOT NULL").select("source_path", "now.*")
    paths_df = current_df.withColumnRenamed("source_path", "path")
    documents_df = parse_documents(read_listed_files(paths_df, data_dir))
    delivery_count = when(col("status") == "accepted", ball_count()).otherwise(0)
    enriched_df = documents_df.withColumns(
        {"sha256": sha2("content", 256), "deliveries": delivery_count}
    )
    stale_df = changes_df.filter("seen IS NOT NULL")
    with staged_for_now(enriched_df.drop("info", "innings"), "documents") as files_df:
        listing_df = files_df.drop("modified_at").join(current_df, "source_path")
        target.merge(
            {
                "match_files": ChangeSet(stale_df, filter_accepted(files_df)),
                "rejected_files": ChangeSet(stale_df, filter_rejected(files_df)),
                "file_listing": ChangeSet(stale_df, listing_df),
            }
        )


def _write_matches(
    raw_matches: DataFrame, balls: DataFrame, out_dir: str, keep_unkeyed: bool
) -> DataFrame:
    # Repair reads its input several times, so checkpoint it to avoid rereading the documents.
    headers_df = checkpoint(
        with_ball_totals(raw_matches, balls, ["file_id", "match_id"])
    )
    matches_df = checkpoint(repair(headers_df, ["file_id"], keep_unkeyed))

    def write_match_table(match_format: str) -> None:
        write_csv(
            filter_by_format(matches_df, match_format),
            csv_path(out_dir, MATCH_TABLES[match_format]),
        )

    map_concurrently(matches_df.sparkSession, FORMATS, write_match_table)
    return matches_df


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(parse_documents(read_match_files(spark, data_dir)))

"""Read match documents (one JSON file per match) and validate them against the schema."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    is_valid_utf8,
    json_object_keys,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorebook.functions.nested import evaluate_once, fits, parse_json_strict
from scorebook.functions.text import file_stem
from scorebook.operators.partitioning import repartition_small_scan
from scorebook.schemas import (
    BINARY,
    DOCUMENT_SCHEMA,
    LONG,
    MEMBER_KEY,
    TABLE_SCHEMAS,
    STRING,
    record,
)
from scorebook.sources.document_pieces import (
    REASON_EMPTY_FILE,
    REASON_MALFORMED_JSON,
    REASON_SCHEMA_MISMATCH,
    REASON_NOT_AN_OBJECT,
    REASON_INVALID_UTF8,
)
from scorebook.sources.folders import read_file_chunks, list_files, with_content
from scorebook.sources.row_batches import CHUNK_BYTES, MAX_VALUE_BYTES
from scorebook.sources.storage import staged
from scorebook.sources.tables import has_table, read_table

DOCUMENT_SUFFIX = ".json"
REJECTED_FILES_SCHEMA = record(
    file_id=LONG, source_path=STRING, content=BINARY, reason=STRING
)


class SplitFiles(NamedTuple):
    """Files stored ``whole`` as one row each, plus numbered ``chunks`` of any very large files."""

    whole: DataFrame
    chunks: DataFrame | None = None


def read_match_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the match files in a directory, one row per file.

    Uses the first available source: a ``match_files`` table, an ``archive_members`` table, or
    ``*.json`` files found recursively.
    """
    if has_table(spark, input_dir, "match_files"):
        return repartition_small_scan(
            read_table(spark, input_dir, "match_files"), "file_id"
        )
    if has_table(spark, input_dir, "archive_members"):
        return read_members(spark, input_dir)
    # Materialize the result so each file is opened only once, however often the DataFrame is used.
    return staged(
        read_listed_files(list_files(spark, input_dir, DOCUMENT_SUFFIX), input_dir),
        "files",
    )


def read_split_files(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> SplitFiles:
    """Like :func:`read_match_files`, but for single-pass jobs that handle files of any size."""
    if has_table(spark, input_dir, "match_files"):
        return SplitFiles(read_match_files(spark, input_dir))
    if has_table(spark, input_dir, "archive_members"):
        return split_members(read_table(spark, input_dir, "archive_members"))
    listing_df = list_files(spark, input_dir, DOCUMENT_SUFFIX)
    is_large = col("size_bytes") > chunk_bytes
    whole_df = read_listed_files(listing_df.filter(~is_large), input_dir)
    large_df = listing_df.filter(is_large)
    if large_df.isEmpty():
        return SplitFiles(whole_df)
    return SplitFiles(
        whole_df,
        staged(
            _with_file_ids(read_file_chunks(large_df, input_dir, chunk_bytes)), "chunks"
        ),
    )


def read_listed_files(listing_df: DataFrame, input_dir: str) -> DataFrame:
    """Read the listed files into the ``match_files`` schema, with paths relative to ``input_dir``."""
    return _with_file_ids(with_content(listing_df, input_dir)).select(
        *TABLE_SCHEMAS["match_files"].names
    )


def read_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``archive_members``, returning one row per extracted file."""
    whole_df, chunks_df = split_members(read_table(spark, input_dir, "archive_members"))
    return (
        whole_df
        if chunks_df is None
        else whole_df.unionByName(_reassemble_chunks(chunks_df))
    )


def split_members(
    members_df: DataFrame, identify: Callable[..., Column] = xxhash64
) -> SplitFiles:
    """Split archive members into whole and chunked files.

    ``modified_at`` is the archive's download time. ``file_id`` is derived from the archive and the
    member's position in it.
    """
    files = members_df.filter(col("member_number") > 0).select(
        identify(*MEMBER_KEY).alias("file_id"),
        "source_path",
        col("fetched_at").alias("modified_at"),
        "content",
        "chunk",
        "size_bytes",
    )
    whole_df = repartition_small_scan(
        files.filter(col("chunk").isNull()).drop("chunk", "size_bytes"), "file_id"
    )
    chunks_df = files.filter(col("chunk").isNotNull())
    return SplitFiles(whole_df, None if chunks_df.isEmpty() else chunks_df)


def _with_file_ids(files: DataFrame) -> DataFrame:
    return files.withColumn("file_id", xxhash64("path")).withColumnRenamed(
        "path", "source_path"
    )


def _reassemble_chunks(chunks_df: DataFrame) -> DataFrame:
    """Concatenate the chunks of each archive member into a single row.

    ``content`` is null for members that are not JSON documents or are too large for a single value.
    """
    members_df = chunks_df.filter(col("size_bytes").isNotNull()).drop(
        "content", "chunk"
    )
    is_document = col("source_path").endswith(DOCUMENT_SUFFIX)
    parsable_df = members_df.filter(
        is_document & (col("size_bytes") <= MAX_VALUE_BYTES)
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "content")))["content"]
    contents_df = (
        chunks_df.join(parsable_df.select("file_id"), "file_id", "left_semi")
        .groupBy("file_id")
        .agg(
            aggregate(sorted_chunks, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "content"
            )
        )
    )
    return members_df.drop("size_bytes").join(contents_df, "file_id", "left")


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``match_id``, ``status``, ``reason`` and the parsed ``info`` and ``innings`` columns.

    A file is 'ignored' unless its name ends in ``.json``. It is 'accepted' if it is valid UTF-8 and
    contains one object matching the schema. Otherwise the whole file is 'rejected' with a reason.
    """
    text = col("content").cast("string")
    is_document = col("source_path").endswith(DOCUMENT_SUFFIX)
    json_text = when(is_document & is_valid_utf8(text), text)
    parsed_df = files.select(
        "*", evaluate_once(document=parse_json_strict(json_text, DOCUMENT_SCHEMA))
    )

    status = (
        when(~is_document, "ignored")
        .when(fits(col("document")), "accepted")
        .otherwise("rejected")
    )
    reason = (
        when(
            text.isNull(),
            f"larger than the {MAX_VALUE_BYTES:,} bytes that one value holds",
        )
        .when(~is_valid_utf8(text), REASON_INVALID_UTF8)
        .when(~text.rlike(r"\S"), REASON_EMPTY_FILE)
        .when(~text.rlike(r"\A\s*\{"), REASON_NOT_AN_OBJECT)
        .when(json_object_keys(text).isNull(), REASON_MALFORMED_JSON)
        .otherwise(REASON_SCHEMA_MISMATCH)
    )
    return parsed_df.select(
        *files.columns,
        file_stem("source_path").alias("match_id"),
        status.alias("status"),
        when(status == "rejected", reason).alias("reason"),
        "document.info",
        "document.innings",
    )


def parse_for_reuse(files: DataFrame) -> DataFrame:
    """Parse documents, retaining raw content only for rejected files to reduce storage."""
    rejected_content = when(col("status") == "rejected", col("content"))
    return parse_documents(files).withColumn("content", rejected_content)


def filter_accepted(documents_df: DataFrame) -> DataFrame:
    """Return the documents that passed schema validation."""
    return documents_df.filter(col("status") == "accepted")


def filter_rejected(documents_df: DataFrame) -> DataFrame:
    """Return the rejected files to quarantine, with their path, content and rejection reason."""
    return documents_df.filter(col("status") == "rejected").select(
        *REJECTED_FILES_SCHEMA.names
    )

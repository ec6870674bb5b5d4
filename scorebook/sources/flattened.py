"""Parse files of any size in a single pass and flatten them into the warehouse's input tables."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from scorebook.operators.columns import blank_to_null
from scorebook.operators.flatten import flatten_balls, match_rows
from scorebook.operators.joins import join_lookup
from scorebook.schemas import BINARY, INT, STRING, record
from scorebook.sources.document_pieces import FRAGMENT_CHARS, split_document
from scorebook.sources.documents import (
    DOCUMENT_SUFFIX,
    SplitFiles,
    filter_accepted,
    parse_documents,
    parse_for_reuse,
    filter_rejected,
    split_members,
)
from scorebook.sources.row_batches import flat_map
from scorebook.sources.storage import staged

# Target input size per task when parsing chunked documents.
BYTES_PER_TASK = 32 << 20


class FlattenedTables(NamedTuple):
    """Raw matches, balls and rejected files. Each row carries the ID of its source file."""

    raw_matches: DataFrame
    balls: DataFrame
    rejects: DataFrame


def flatten_files(
    files: SplitFiles, piece_chars: int = FRAGMENT_CHARS
) -> FlattenedTables:
    """Flatten files, tagging each row with its source ``file_id``.

    Chunked files are never reassembled. They are still accepted or rejected as a whole, but are
    quarantined without their content.
    """
    whole_file_tables = _flatten_whole_files(files.whole)
    if files.chunks is None:
        return whole_file_tables
    return FlattenedTables(
        *map(
            DataFrame.unionByName,
            whole_file_tables,
            _flatten_chunked_files(files.chunks, piece_chars),
        )
    )


def flatten_members(
    members: DataFrame, piece_chars: int = FRAGMENT_CHARS
) -> FlattenedTables:
    """Flatten archive members, tagging each row with its ``archive_id`` and ``member_number``."""
    tables = flatten_files(split_members(members, identify=struct), piece_chars)
    return FlattenedTables(*(df.select("file_id.*", *df.columns[1:]) for df in tables))


def _flatten_whole_files(files_df: DataFrame) -> FlattenedTables:
    documents_df = staged(parse_for_reuse(files_df), "documents")
    balls_df = blank_to_null(flatten_balls(filter_accepted(documents_df)))
    return FlattenedTables(
        match_rows(filter_accepted(documents_df)),
        balls_df,
        filter_rejected(documents_df),
    )


def _flatten_chunked_files(chunks: DataFrame, piece_chars: int) -> FlattenedTables:
    """Split each document into fragments in one task, then parse the fragments in parallel."""
    chunks = chunks.filter(col("source_path").endswith(DOCUMENT_SUFFIX))
    num_partitions = math.ceil(
        (chunks.agg(F.sum("size_bytes")).first()[0] or 1) / BYTES_PER_TASK
    )
    schema = record(
        source_path=STRING, innings_before=INT, content=BINARY, error=STRING
    )
    schema.add("file_id", chunks.schema["file_id"].dataType)
    sorted_chunks_df = (
        chunks.select("file_id", "source_path", "chunk", "content")
        .repartition(num_partitions, "file_id")
        .sortWithinPartitions("file_id", "chunk")
    )
    fragments_df = flat_map(
        sorted_chunks_df, partial(_split_documents, piece_chars), schema
    ).repartition(num_partitions)
    parsed_df = staged(parse_documents(fragments_df).drop("content"), "pieces")

    reason = coalesce(F.min("error"), F.min("reason")).alias("reason")
    rejected_by_file = parsed_df.filter("status = 'rejected'").groupBy(
        "file_id", "source_path"
    )
    rejects_df = staged(
        rejected_by_file.agg(lit(None).cast(BINARY).alias("content"), reason), "rejects"
    )
    valid_df = join_lookup(
        parsed_df, rejects_df.select("file_id"), ["file_id"], "left_anti"
    )

    # The team may follow the overs in the JSON, so it is a separate fragment that is joined back.
    join_keys = ["file_id", "innings_before"]
    innings = get("innings", 0)
    teams_df = parsed_df.select(*join_keys, innings["team"].alias("team")).dropna()
    innings_with_team = array(innings.withField("team", col("team")))
    overs_df = join_lookup(valid_df, teams_df, join_keys).withColumn(
        "innings", innings_with_team
    )
    balls_df = blank_to_null(
        flatten_balls(overs_df, innings_before=col("innings_before"))
    )
    return FlattenedTables(
        match_rows(valid_df.filter("innings_before IS NULL")), balls_df, rejects_df
    )


def _split_documents(piece_chars: int, chunks: Iterator[dict]) -> Iterator[dict]:
    for (file_id, source_path), rows in groupby(
        chunks, itemgetter("file_id", "source_path")
    ):
        for fragment in split_document(map(itemgetter("content"), rows), piece_chars):
            yield {"file_id": file_id, "source_path": source_path, **fragment}

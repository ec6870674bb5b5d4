"""Merge new and corrected documents into existing tables without a full rebuild.

The first run initializes ``out_dir`` with a copy of the source rows. Every run then parses the
files not yet listed in ``handled_files`` and applies the latest valid document for each match,
unless ``applied_issues`` already records a newer revision. Invalid documents are written to
``rejected_files``. Jobs can be interrupted at any point and safely rerun.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorebook.analytics import differences
from scorebook.concurrency import run_concurrently
from scorebook.functions.cricket import ball_totals
from scorebook.functions.numbers import coalesce_zero, truncated_numeral
from scorebook.operators.balls import sum_over_match_join
from scorebook.operators.columns import blank_to_null
from scorebook.operators.flatten import flatten_balls, match_rows
from scorebook.operators.issues import (
    REVISION_KEY,
    get_latest_revisions,
    get_unapplied_revisions,
)
from scorebook.operators.joins import join_lookup
from scorebook.operators.repair import fill_results, route_by_format
from scorebook.schemas import TIMESTAMP, LONG, STRING, record
from scorebook.sources.documents import (
    REJECTED_FILES_SCHEMA,
    filter_accepted,
    parse_for_reuse,
    read_match_files,
    filter_rejected,
)
from scorebook.sources.merge_target import (
    ChangeSet,
    KeyedTable,
    MergeTarget,
    create_empty_table,
)
from scorebook.sources.storage import (
    cached,
    checkpoint,
    require_distinct_dirs,
    new_scratch_path,
    staged,
)
from scorebook.sources.tables import (
    read_matches,
    read_table,
    read_warehouse,
    write_table,
)

APPLIED_REVISIONS_SCHEMA = record(match_id=STRING, modified_at=TIMESTAMP, file_id=LONG)
PROCESSED_FILES_SCHEMA = record(file_id=LONG, source_path=STRING, modified_at=TIMESTAMP)
MATCH_KEY = ("match_id",)
SEASON_PLAYER_KEY = ("season", "player")

# Builds a change set per target table from the changed match ids and their new documents.
ChangeRule = Callable[[MergeTarget, DataFrame, DataFrame], Mapping[str, ChangeSet]]


def upsert_match_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert documents into ``matches``, a union of the three match tables with a format column.

    A document replaces all rows for its match across formats; a document without a format only
    deletes them. Missing results are filled and empty strings become null, but no values are
    imputed from other matches.

    Returns the merged rows, each labelled 'inserted', 'updated' or 'kept'.
    """
    initial_df = read_matches(spark, data_dir)

    def build_changes(
        _: MergeTarget, match_ids: DataFrame, documents: DataFrame
    ) -> dict[str, ChangeSet]:
        headers = blank_to_null(fill_results(route_by_format(match_rows(documents))))
        match_number = truncated_numeral(col("event_match_number"))
        return {
            "matches": ChangeSet(
                match_ids, headers.withColumn("event_match_number", match_number)
            )
        }

    tables = {"matches": KeyedTable(initial_df, MATCH_KEY)}
    target = _apply_documents(
        spark, data_dir, out_dir, tables, build_changes, unused=["innings"]
    )
    return _with_change_action(
        target.read("matches"), target, initial_df, "updated"
    ).select(
        "format",
        "match_id",
        "action",
        "season",
        "venue",
        "city",
        "teams",
        "outcome_result",
        "outcome_winner",
        "outcome_type",
        "outcome_by",
    )


def replace_match_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge documents into a copy of ``deliveries``, replacing all balls of each changed match.

    Returns totals for every match in the merged table, labelled 'inserted', 'replaced' or 'kept'.
    """
    initial_df = read_table(spark, data_dir, "deliveries")

    def build_changes(
        _: MergeTarget, match_ids: DataFrame, documents: DataFrame
    ) -> dict[str, ChangeSet]:
        return {
            "deliveries": ChangeSet(match_ids, blank_to_null(flatten_balls(documents)))
        }

    tables = {"deliveries": KeyedTable(initial_df, MATCH_KEY)}
    target = _apply_documents(spark, data_dir, out_dir, tables, build_changes)
    totals = target.read("deliveries").groupBy("match_id").agg(*ball_totals())
    return _with_change_action(totals, target, initial_df, "replaced").select(
        "match_id", "action", "deliveries", "total_runs", "wickets"
    )


def refresh_season_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``season_totals``, the ODI balls and runs per season and batter.

    ``match_totals`` stores each match's contribution. An update subtracts the old contribution
    and adds the new one, so deliveries of unchanged matches are only read on the first run.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    initial_totals = _aggregate_match_totals(
        deliveries, read_table(spark, data_dir, "odi_matches")
    )

    def build_changes(
        target: MergeTarget, match_ids: DataFrame, documents: DataFrame
    ) -> dict[str, ChangeSet]:
        odi_matches = blank_to_null(route_by_format(match_rows(documents))).filter(
            col("format") == "odi"
        )
        new_totals = checkpoint(
            _aggregate_match_totals(
                blank_to_null(flatten_balls(documents)), odi_matches
            )
        )
        retractions = target.rows_of("match_totals", match_ids).withColumns(
            {"balls": -col("balls"), "total_runs": -col("total_runs")}
        )
        deltas = checkpoint(
            _aggregate_season_totals(new_totals.unionByName(retractions))
        )
        updated_totals = _aggregate_season_totals(
            target.rows_of("season_totals", deltas).unionByName(deltas)
        )
        return {
            "match_totals": ChangeSet(match_ids, new_totals),
            "season_totals": ChangeSet(deltas, updated_totals.filter(col("balls") > 0)),
        }

    tables = {
        "match_totals": KeyedTable(initial_totals, MATCH_KEY),
        "season_totals": KeyedTable(
            _aggregate_season_totals(initial_totals), SEASON_PLAYER_KEY
        ),
    }
    with cached(initial_totals):
        return _apply_documents(spark, data_dir, out_dir, tables, build_changes).read(
            "season_totals"
        )


def preview_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff each match's latest document against the warehouse tables without merging (dry run).

    Writes ``changed_fields`` with old and new header values, and ``changed_balls`` with the old
    and new balls at every added, removed or modified position.

    Returns one row per match with its changed fields, position counts and runs.
    """
    out_dir = out_dir or new_scratch_path(spark, "preview")
    documents = staged(
        filter_accepted(parse_for_reuse(read_match_files(spark, data_dir))), "documents"
    )
    revisions = staged(get_latest_revisions(documents.select(*REVISION_KEY)), "issues")
    latest_docs = documents.join(revisions, list(REVISION_KEY), "left_semi")
    deliveries, matches = (
        table.join(revisions, "match_id", "left_semi")
        for table in read_warehouse(spark, data_dir)
    )
    field_diffs = differences.changed_fields(
        matches, blank_to_null(match_rows(latest_docs))
    )
    ball_counts = differences.count_ball_copies(
        deliveries, blank_to_null(flatten_balls(latest_docs))
    )
    field_diffs, ball_counts = run_concurrently(
        spark,
        partial(write_table, field_diffs, out_dir, "changed_fields"),
        partial(staged, ball_counts, "balls"),
    )
    ball_diffs = write_table(
        differences.changed_balls(ball_counts), out_dir, "changed_balls"
    )
    return differences.summarize_changes(
        revisions, matches, field_diffs, ball_counts, ball_diffs
    )


def _apply_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tables: Mapping[str, KeyedTable],
    changes: ChangeRule,
    unused: Sequence[str] = (),
) -> MergeTarget:
    control_tables = {
        "applied_issues": create_empty_table(
            spark, APPLIED_REVISIONS_SCHEMA, MATCH_KEY
        ),
        "handled_files": create_empty_table(
            spark, PROCESSED_FILES_SCHEMA, PROCESSED_FILES_SCHEMA.names
        ),
        "rejected_files": create_empty_table(
            spark, REJECTED_FILES_SCHEMA, ["file_id", "source_path"]
        ),
    }
    out_dir = out_dir or new_scratch_path(spark, "merge")
    require_distinct_dirs(spark, data_dir, out_dir)
    target = MergeTarget(spark, out_dir, {**tables, **control_tables})

    files = _get_unprocessed_files(
        read_match_files(spark, data_dir), target.read("handled_files")
    )
    documents = staged(parse_for_reuse(files).drop(*unused), "documents")
    accepted_docs = filter_accepted(documents)
    rejected_docs = filter_rejected(documents)
    revisions = staged(
        get_unapplied_revisions(accepted_docs, target.read("applied_issues")), "issues"
    )
    target.merge(
        {
            **changes(
                target,
                revisions,
                accepted_docs.join(revisions, list(REVISION_KEY), "left_semi"),
            ),
            "applied_issues": ChangeSet(revisions, revisions),
            "handled_files": ChangeSet(documents, documents),
            "rejected_files": ChangeSet(rejected_docs, rejected_docs),
        }
    )
    return target


def _get_unprocessed_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files no previous run has parsed, identified without reading their content."""
    if processed_files.isEmpty():
        return files
    join_keys = PROCESSED_FILES_SCHEMA.names
    new_files = staged(
        files.select(*join_keys).join(processed_files, join_keys, "left_anti"),
        "new-files",
    )
    # File ids mostly increase with arrival time, so this filter can prune row groups of old files.
    min_new_id = new_files.agg(F.min("file_id")).first()[0]
    return files.filter(col("file_id") >= min_new_id).join(
        new_files, join_keys, "left_semi"
    )


def _with_change_action(
    df: DataFrame, target: MergeTarget, initial_df: DataFrame, update_label: str
) -> DataFrame:
    """Add an ``action`` column showing how each row's match changed since the initial load."""
    existing_ids = initial_df.select(
        "match_id", lit(update_label).alias("action")
    ).distinct()
    applied_ids = target.read("applied_issues").select("match_id")
    actions = applied_ids.join(existing_ids, "match_id", "left").fillna(
        {"action": "inserted"}
    )
    return join_lookup(df, actions, MATCH_KEY).fillna({"action": "kept"})


def _aggregate_match_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    group_cols = ["match_id", "season", "batter"]
    totals = sum_over_match_join(
        deliveries,
        matches,
        group_cols,
        balls=lit(1),
        total_runs=coalesce_zero("runs_batter"),
    )
    return totals.withColumnRenamed("batter", "player")


def _aggregate_season_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*SEASON_PLAYER_KEY).agg(
        F.sum("balls").alias("balls"), F.sum("total_runs").alias("total_runs")
    )

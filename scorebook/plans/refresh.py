"""Incremental refresh: process only changed data while keeping results equal to a full rebuild."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from scorebook.analytics.summaries import with_ball_totals
from scorebook.concurrency import map_concurrently
from scorebook.operators.repair import (
    fill_cities,
    fill_event_names,
    fill_results,
    route_by_format,
)
from scorebook.operators.repair_changes import (
    CITY_IMPUTATION,
    EVENT_NAME_IMPUTATION,
    null_safe_semi_join,
    diff_matches,
    build_numbering_entries,
    update_numbering,
    null_safe_anti_join,
)
from scorebook.schemas import (
    ARCHIVE_MEMBERS_SCHEMA,
    BINARY,
    DELIVERIES_SCHEMA,
    MATCH_TABLES,
    MATCHES_SCHEMA,
    MEMBER_KEY,
    RAW_MATCHES_SCHEMA,
    STRING,
    record,
)
from scorebook.sources.archives import (
    INVALID_ARCHIVES_SCHEMA,
    invalid_archives,
    read_archives,
    unpack,
)
from scorebook.sources.flattened import flatten_members
from scorebook.sources.merge_target import (
    ChangeSet,
    KeyedTable,
    MergeTarget,
    create_empty_table,
)
from scorebook.sources.pruning import could_be_among
from scorebook.sources.storage import (
    require_distinct_dirs,
    new_scratch_path,
    staged,
    temporary_folder,
)
from scorebook.sources.tables import propagate_if_empty, create_empty_df, union_all
from scorebook.sources.zip_parts import ORIGIN_COLUMNS

_DONOR_TABLES = {"city_donors": CITY_IMPUTATION, "event_donors": EVENT_NAME_IMPUTATION}


def refresh_from_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetched_before: str | None = None,
) -> DataFrame:
    """Incrementally update the four warehouse tables in ``out_dir`` from the downloads.

    Only unprocessed archives are unpacked and parsed, but the tables equal the output of
    ``rebuild_from_archives``. A new match can therefore cause older ones to be updated, inserted
    or removed, and a newer download of a file name, even an invalid one, removes the matches and
    deliveries of the previous download. Each run is atomic across all tables. ``fetched_before``
    is an ISO date or timestamp (UTC unless it has an offset); downloads from that time onward are
    deferred to a later run.

    Returns every match with the delivery totals for its id and the ``action`` taken by this run:
    'inserted', 'updated', 'removed' or 'kept'.
    """
    out_dir = out_dir or new_scratch_path(spark, "refresh")
    require_distinct_dirs(spark, data_dir, out_dir)
    archives = read_archives(spark, data_dir)
    if fetched_before:
        cutoff = datetime.fromisoformat(fetched_before)
        archives = archives.filter(
            col("fetched_at") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        )

    warehouse = IncrementalWarehouse(spark, out_dir)
    pending_downloads = warehouse.due(archives)
    actions = None
    if not pending_downloads.isEmpty():
        with temporary_folder(spark, "members") as temp_dir:
            actions = warehouse.apply(
                pending_downloads,
                unpack(
                    filter_by_downloads(archives, pending_downloads), out_dir=temp_dir
                ),
            )
    return warehouse.report(actions)


def filter_by_downloads(df: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the rows that belong to ``downloads``, skipping files with no matching rows."""
    archive_ids = downloads.select("archive_id")
    return null_safe_semi_join(
        df.filter(could_be_among(archive_ids, "archive_id")), archive_ids
    )


class IncrementalWarehouse:
    """The four warehouse tables in ``folder``, plus the state needed to update them incrementally.

    Each row records its source archive. ``downloads`` holds the current download per file name,
    ``headers`` holds the matches before repair, and three more tables hold the repair state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._target = MergeTarget(spark, folder, _tables(spark))

    def matches(self) -> DataFrame:
        """Return the union of the three match tables, with a ``format`` column."""
        return union_all(
            self._target.read(table).withColumn("format", lit(match_format))
            for match_format, table in MATCH_TABLES.items()
        )

    def due(self, downloads: DataFrame) -> DataFrame:
        """Return the latest download per file name, if newer than the current one it ``replaces``."""
        version = struct("fetched_at", "archive_id")
        current = self._target.read("downloads").select(
            "file_name", version.alias("old")
        )
        latest = downloads.groupBy("file_name").agg(F.max(version).alias("new"))
        pending = latest.join(current, "file_name", "left").filter(
            "old IS NULL OR new > old"
        )
        replaced_id = col("old.archive_id").alias("replaces")
        return staged(pending.select("file_name", "new.*", replaced_id), "due")

    def apply(self, pending_downloads: DataFrame, members: DataFrame) -> DataFrame:
        """Merge the pending downloads into the warehouse, given their unpacked ``members``.

        Returns the changed matches, each with its ``action``.
        """
        raw_matches, deliveries, rejected_files = flatten_members(members)
        added = staged(route_by_format(raw_matches), "headers")
        replaced_ids = propagate_if_empty(
            pending_downloads.select(col("replaces").alias("archive_id")).dropna()
        )
        repair_changes, actions = self._repair(added, replaced_ids)

        def build_change_set(match_format: str) -> ChangeSet:
            format_actions = actions.filter(col("format") == match_format)
            return ChangeSet(
                format_actions.filter("action != 'inserted'"),
                format_actions.filter("action != 'removed'"),
            )

        self._target.merge(
            {
                "deliveries": ChangeSet(replaced_ids, deliveries),
                "headers": ChangeSet(replaced_ids, added),
                "downloads": ChangeSet(replaced_ids, pending_downloads),
                "invalid_archives": ChangeSet(replaced_ids, invalid_archives(members)),
                "rejected_files": ChangeSet(replaced_ids, rejected_files),
                **repair_changes,
                **{
                    table: build_change_set(match_format)
                    for match_format, table in MATCH_TABLES.items()
                },
            }
        )
        return actions

    def report(self, actions: DataFrame | None) -> DataFrame:
        """Return the matches changed by :meth:`apply`, plus all others labelled 'kept'."""
        matches = self.matches().withColumn("action", lit("kept"))
        if actions is not None:
            matches = null_safe_anti_join(
                matches, actions.select(*MEMBER_KEY)
            ).unionByName(actions)
        return with_ball_totals(matches, self._target.read("deliveries")).select(
            *MEMBER_KEY,
            "action",
            "format",
            "match_id",
            "season",
            "city",
            "outcome_result",
            "event_name",
            "event_match_number",
            "deliveries",
            "total_runs",
        )

    def _repair(
        self, added: DataFrame, replaced_ids: DataFrame
    ) -> tuple[dict[str, ChangeSet], DataFrame]:
        read = self._target.read
        retained = null_safe_anti_join(read("headers"), replaced_ids)
        removed = null_safe_semi_join(read("headers"), replaced_ids)
        if not replaced_ids.isEmpty():
            removed = staged(removed, "withdrawn")
        city_changes, event_changes = map_concurrently(
            self._spark,
            _DONOR_TABLES,
            lambda table: _DONOR_TABLES[table].revise(
                read(table), retained, added, removed
            ),
        )

        to_reimpute = CITY_IMPUTATION.open_at(retained, city_changes.keys).union(
            EVENT_NAME_IMPUTATION.open_at(retained, event_changes.keys)
        )
        imputed = staged(
            added.unionByName(to_reimpute.dropDuplicates(MEMBER_KEY))
            .transform(
                fill_event_names, donors=event_changes.applied_to(read("event_donors"))
            )
            .transform(fill_cities, donors=city_changes.applied_to(read("city_donors")))
            .transform(fill_results)
            .select(*added.columns),
            "filled",
        )
        numbering_changes = update_numbering(
            read("numbering"), imputed, removed.select(*MEMBER_KEY)
        )
        state_changes = {
            "city_donors": city_changes,
            "event_donors": event_changes,
            "numbering": numbering_changes,
        }
        actions = staged(
            diff_matches(self.matches(), imputed, numbering_changes), "actions"
        )
        return {
            table: ChangeSet(*changes) for table, changes in state_changes.items()
        }, actions


def _tables(spark: SparkSession) -> dict[str, KeyedTable]:
    def create_member_keyed_df(schema: StructType) -> DataFrame:
        return create_empty_df(
            spark,
            StructType(
                [*schema, *(ARCHIVE_MEMBERS_SCHEMA[name] for name in MEMBER_KEY)]
            ),
        )

    headers = route_by_format(create_member_keyed_df(RAW_MATCHES_SCHEMA))
    archive_key = ["archive_id"]
    downloads_schema = StructType(
        [ARCHIVE_MEMBERS_SCHEMA[name] for name in ORIGIN_COLUMNS]
    )
    rejected_schema = record(source_path=STRING, content=BINARY, reason=STRING)
    return {
        **dict.fromkeys(
            MATCH_TABLES.values(),
            KeyedTable(create_member_keyed_df(MATCHES_SCHEMA), MEMBER_KEY),
        ),
        "deliveries": KeyedTable(
            create_member_keyed_df(DELIVERIES_SCHEMA), archive_key, gathered=False
        ),
        "invalid_archives": create_empty_table(
            spark, INVALID_ARCHIVES_SCHEMA, archive_key
        ),
        "rejected_files": KeyedTable(
            create_member_keyed_df(rejected_schema), archive_key
        ),
        "downloads": create_empty_table(spark, downloads_schema, archive_key),
        "headers": KeyedTable(headers, archive_key),
        "numbering": KeyedTable(
            build_numbering_entries(headers, MEMBER_KEY), MEMBER_KEY
        ),
        **{
            table: KeyedTable(
                headers.select(*imputation.donor_columns), [imputation.key]
            )
            for table, imputation in _DONOR_TABLES.items()
        },
    }

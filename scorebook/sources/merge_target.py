"""Plain Parquet tables with crash-safe upserts and deletes by key.

A table is a set of ``segment`` partitions, each written by one task. A merge rewrites only the
segments that contain a changed key and puts new keys in new segments, so write volume scales with
the change rather than the table. To find those segments, it reads only the row groups whose min/max
statistics and Bloom filter on the first key column may match a changed key, and shuffles only the
stored keys that pass a prefilter built from the changed keys. Rows that the prefilter excludes are
copied to their new segments without a shuffle.

To keep frequent small merges from accumulating small files, small segments of similar size are
compacted once there are enough of them. New segments reuse the partitions this leaves empty.

New segments are first written to a staging folder and recorded in a pending-commit marker. A run
that finds this marker retries the publish step, which also makes multi-table merges atomic.

A target supports only one writer at a time.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, get, lit, spark_partition_id
from pyspark.sql.types import StructField, StructType

from scorebook.concurrency import map_concurrently
from scorebook.operators.joins import join_lookup
from scorebook.operators.partitioning import get_scan_bytes
from scorebook.schemas import INT
from scorebook.session import session_settings
from scorebook.sources.pruning import (
    bloom_filter_on,
    could_be_among,
    passes_sieve,
    sieved,
)
from scorebook.sources.storage import (
    exists,
    mark_complete,
    move_data_files,
    get_partition_sizes,
    list_partition_values,
    read_progress_marker,
    write_note,
    write_parquet,
)
from scorebook.sources.tables import create_empty_df, table_path

SEGMENT_COLUMN = "segment"

# Number of small segments in one size tier that triggers compaction into full-size segments.
CROWD = 32
SMALL_SEGMENT_BYTES = 16 << 20
FULL_SEGMENT_BYTES = 64 << 20

# Below this table size, shuffling the keys is faster than building a prefilter.
SIEVED_TABLE_BYTES = 64 << 20

# Rows already reach the writer grouped by segment, so skip Spark's per-task sort before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


@dataclass(frozen=True)
class KeyedTable:
    """A table in a merge target, defined by its initial rows and merge keys.

    If ``gathered`` is true, rows are shuffled to colocate each key in one segment. Input that is
    already clustered by key can skip that shuffle.
    """

    initial_rows: DataFrame
    keys: Sequence[str]
    gathered: bool = True


class ChangeSet(NamedTuple):
    """Delete all rows matching ``keys``, then insert ``rows``, which use those keys or new ones."""

    keys: DataFrame
    rows: DataFrame


class MergeTarget:
    """The tables under ``folder``. Initialization creates them or recovers an interrupted merge."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, KeyedTable]
    ):
        self._spark = spark
        self._folder = folder
        self._tables = tables
        self._pending_note = f"{folder}/_pending.json"
        manifest_path = f"{folder}/_tables.json"
        existing_tables = read_progress_marker(spark, manifest_path)
        if not existing_tables:
            self._write_each(tables, self._create)
            write_note(
                spark,
                manifest_path,
                {name: table.keys for name, table in tables.items()},
            )
        elif existing_tables.keys() != tables.keys():
            raise ValueError(f"{folder} holds other tables: {sorted(existing_tables)}")
        self._publish(read_progress_marker(spark, self._pending_note))

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows. Call again after a merge, as the result goes stale."""
        if self._is_empty(name):
            return self._tables[name].initial_rows.limit(0)
        return self._scan(name, self._path(name)).drop(SEGMENT_COLUMN)

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only key columns from unmatched segments."""
        stored_df = self._in_segments(name, self._segments_of(name, keys))
        return self._join_keys(name, stored_df, keys, "left_semi")

    def merge(self, changes: Mapping[str, ChangeSet]) -> None:
        """Apply the changes atomically: after a crash, either all or none of them take effect."""
        self._commit(changes, lambda name: self._stage(name, changes[name]))
        if to_compact := {
            name: sizes for name in changes if (sizes := self._crowded(name))
        }:
            self._commit(
                to_compact, lambda name: self._stage_joined(name, to_compact[name])
            )

    def _commit(
        self, names: Collection[str], stage_fn: Callable[[str], list[int]]
    ) -> None:
        """Stage and publish each table. ``stage_fn`` returns the IDs of the segments to replace."""
        pending = dict(zip(names, self._write_each(names, stage_fn)))
        write_note(self._spark, self._pending_note, pending)
        self._publish(pending)

    def _write_each(
        self, names: Collection[str], write_fn: Callable[[str], Any]
    ) -> list:
        with session_settings(self._spark, CONCURRENT_WRITER_SETTINGS):
            return map_concurrently(self._spark, names, write_fn)

    def _create(self, name: str) -> None:
        if list_partition_values(self._spark, self._path(name), "bucket"):
            raise ValueError(
                f"{self._path(name)} is kept in hash buckets; use a new folder"
            )
        df = self._tables[name].initial_rows
        if get_scan_bytes(df) or exists(self._spark, self._path(name)):
            self._write(name, self._dealt(name, df), self._path(name), [], first_new=0)
        else:
            mark_complete(self._spark, self._path(name))

    def _stage(self, name: str, change: ChangeSet) -> list[int]:
        affected_ids = self._segments_of(name, change.keys)
        new_df = change.rows
        if not affected_ids:
            return self._stage_instead(name, self._dealt(name, new_df), affected_ids)
        stored_df = self._in_segments(name, affected_ids)
        may_match = lit(True)
        if self._is_large(name):
            may_match = passes_sieve(stored_df, change.keys, self._tables[name].keys)
        unchanged_df = self._join_keys(
            name, stored_df.filter(may_match), change.keys, "left_anti"
        )
        merged_df = self._dealt(
            name, unchanged_df.unionByName(new_df.select(*unchanged_df.columns))
        )
        return self._stage_instead(
            name, merged_df.unionByName(stored_df.filter(~may_match)), affected_ids
        )

    def _stage_joined(self, name: str, sizes: Mapping[int, int]) -> list[int]:
        small_ids = sorted(sizes)
        num_partitions = math.ceil(sum(sizes.values()) / FULL_SEGMENT_BYTES)
        return self._stage_instead(
            name, self._in_segments(name, small_ids).coalesce(num_partitions), small_ids
        )

    def _stage_instead(
        self, name: str, df: DataFrame, replaced_ids: list[int]
    ) -> list[int]:
        max_id = max(
            list_partition_values(self._spark, self._path(name), SEGMENT_COLUMN),
            default=-1,
        )
        self._write(
            name, df, self._staging(name), replaced_ids + self._vacant(name), max_id + 1
        )
        return replaced_ids

    def _crowded(self, name: str) -> dict[int, int]:
        """Return the sizes of segments to compact. Tiers are 16x apart to limit row rewrites."""
        empty_ids = set(self._vacant(name))
        size_tiers = defaultdict(dict)
        for segment_id, size in get_partition_sizes(
            self._spark, self._path(name), SEGMENT_COLUMN
        ).items():
            if size < SMALL_SEGMENT_BYTES and segment_id not in empty_ids:
                size_tiers[size.bit_length() // 4][segment_id] = size
        tiers_to_compact = (
            sizes for sizes in size_tiers.values() if len(sizes) >= CROWD
        )
        return {
            segment_id: size
            for sizes in tiers_to_compact
            for segment_id, size in sizes.items()
        }

    def _vacant(self, name: str) -> list[int]:
        """Return the IDs of empty segments. Losing this marker in a crash only prevents reuse."""
        return read_progress_marker(self._spark, self._vacancy_note(name)).get(
            "segments", []
        )

    def _publish(self, pending: Mapping[str, list[int]]) -> None:
        if pending:
            self._write_each(
                pending, lambda name: self._publish_table(name, pending[name])
            )
            write_note(self._spark, self._pending_note, {})

    def _publish_table(self, name: str, replaced_ids: list[int]) -> None:
        """Move new segments into the table and overwrite the replaced ones with a Spark write."""
        path = self._path(name)
        staging_path = self._staging(name)
        staged_ids = set(
            list_partition_values(self._spark, staging_path, SEGMENT_COLUMN)
        )
        for segment_id in staged_ids.difference(replaced_ids):
            folder = f"{SEGMENT_COLUMN}={segment_id}"
            move_data_files(self._spark, f"{staging_path}/{folder}", f"{path}/{folder}")
        if staged_ids.intersection(replaced_ids):
            options = bloom_filter_on(self._tables[name].keys[0])
            writer = self._scan(name, staging_path).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.options(**options).parquet(path, "overwrite", SEGMENT_COLUMN)
        # Dynamic partition overwrite skips segments with no rows left, so clear them explicitly.
        empty_df = self._tables[name].initial_rows.limit(0)
        for segment_id in set(replaced_ids) - staged_ids:
            empty_df.write.parquet(f"{path}/{SEGMENT_COLUMN}={segment_id}", "overwrite")
        prev_empty_ids = self._vacant(name)
        if (
            empty_ids := sorted({*prev_empty_ids, *replaced_ids} - staged_ids)
        ) != prev_empty_ids:
            write_note(self._spark, self._vacancy_note(name), {"segments": empty_ids})

    def _segments_of(self, name: str, keys: DataFrame) -> list[int]:
        """Return the segments containing any of ``keys``, collecting at most one ID per segment."""
        if self._is_empty(name):
            return []
        matched_df = self._join_keys(
            name, self._places(name, keys).distinct(), keys, "left_semi"
        )
        return sorted(
            segment_id
            for (segment_id,) in matched_df.select(SEGMENT_COLUMN).distinct().collect()
        )

    def _places(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the key columns and segment ID of the stored rows that may match ``keys``."""
        key_cols = self._tables[name].keys
        stored_df = self._scan(name, self._path(name))
        candidates_df = stored_df.filter(could_be_among(keys, key_cols[0])).select(
            *key_cols, SEGMENT_COLUMN
        )
        return (
            sieved(candidates_df, keys, key_cols)
            if self._is_large(name)
            else candidates_df
        )

    def _is_large(self, name: str) -> bool:
        return get_scan_bytes(self._scan(name, self._path(name))) >= SIEVED_TABLE_BYTES

    def _is_empty(self, name: str) -> bool:
        return not list_partition_values(self._spark, self._path(name), SEGMENT_COLUMN)

    def _in_segments(self, name: str, segments: list[int]) -> DataFrame:
        return (
            self._scan(name, self._path(name))
            .filter(col(SEGMENT_COLUMN).isin(segments))
            .drop(SEGMENT_COLUMN)
        )

    def _join_keys(
        self, name: str, df: DataFrame, keys: DataFrame, how: str
    ) -> DataFrame:
        key_cols = self._tables[name].keys
        return join_lookup(df, keys.select(*key_cols), key_cols, how)

    def _scan(self, name: str, path: str) -> DataFrame:
        schema = StructType(
            [*self._tables[name].initial_rows.schema, StructField(SEGMENT_COLUMN, INT)]
        )
        return self._spark.read.schema(schema).parquet(path)

    def _dealt(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        df = df.select(*table.initial_rows.columns)
        # Rebalancing produces evenly sized segments and splits only skewed keys across several.
        return df.hint("rebalance", *table.keys) if table.gathered else df

    def _write(
        self,
        name: str,
        df: DataFrame,
        path: str,
        reusable_ids: list[int],
        first_new: int,
    ) -> None:
        """Write one segment per task, assigning ``reusable_ids`` before allocating new IDs."""
        table = self._tables[name]
        partition_id = spark_partition_id()
        id_array = from_json(lit(json.dumps(reusable_ids)), "array<int>")
        segment_id = coalesce(
            get(id_array, partition_id), partition_id + first_new - len(reusable_ids)
        )
        options = bloom_filter_on(table.keys[0])
        write_parquet(
            df.withColumn(SEGMENT_COLUMN, segment_id), path, [SEGMENT_COLUMN], **options
        )

    def _path(self, name: str) -> str:
        return table_path(self._folder, name)

    def _staging(self, name: str) -> str:
        return f"{self._folder}/staging/{name}"

    def _vacancy_note(self, name: str) -> str:
        return f"{self._path(name)}/_vacant.json"


def create_empty_table(
    spark: SparkSession, schema: StructType, keys: Sequence[str]
) -> KeyedTable:
    """Define a keyed table with no initial rows."""
    return KeyedTable(create_empty_df(spark, schema), keys)

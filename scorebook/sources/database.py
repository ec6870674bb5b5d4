"""JDBC access to the relational database that backs the dashboards."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from scorebook.functions.nested import is_nested
from scorebook.functions.numbers import coalesce_zero
from scorebook.operators.columns import serialize_nested_columns
from scorebook.schemas import INT, TABLE_SCHEMAS
from scorebook.session import is_local_mode
from scorebook.sources.jdbc import get_dialect, quoted, transaction
from scorebook.sources.storage import qualify_path, new_scratch_path, staged

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.scorebook.jdbc."
INSERT_BATCH_ROWS = 50_000
DEFAULT_CONNECTIONS = 16
MAX_LOAD_ATTEMPTS = 3

# Indexed row number column, added to partition reads when multiple connections are used.
ROW_ID = "row_id"

# Databases either reject long strings in GROUP BY or compare only a prefix.
GROUPED_TEXT_LENGTH = 250

_ALL_ROWS_PREDICATE = "1 = 1"


def is_database_url(location: str) -> bool:
    """Return whether a location is a JDBC URL rather than a directory."""
    return str(location).startswith("jdbc:")


def has_configured_database(spark: SparkSession) -> bool:
    """Return whether a JDBC URL is set in the session config."""
    return spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None


class IncompleteLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match the source row count."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL with options for Spark's JDBC source, such as ``user`` and ``password``.

    ``connections`` is the maximum number of concurrent connections per table.
    """

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create an instance from the session's ``spark.scorebook.jdbc.*`` config.

        If no URL is provided, local mode falls back to a new embedded scratch database.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
        if url or configured_url:
            return cls(url or configured_url, options, connections)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        db_uri = urlparse(qualify_path(spark, new_scratch_path(spark, "database")))
        # Derby can only persist to local disk, so use an in-memory database otherwise.
        return cls.embedded(
            db_uri.path if db_uri.scheme == "file" else f"memory:{db_uri.path}"
        )

    @classmethod
    def embedded(cls, db_path: str) -> "Database":
        """Create an in-process Derby database. Derby ships with Spark and needs no server."""
        # Use a single connection, since concurrent writers to a Derby table block each other.
        return cls(
            f"jdbc:derby:{db_path};create=true", {"pushDownPredicate": "false"}, 1
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace a table, serializing array and map columns as JSON.

        Rows are written to the staging table ``<table>_loading``, which is swapped in only once it
        is complete. Each task inserts in a single transaction, so a failed task leaves no partial
        data. However, if an executor is lost right after committing, the retried task inserts
        duplicates. The row count is therefore validated, and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        staging_table = f"{table}_loading"
        is_parallel = self.connections > 1
        expected_count, row_id = _assign_row_ids(df)
        serialized_df = serialize_nested_columns(
            df.withColumn(ROW_ID, row_id) if is_parallel else df
        )
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(self.connections),
            **get_dialect(self.url).writing,
            **self.options,
        }
        for _ in range(MAX_LOAD_ATTEMPTS):
            serialized_df.write.jdbc(self.url, staging_table, "overwrite", options)
            if (actual_count := self.count(spark, staging_table)) == expected_count:
                break
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        else:
            raise IncompleteLoadError(
                f"{staging_table} holds {actual_count} rows instead of {expected_count}"
            )
        with transaction(spark, self.url, self.options) as connection:
            if is_parallel:
                connection.create_index(staging_table, ROW_ID)
            connection.replace_table(table, staging_table)

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._figure(spark, table, "COUNT(*)")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a published table, deserializing its array and map columns.

        The read is range-partitioned on an indexed integer column, so the database scans each row
        only once. A table without such a column is read over a single connection.
        """
        raw_df = self._rows(spark, table, self._ranges(spark, table))
        return _parse_nested_columns(raw_df.select(*TABLE_SCHEMAS[table].names), table)

    def tally(
        self, spark: SparkSession, table: str, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return partial counts (``rows``) and sums of ``value_col`` by string or array ``keys``.

        Aggregation is pushed down to the database per partition, so only subtotals are transferred
        and a key may appear more than once. Keys are compared exactly. If the database cannot do
        so, because the keys are too long or its dialect is unknown, the affected rows are returned
        unaggregated with a count of 1.
        """
        range_predicates = self._ranges(spark, table)

        def read_unaggregated(predicates: list[str]) -> DataFrame:
            df = self._rows(spark, table, predicates)
            return df.select(*keys, value_col, lit(1).alias("rows"))

        if not (exact_key_template := get_dialect(self.url).exact_text):
            return _parse_nested_columns(read_unaggregated(range_predicates), table)
        *quoted_keys, quoted_value = (
            quoted(spark, self.url, column) for column in (*keys, value_col)
        )
        has_long_key = " OR ".join(
            f"LENGTH({key}) > {GROUPED_TEXT_LENGTH}" for key in quoted_keys
        )
        group_exprs = {
            **{
                f"key_{i}": exact_key_template.format(key)
                for i, key in enumerate(quoted_keys)
            },
            # Also group by length, since SQL ignores trailing spaces when comparing strings.
            **{f"length_{i}": f"LENGTH({key})" for i, key in enumerate(quoted_keys)},
        }
        group_cols = ", ".join(group_exprs)
        select_list = ", ".join(
            f"{expression} AS {alias}" for alias, expression in group_exprs.items()
        )

        def read_aggregated(predicate: str) -> DataFrame:
            subquery = f"SELECT {select_list}, {quoted_value} AS amount FROM {table} WHERE {predicate}"
            aggregates = (
                "SUM(CAST(amount AS DECIMAL(19))) AS total, COUNT(*) AS members"
            )
            query = f"(SELECT {group_cols}, {aggregates} FROM ({subquery}) keyed GROUP BY {group_cols}) subtotals"
            return self._rows(spark, query).toDF(*group_exprs, value_col, "rows")

        grouped_df = staged(
            reduce(DataFrame.union, map(read_aggregated, range_predicates)), "subtotals"
        )
        max_key_length = greatest(lit(0), *(f"length_{i}" for i in range(len(keys))))
        subtotals_df = grouped_df.filter(max_key_length <= GROUPED_TEXT_LENGTH).select(
            *(col(f"key_{i}").cast("string").alias(key) for i, key in enumerate(keys)),
            *(col(metric).cast("long") for metric in (value_col, "rows")),
        )
        if not grouped_df.filter(max_key_length > GROUPED_TEXT_LENGTH).isEmpty():
            subtotals_df = subtotals_df.union(
                read_unaggregated(
                    [
                        f"({predicate}) AND ({has_long_key})"
                        for predicate in range_predicates
                    ]
                )
            )
        return _parse_nested_columns(subtotals_df, table)

    def _ranges(self, spark: SparkSession, table: str) -> list[str]:
        """Return partition predicates such that every row matches exactly one.

        The first and last ranges are unbounded, and the first includes nulls.
        """
        if self.connections == 1:
            return [_ALL_ROWS_PREDICATE]
        integer_cols = [
            ROW_ID,
            *(column.name for column in TABLE_SCHEMAS[table] if column.dataType == INT),
        ]
        with transaction(spark, self.url, self.options) as connection:
            indexed_cols = connection.indexed_columns(table)
            candidate_cols = [
                connection.quoted(column)
                for column in integer_cols
                if column in indexed_cols
            ]
        bounds = {
            column: [
                self._figure(spark, table, f"{agg_func}({column})")
                for agg_func in ("MIN", "MAX")
            ]
            for column in candidate_cols
        }
        if not bounds:
            return [_ALL_ROWS_PREDICATE]
        partition_col = max(
            bounds, key=lambda column: bounds[column][1] - bounds[column][0]
        )
        return _build_range_predicates(
            partition_col, *bounds[partition_col], self.connections
        )

    def _rows(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "fetchsize": "10000",
            **get_dialect(self.url).reading,
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _figure(self, spark: SparkSession, table: str, agg_expr: str) -> int:
        query = f"(SELECT {agg_expr} AS figure FROM {table}) figures"
        return int(self._rows(spark, query).first()[0] or 0)


def _build_range_predicates(
    column: str, lower_bound: int, upper_bound: int, max_partitions: int
) -> list[str]:
    span = upper_bound - lower_bound + 1
    num_partitions = min(max_partitions, span)
    boundaries = [
        lower_bound + span * i // num_partitions for i in range(1, num_partitions)
    ]
    if not boundaries:
        return [_ALL_ROWS_PREDICATE]
    inner_predicates = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _parse_nested_columns(df: DataFrame, table: str) -> DataFrame:
    """Deserialize JSON-encoded array and map columns using the table's schema."""
    nested_fields = [
        c
        for c in TABLE_SCHEMAS[table]
        if is_nested(c.dataType) and c.name in df.columns
    ]
    return df.withColumns(
        {c.name: from_json(c.name, c.dataType) for c in nested_fields}
    )


def _assign_row_ids(df: DataFrame) -> tuple[int, Column]:
    """Return the row count and a zero-based row ID column that needs no shuffle.

    The IDs are only used to partition reads, so duplicates or gaps are harmless if the DataFrame
    is partitioned differently when it is recomputed.
    """
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<long>"), spark_partition_id()
    )
    return offsets[-1], coalesce_zero(
        partition_offset
    ) + monotonically_increasing_id() % (1 << 33)

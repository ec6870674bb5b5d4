"""Operations that Spark's JDBC source lacks: creating and listing indexes, and swapping tables."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SqlDialect:
    """Database-specific SQL and options that Spark's JDBC dialects do not cover.

    ``rename`` renames the ``successor`` staging table to ``table``. ``swap`` replaces an existing
    table on databases that cannot drop and rename in one transaction. ``exact_text`` is a template
    for a GROUP BY key that compares short strings exactly. ``reading`` and ``writing`` are
    connection options.
    """

    rename: str = "ALTER TABLE {successor} RENAME TO {table}"
    swap: tuple[str, ...] = ()
    exact_text: str | None = None
    reading: Mapping[str, str] = field(default_factory=dict)
    writing: Mapping[str, str] = field(default_factory=dict)

    def replacement(self, table: str, staging_table: str, exists: bool) -> list[str]:
        """Return the SQL statements that replace ``table`` with ``staging_table``."""
        templates = (
            (self.swap or ("DROP TABLE {table}", self.rename))
            if exists
            else (self.rename,)
        )
        old_table = f"{table}_{uuid.uuid4().hex[:12]}"
        return [
            template.format(table=table, successor=staging_table, retired=old_table)
            for template in templates
        ]


_RENAME_TABLE = "RENAME TABLE {successor} TO {table}"
_MYSQL_DIALECT = SqlDialect(
    _RENAME_TABLE,
    swap=(
        "RENAME TABLE {table} TO {retired}, {successor} TO {table}",
        "DROP TABLE {retired}",
    ),
    exact_text="CAST({} AS BINARY)",
    # Without these, a task buffers its entire partition in memory and sends batches row by row.
    reading={"useCursorFetch": "true"},
    writing={"rewriteBatchedStatements": "true"},
)
_DIALECTS = {
    "db2": SqlDialect(_RENAME_TABLE),
    "derby": SqlDialect(_RENAME_TABLE, exact_text="CAST({} AS VARCHAR(1000))"),
    "mariadb": _MYSQL_DIALECT,
    "mysql": _MYSQL_DIALECT,
    "postgresql": SqlDialect(exact_text="{}"),
}


def get_dialect(url: str) -> SqlDialect:
    """Return the dialect for a JDBC URL, defaulting to standard SQL for unknown databases."""
    return _DIALECTS.get(url.split(":")[1], SqlDialect())


def quoted(spark: SparkSession, url: str, column: str) -> str:
    """Quote a column identifier for the given database, without opening a connection."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(
        column
    )


@dataclass(frozen=True)
class Connection:
    """A connection with an open transaction. Table names are unquoted, as in Spark's JDBC source."""

    _java: Any
    _dialect: Any
    _habits: SqlDialect

    def quoted(self, column: str) -> str:
        """Quote a column identifier for this database."""
        return self._dialect.quoteIdentifier(column)

    def indexed_columns(self, table: str) -> set[str]:
        """Return the leading column of each index on the table."""
        index_info = self._java.getMetaData().getIndexInfo(
            *self._place(table), False, True
        )
        return {
            name
            for name, position in _rows(index_info, "COLUMN_NAME", "ORDINAL_POSITION")
            if position == "1"
        }

    def create_index(self, table: str, column: str) -> None:
        """Index a column, using a unique name to avoid clashing with earlier table versions."""
        self._execute(
            f"CREATE INDEX ix_{uuid.uuid4().hex[:24]} ON {table} ({self.quoted(column)})"
        )

    def replace_table(self, table: str, staging_table: str) -> None:
        """Rename ``staging_table`` to ``table``, replacing any existing table of that name."""
        identifier = self._place(table)
        tables = _rows(
            self._java.getMetaData().getTables(*identifier, None), "TABLE_NAME"
        )
        for statement in self._habits.replacement(
            table, staging_table, exists=identifier[-1:] in tables
        ):
            self._execute(statement)

    def _execute(self, sql: str) -> None:
        statement = self._java.createStatement()
        try:
            statement.executeUpdate(sql)
        finally:
            statement.close()

    def _place(self, table: str) -> tuple[str | None, str | None, str]:
        stored_name = (
            table.upper()
            if self._java.getMetaData().storesUpperCaseIdentifiers()
            else table
        )
        return self._java.getCatalog(), self._java.getSchema(), stored_name


@contextmanager
def transaction(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator[Connection]:
    """Connect via Spark's JDBC connection factory. Commit on success and roll back on error."""
    sql_package = spark._jvm.org.apache.spark.sql
    scala_options = spark._jvm.PythonUtils.toScalaMap(dict(options))
    jdbc_options = sql_package.execution.datasources.jdbc.JDBCOptions(
        url, "unused", scala_options
    )
    spark_dialect = sql_package.jdbc.JdbcDialects.get(url)
    java_conn = spark_dialect.createConnectionFactory(jdbc_options).apply(-1)
    java_conn.setAutoCommit(False)
    try:
        yield Connection(java_conn, spark_dialect, get_dialect(url))
        java_conn.commit()
    except BaseException:
        java_conn.rollback()
        raise
    finally:
        java_conn.close()


def _rows(result_set: Any, *columns: str) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    result_set.close()
    return rows

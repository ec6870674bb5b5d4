"""Read and write named tables, each stored in a folder as ``<name>.parquet``.

Jobs use the same layout for input and output, so one job's output folder can be the next job's
input.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.concurrency import map_concurrently
from scorebook.schemas import FORMATS, MATCH_TABLES, MATCHES_SCHEMA, TABLE_SCHEMAS
from scorebook.sources.database import Database, is_database_url
from scorebook.sources.storage import exists, qualify_path, write_parquet

CATALOG_PREFIX = "catalog:"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in the folder."""
    return exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table's declared columns from a folder, a ``jdbc:`` URL or ``catalog:name``."""
    if str(location).startswith(CATALOG_PREFIX):
        df = spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
        return df.select(*TABLE_SCHEMAS[name].names)
    if is_database_url(location):
        return Database.configured(spark, location).read(spark, name)
    schema = TABLE_SCHEMAS[name]
    # The select drops the partition column of tables partitioned by bucket or batch.
    return (
        spark.read.schema(schema)
        .parquet(table_path(location, name))
        .select(*schema.names)
    )


def read_matches(spark: SparkSession, location: str) -> DataFrame:
    """Union the three match tables, adding a ``format`` column that identifies the source table."""
    return union_all(
        read_table(spark, location, table).select(
            lit(match_format).alias("format"), "*"
        )
        for match_format, table in MATCH_TABLES.items()
    )


def read_warehouse(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries and the matches of all formats."""
    return read_table(spark, location, "deliveries"), read_matches(spark, location)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the named table and return a DataFrame over the written files."""
    return write_parquet(rows, table_path(folder, name), partition_by)


def register_in_catalog(
    spark: SparkSession, folder: str, name: str, namespace: str
) -> None:
    """Register the stored table in Spark's catalog as the external table ``namespace.name``."""
    table = f"{namespace}.{name}"
    path = qualify_path(spark, table_path(folder, name))
    if spark.catalog.tableExists(table):
        set_location_sql = "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path"
        spark.sql(set_location_sql, args={"table": table, "path": path})
    else:
        spark.catalog.createTable(table, path, "parquet", TABLE_SCHEMAS[name])


def filter_by_format(matches: DataFrame, match_format: str) -> DataFrame:
    """Return the matches of one format, projected to the match table schema."""
    return matches.where(col("format") == match_format).select(*MATCHES_SCHEMA.names)


def write_matches(matches: DataFrame, folder: str) -> None:
    """Overwrite the three match tables. A format without matches gets an empty table."""

    def write_format_table(match_format: str) -> None:
        write_table(
            filter_by_format(matches, match_format), folder, MATCH_TABLES[match_format]
        )

    map_concurrently(matches.sparkSession, FORMATS, write_format_table)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_status_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of job status records. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's columns."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def propagate_if_empty(rows: DataFrame) -> DataFrame:
    """Eagerly check for an empty DataFrame so that the optimizer can eliminate joins with it."""
    return rows.limit(0) if rows.isEmpty() else rows

"""Helpers for building small test inputs and comparing results with expected rows."""

import io
import json
import math
import uuid
import zipfile
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.schemas import TABLE_SCHEMAS

EPOCH = datetime(2025, 1, 1, tzinfo=UTC)

# Source tables, as opposed to tables produced by a job.
INPUT_TABLES = TABLE_SCHEMAS.keys() - {"archive_members"}

# Disable broadcast joins and partition coalescing so small tables get the same plans as large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def timestamp_at_hour(number):
    return EPOCH + timedelta(hours=number)


def write_rows(path, table_name, rows):
    """Write dicts to one Parquet file using the table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder, **rows_by_table):
    assert rows_by_table.keys() <= INPUT_TABLES
    for table_name in INPUT_TABLES:
        write_rows(
            f"{folder}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def read_stored_rows(folder, table_name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def create_df(spark, table_name, rows):
    schema = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def match(match_id, **columns):
    return {
        "match_id": match_id,
        "match_type": "odi",
        "event_match_number": 1,
        **columns,
    }


def ball(match_id="1", innings=1, over=0, number=1, runs=0, **columns):
    return {
        "match_id": match_id,
        "innings": innings,
        "batting_team": "Ayr",
        "over_number": over,
        "delivery_in_over": number,
        "batter": "Ann",
        "bowler": "Bea",
        "non_striker": "Cy",
        "runs_batter": runs,
        "runs_extras": 0,
        "runs_total": runs,
        **columns,
    }


def make_document(*scores, batter="Ann", **info):
    """Build a one-over match document with one delivery to ``batter`` for each score."""
    deliveries = [
        {
            "batter": batter,
            "bowler": "Bea",
            "runs": {"batter": runs, "extras": 0, "total": runs},
        }
        for runs in scores
    ]
    return {
        "info": {"match_type": "ODI", "season": 2020, "event": {"name": "Cup"}, **info},
        "innings": [{"team": "Ayr", "overs": [{"over": 0, "deliveries": deliveries}]}],
    }


def encode_content(content):
    return content if isinstance(content, bytes) else json.dumps(content).encode()


def make_match_file(file_id, path, content, at=0):
    return {
        "file_id": file_id,
        "source_path": path,
        "modified_at": timestamp_at_hour(at),
        "content": encode_content(content),
    }


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, encode_content(content))
    return buffer.getvalue()


def make_download(archive_id, file_name, content, at=0):
    zip_bytes = content if isinstance(content, bytes) else make_zip(content)
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "fetched_at": timestamp_at_hour(at),
        "content": zip_bytes,
    }


def make_page(page_id, html, url="https://example.org/m/"):
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": timestamp_at_hour(0),
        "html": html,
    }


def run_sql(folder, query):
    """Run a DuckDB query against the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_dicts(result):
    """Collect a DataFrame or an Arrow table as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result, *columns):
    """Collect rows as tuples of the given columns (all by default), preserving row order."""
    rows = result if isinstance(result, list) else to_dicts(result)
    return [tuple(row[name] for name in columns or row) for row in rows]


def _sort_key(value):
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare rows as multisets. ``actual`` may be a DataFrame; ``expected`` is a list of tuples."""

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [_sort_key(value) for value in row])

    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if Counter(map(repr, actual)) == Counter(map(repr, expected)):
        return
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def crash_after(monkeypatch, target, name, calls):
    """Patch ``target.name`` to raise ``SimulatedCrash`` once, after call number ``calls`` completes."""
    original, call_log = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        call_log.append(name)
        if len(call_log) == calls:
            raise SimulatedCrash(name)
        return result

    monkeypatch.setattr(target, name, wrapper)


def measure_cost(spark, action):
    """Run an action and return its shuffle write records and peak execution memory in bytes.

    Both metrics are summed across stages.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {n for job in jobs for n in job.stageIds}:
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # When the status store is full, Spark evicts skipped stages first. They add no cost.
            if "NoSuchElementException" not in str(error.java_exception):
                raise
    assert stages
    return (
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.peakExecutionMemory() for stage in stages),
    )

"""The scheduled pipeline: run the acquire, transform, load, report and publish stages in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit

from scorebook.operators.statistics import count_by
from scorebook.plans.acquire import acquire_archives
from scorebook.plans.load import export_csv_tables, publish_to_database
from scorebook.plans.refresh import IncrementalWarehouse, filter_by_downloads
from scorebook.plans.reports import run_all_reports
from scorebook.schemas import ARCHIVE_MEMBERS_SCHEMA, WAREHOUSE_TABLES
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.database import has_configured_database
from scorebook.sources.storage import new_scratch_path
from scorebook.sources.tables import read_table, union_all, table_path, write_table


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_csv: bool = False,
) -> DataFrame:
    """Run the pipeline end to end, from index pages and downloads to the standard reports.

    Stages exchange data through the ``acquired``, ``warehouse`` and ``reports`` directories in
    ``out_dir``. Reruns are incremental: only new pages and archives are parsed, and the tables
    match a full rebuild from everything acquired so far. With ``export_csv`` the tables are also
    exported to the ``csv`` directory, and if a database is configured, they are published to it.

    Returns ``stage_log``: archive counts per status, match counts per format, and row counts per
    loaded or published table and per report. A null count indicates a failed step.
    """
    out_dir = out_dir or new_scratch_path(spark, "stages")
    acquired_dir = f"{out_dir}/acquired"
    warehouse_dir = f"{out_dir}/warehouse"

    archives_df = acquire_archives(spark, data_dir, acquired_dir)
    members_df = BatchedTable(
        spark, table_path(acquired_dir, "archive_members"), ARCHIVE_MEMBERS_SCHEMA
    ).read()
    warehouse = IncrementalWarehouse(spark, warehouse_dir)
    pending_df = warehouse.due(members_df.filter("member_number = 0 AND error IS NULL"))
    if not pending_df.isEmpty():
        warehouse.apply(pending_df, filter_by_downloads(members_df, pending_df))
    if export_csv:
        export_csv_tables(spark, warehouse_dir, f"{out_dir}/csv")
    report_log_df = run_all_reports(spark, warehouse_dir, f"{out_dir}/reports")

    counts_by_stage = {
        "acquire": count_by(archives_df, "status"),
        "transform": count_by(warehouse.matches(), "format"),
        "load": union_all(
            read_table(spark, warehouse_dir, name).agg(
                lit(name).alias("table_name"), count("*")
            )
            for name in WAREHOUSE_TABLES
        ),
        "report": report_log_df.select("report", "row_count"),
    }
    if has_configured_database(spark):
        counts_by_stage["publish"] = publish_to_database(spark, warehouse_dir).select(
            "table_name", "row_count"
        )
    stage_log_df = union_all(
        counts_df.select(lit(stage), "*").toDF("stage", "item", "row_count")
        for stage, counts_df in counts_by_stage.items()
    )
    stage_order = array_position(lit(list(counts_by_stage)), col("stage"))
    return write_table(stage_log_df, out_dir, "stage_log").orderBy(stage_order, "item")

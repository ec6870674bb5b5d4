"""Precomputed tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics.scorecards import build_scorecards
from scorebook.analytics.summaries import build_filter_cube, enrich_deliveries
from scorebook.sources.storage import new_scratch_path
from scorebook.sources.tables import (
    read_matches,
    read_table,
    read_warehouse,
    write_table,
)


def union_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``matches``: the union of the three match tables, with a ``format`` column."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    return write_table(read_matches(spark, data_dir), out_dir, "matches").select(
        "format",
        "match_id",
        "match_type",
        "season",
        "venue",
        "city",
        "teams",
        "outcome_result",
        "outcome_winner",
        "event_name",
        "event_match_number",
    )


def format_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``format_deliveries``: deliveries with match attributes, partitioned by format."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    enriched_df = enrich_deliveries(*read_warehouse(spark, data_dir))
    return write_table(
        enriched_df, out_dir, "format_deliveries", partition_by=["format"]
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``dashboard_cube``: a cube of totals over format, season, gender and team type."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    return write_table(
        build_filter_cube(*read_warehouse(spark, data_dir)), out_dir, "dashboard_cube"
    )


def match_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``scorecards``: every innings' batters and bowlers in order, with their figures."""
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    return write_table(
        build_scorecards(read_table(spark, data_dir, "deliveries")),
        out_dir,
        "scorecards",
    )

"""Data quality audits to run before and after a load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from scorebook.analytics.quality import field_gaps, reconcile, with_faults
from scorebook.analytics.scorecards import reconcile_results
from scorebook.concurrency import run_concurrently
from scorebook.operators.balls import BALL_KEY
from scorebook.schemas import DELIVERIES_SCHEMA
from scorebook.sources.storage import new_scratch_path
from scorebook.sources.tables import read_table, read_warehouse, write_table


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in ``raw_matches`` per match type and field."""
    return field_gaps(read_table(spark, data_dir, "raw_matches"))


def reconcile_matches_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned deliveries, matches without deliveries, and duplicate loads."""
    return reconcile(*read_warehouse(spark, data_dir))


def verify_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every recorded winner and margin against the match's deliveries."""
    return reconcile_results(*read_warehouse(spark, data_dir))


def quarantine_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid rows to ``clean_deliveries`` and invalid ones to ``faulty_deliveries``.

    Returns the invalid deliveries with their ``faults``. Duplication alone is not a fault.
    """
    out_dir = out_dir or new_scratch_path(spark, "audit")
    is_valid = size("faults") == 0
    deliveries = with_faults(read_table(spark, data_dir, "deliveries"))
    valid_df = deliveries.filter(is_valid).select(*DELIVERIES_SCHEMA.names)
    _, invalid_df = run_concurrently(
        spark,
        partial(write_table, valid_df, out_dir, "clean_deliveries"),
        partial(
            write_table, deliveries.filter(~is_valid), out_dir, "faulty_deliveries"
        ),
    )
    return invalid_df.select(
        *BALL_KEY, "batter", "bowler", "runs_total", "copies", "faults"
    )

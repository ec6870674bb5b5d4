"""Approximate aggregations and sampling for exploring the warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scorebook.analytics import estimates
from scorebook.analytics.summaries import with_ball_totals
from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import join_lookup
from scorebook.sources.database import is_database_url
from scorebook.sources.storage import require_distinct_dirs, new_scratch_path
from scorebook.sources.tables import (
    read_table,
    read_warehouse,
    write_matches,
    write_table,
)

SCORE_PERCENTILES = (25, 50, 75, 90, 99)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and batter-bowler pairs per format and season."""
    return estimates.estimate_distinct_players(*read_warehouse(spark, data_dir))


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of individual batting scores per format."""
    return estimates.estimate_score_quantiles(
        *read_warehouse(spark, data_dir), SCORE_PERCENTILES
    )


def approx_frequent_batters(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the batters who faced a large share of all balls."""
    return estimates.find_frequent_batters(
        read_table(spark, data_dir, "deliveries"), min_share
    )


def sample_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Take a reproducible sample of whole matches, stratified by format and season.

    Writes the sampled matches and all their deliveries to ``out_dir`` as a small warehouse that
    supports every other query. Returns the sampled matches.
    """
    out_dir = out_dir or new_scratch_path(spark, "sample")
    if not is_database_url(data_dir):
        require_distinct_dirs(spark, data_dir, out_dir)
    deliveries, matches = read_warehouse(spark, data_dir)
    sample_df = write_table(
        estimates.stratified_sample(matches, one_in, seed), out_dir, "drawn"
    )
    join_keys = [*estimates.STRATUM_COLUMNS, "match_id"]
    sampled_deliveries = join_lookup(deliveries, sample_df, ["match_id"], "left_semi")
    written_deliveries, _ = run_concurrently(
        spark,
        partial(write_table, sampled_deliveries, out_dir, "deliveries"),
        partial(
            write_matches,
            join_lookup(matches, sample_df, join_keys, "left_semi"),
            out_dir,
        ),
    )
    return with_ball_totals(
        sample_df, written_deliveries, totals=[count("*").alias("deliveries")]
    )

"""Summaries that join matches with their deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, grouping_id

from scorebook.functions.cricket import ball_totals, is_win
from scorebook.operators.gathering import repartition_by_match
from scorebook.operators.joins import salted_join, join_lookup
from scorebook.sources.tables import union_all

DASHBOARD_FILTERS = ("format", "season", "gender", "team_type")


def with_ball_totals(
    matches: DataFrame,
    deliveries: DataFrame,
    keys: Sequence[str] = ("match_id",),
    totals: Sequence[Column] | None = None,
) -> DataFrame:
    """Add delivery totals aggregated by ``keys``, filling in 0 for rows with no deliveries.

    The default totals are ``deliveries``, ``total_runs`` and ``wickets``.
    """
    key_totals = deliveries.groupBy(*keys).agg(*(totals or ball_totals()))
    return join_lookup(matches, key_totals, keys).fillna(
        0, key_totals.columns[len(keys) :]
    )


def summarize_seasons(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count matches, wins, events, non-null cities, deliveries and runs per format and season."""
    return (
        with_ball_totals(matches, deliveries)
        .groupBy("format", "season")
        .agg(
            count("*").alias("matches"),
            count_if(is_win()).alias("wins"),
            count_distinct("event_name").alias("events"),
            count("city").alias("with_city"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("total_runs").alias("total_runs"),
        )
    )


def build_filter_cube(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute match and delivery totals for every subset of the dashboard filters.

    ``rolled_up`` is the grouping ID, with one bit set per omitted filter. It distinguishes
    subtotal rows from nulls in the data.
    """
    ball_sums = [
        F.sum(name).alias(name) for name in ("deliveries", "total_runs", "wickets")
    ]
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    preaggregated = (
        with_ball_totals(matches, deliveries)
        .groupBy(*DASHBOARD_FILTERS, "venue")
        .agg(count("*").alias("matches"), count_if(is_win()).alias("wins"), *ball_sums)
    )
    cube = preaggregated.cube(*DASHBOARD_FILTERS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        count_distinct("venue").alias("venues"),
        *ball_sums,
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def enrich_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each delivery to the format, season, venue and gender of every row with its match ID."""
    match_columns = ("format", "season", "venue", "gender")
    match_lookup = matches.select("match_id", *match_columns)
    # The join and a partitioned write both sort within each task, so avoid oversized partitions.
    splits = (df for df in repartition_by_match(deliveries) if df is not None)
    return union_all(salted_join(df, match_lookup, "match_id") for df in splits).select(
        *match_columns,
        "match_id",
        "innings",
        "over_number",
        "delivery_in_over",
        "batting_team",
        "batter",
        "bowler",
        "runs_batter",
        "runs_total",
        "wicket_kind",
    )

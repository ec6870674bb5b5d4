"""Jobs that repair the flattened headers in ``raw_matches``, one step at a time or end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebook.operators.repair import (
    EVENT_KEY,
    fill_cities,
    fill_event_names,
    fill_results,
    get_dropped_matches,
    number_matches,
    repair,
    route_by_format,
    with_format,
)
from scorebook.sources.storage import checkpoint, new_scratch_path
from scorebook.sources.tables import read_table, write_matches, write_table

UNROUTED = "unrouted"


def route_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each match's format from its match type, and return the matches that have a format.

    Writes ``routed_matches`` partitioned by format, with unmapped matches in ``format=unrouted``.
    """
    out_dir = out_dir or new_scratch_path(spark, "route")
    matches = with_format(read_table(spark, data_dir, "raw_matches")).fillna(
        {"format": UNROUTED}
    )
    written_matches = write_table(
        matches, out_dir, "routed_matches", partition_by=["format"]
    )
    return written_matches.filter(col("format") != UNROUTED).select(
        "format", "match_id", "match_type", "season"
    )


def impute_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing cities from other matches at the same venue."""
    matches = route_by_format(read_table(spark, data_dir, "raw_matches"))
    return fill_cities(matches, donors=matches).select(
        "format", "match_id", "venue", "city", col("city_filled").alias("filled")
    )


def impute_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing event names from matches between the same teams, preferring the same city."""
    matches = route_by_format(read_table(spark, data_dir, "raw_matches"))
    return fill_event_names(matches, donors=matches).select(
        "format", "match_id", "event_name", col("event_name_filled").alias("filled")
    )


def impute_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing results as wins when the match has a margin. A winner alone is not enough."""
    matches = fill_results(route_by_format(read_table(spark, data_dir, "raw_matches")))
    is_filled = col("result_filled").alias("filled")
    return matches.select(
        "format", "match_id", "outcome_type", "outcome_result", is_filled
    )


def fill_match_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing match numbers by continuing the sequence within each event and season."""
    return number_matches(
        route_by_format(read_table(spark, data_dir, "raw_matches"))
    ).select(
        *EVENT_KEY,
        "match_id",
        "event_match_number",
        col("number_filled").alias("filled")
    )


def dropped_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that repair drops because of a missing format, season or event name."""
    dropped_df = get_dropped_matches(read_table(spark, data_dir, "raw_matches"))
    return dropped_df.select("match_id", "match_type", "season", "teams", "reason")


def repair_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Route, impute, number and clean the flattened matches, and write the three match tables.

    Matches still missing a season or an event name are dropped, unless ``keep_unkeyed`` is set.
    """
    raw_matches = read_table(spark, data_dir, "raw_matches")
    matches = checkpoint(repair(raw_matches, keep_unkeyed=keep_unkeyed))
    write_matches(matches, out_dir or new_scratch_path(spark, "repair"))
    return matches.select(
        "format",
        "match_id",
        "season",
        "venue",
        "city",
        "teams",
        "outcome_result",
        "outcome_type",
        "event_name",
        "event_match_number",
    )

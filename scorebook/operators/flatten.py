"""Flatten accepted match documents into match and ball rows, without shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    lower,
    map_entries,
    posexplode,
    size,
    sort_array,
)

from scorebook.functions.cricket import fielder_names, last_wicket, outcome_margin
from scorebook.functions.nested import coalesce_empty_array
from scorebook.schemas import RAW_MATCHES_SCHEMA

_BALL_POSITION_COLUMNS = (
    "file_id",
    "match_id",
    "innings",
    "batting_team",
    "over_number",
    "delivery_in_over",
)


def match_rows(documents: DataFrame) -> DataFrame:
    """Return ``file_id`` and the raw match columns per document, before routing and cleaning."""
    info = col("info")
    margin = outcome_margin(info["outcome"]["by"])
    derived_cols = {
        "match_id": col("match_id"),
        "match_type": lower(coalesce(info["match_type"], lit(""))),
        "dates": coalesce_empty_array(info["dates"]),
        "teams": coalesce_empty_array(info["teams"]),
        "toss_winner": info["toss"]["winner"],
        "toss_decision": info["toss"]["decision"],
        "outcome_result": info["outcome"]["result"],
        "outcome_winner": info["outcome"]["winner"],
        "outcome_type": margin["key"],
        "outcome_by": margin["value"],
        "event_name": info["event"]["name"],
        "event_match_number": info["event"]["match_number"],
    }
    columns = (
        derived_cols.get(name, info[name]).alias(name)
        for name in RAW_MATCHES_SCHEMA.names
    )
    return documents.select("file_id", *columns)


def flatten_balls(documents: DataFrame, innings_before: Column | int = 0) -> DataFrame:
    """Return one row per ball: ``file_id`` and the deliveries columns, with the ball's last wicket.

    For a chunk of a larger document, ``innings_before`` is the number of preceding innings.
    """
    wicket = last_wicket(col("ball.wickets"))
    return _explode_balls(documents, innings_before).select(
        *_BALL_POSITION_COLUMNS,
        "ball.batter",
        "ball.bowler",
        "ball.non_striker",
        col("ball.runs.batter").alias("runs_batter"),
        col("ball.runs.extras").alias("runs_extras"),
        col("ball.runs.total").alias("runs_total"),
        wicket["kind"].alias("wicket_kind"),
        wicket["player_out"].alias("wicket_player_out"),
        fielder_names(wicket).alias("wicket_fielders"),
    )


def ball_count() -> Column:
    """Return the number of rows that :func:`flatten_balls` produces for a document."""
    overs = flatten(array_compact(coalesce_empty_array(col("innings.overs"))))
    return size(flatten(array_compact(overs["deliveries"]))).cast("long")


def wicket_rows(documents: DataFrame) -> DataFrame:
    """Return one row per wicket. ``is_last`` flags the one per ball that deliveries retains."""
    wickets = _explode_balls(documents).select(
        "*", posexplode("ball.wickets").alias("index", "wicket")
    )
    return wickets.select(
        *_BALL_POSITION_COLUMNS,
        (col("index") + 1).alias("wicket_number"),
        "ball.bowler",
        "wicket.kind",
        "wicket.player_out",
        fielder_names(col("wicket")).alias("fielders"),
        (col("index") + 1 == size("ball.wickets")).alias("is_last"),
    )


def _explode_balls(documents: DataFrame, innings_before: Column | int = 0) -> DataFrame:
    """Explode documents into one row per ``ball`` struct, with its position in the match.

    Innings and balls are numbered by 1-based array position, so an empty innings still consumes
    a number. Over numbers are taken from the document.
    """
    id_cols = ("file_id", "match_id")
    innings = documents.select("*", posexplode("innings").alias("index", "side"))
    overs = innings.select(
        *id_cols,
        (col("index") + 1 + innings_before).alias("innings"),
        col("side.team").alias("batting_team"),
        inline("side.overs").alias("over_number", "deliveries"),
    )
    balls = overs.select("*", posexplode("deliveries").alias("index", "ball"))
    return balls.withColumn("delivery_in_over", col("index") + 1).select(
        *_BALL_POSITION_COLUMNS, "ball"
    )


def with_officials_as_array(matches: DataFrame) -> DataFrame:
    """Convert the ``officials`` map to an array sorted by role, to allow comparing and grouping."""
    entries = map_entries("officials").cast(
        "array<struct<role:string,names:array<string>>>"
    )
    return matches.withColumn("officials", sort_array(entries))

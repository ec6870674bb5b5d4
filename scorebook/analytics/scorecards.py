"""Build match scorecards and reconcile ball-by-ball data with recorded results.

Duplicate deliveries are counted once. Deliveries are aggregated per innings before other steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    shiftright,
    struct,
    when,
)

from scorebook.functions.cricket import ball_totals, is_wicket
from scorebook.functions.numbers import coalesce_zero, total
from scorebook.operators.balls import INNINGS_KEY, unpivot_roles
from scorebook.operators.gathering import deduplicate_balls, deduplicate_balls_locally
from scorebook.operators.joins import join_lookup

WICKETS_PER_INNINGS = 10

# In limited-overs cricket, any later innings is a tie-breaker.
LIMITED_OVERS_INNINGS = (1, 2)

_CARD_KEYS = (*INNINGS_KEY, "card")
_STAT_COLUMNS = ("balls", "runs", "fours", "sixes", "wickets")


def build_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return each player's ``place`` and stats on each innings' batting and bowling ``card``."""
    card_window = Window.partitionBy(*_CARD_KEYS)
    first = col("first")
    # Order by over (nulls last), then by delivery (nulls first), then with the striker first.
    order = (
        "no_over",
        shiftright(first, 32),
        desc("no_delivery"),
        first,
        desc("on_strike"),
    )
    dismissal = struct("turn", "how_out", *_nulls_last("out_bowler"))
    first_dismissal = F.min(when(col("how_out").isNotNull(), dismissal))
    stats = (
        _compute_player_subtotals(deduplicate_balls_locally(deliveries))
        .withColumn("turn", rank().over(card_window.orderBy(*order)))
        .groupBy(*_CARD_KEYS, "player")
        .agg(
            F.min("turn").alias("place"),
            *(total(stat).alias(stat) for stat in _STAT_COLUMNS),
            first_dismissal["how_out"].alias("how_out"),
            first_dismissal["out_bowler"].alias("out_bowler"),
        )
    )
    return stats.withColumn(
        "place", row_number().over(card_window.orderBy("place", "player"))
    )


def _compute_player_subtotals(balls: DataFrame) -> DataFrame:
    """Aggregate each player's stats and ``first`` position per card, grouping dismissals separately.

    Spark falls back to a sort-based aggregation for strings and structs. To avoid that, strings and
    null flags are grouping keys, and a position is packed into one number: the over times 2^32,
    plus the delivery offset by 2^31.
    """
    roles = ("batter", "non_striker", "wicket_player_out", "bowler")
    is_batter, _, is_out, is_bowler = (col("role") == role for role in roles)
    over = col("over_number")
    delivery = col("delivery_in_over")
    runs = col("runs_batter")
    # Use bitwise OR because Spark reorders the terms of an addition, which could overflow.
    position = (coalesce_zero(over) * 2**32).bitwiseOR(coalesce_zero(delivery) + 2**31)
    credited_columns = {
        "runs_total": when(is_batter, runs).when(is_bowler, col("runs_total")),
        "wicket_kind": when(is_out | is_bowler, col("wicket_kind")),
    }
    return (
        unpivot_roles(
            balls.withColumn("out_bowler", when(is_wicket(), col("bowler"))), *roles
        )
        .filter(col("player").isNotNull())
        .withColumns(credited_columns)
        .groupBy(
            *INNINGS_KEY,
            when(is_bowler, "bowling").otherwise("batting").alias("card"),
            "player",
            when(is_out, col("wicket_kind")).alias("how_out"),
            when(is_out, col("out_bowler")).alias("out_bowler"),
            over.isNull().alias("no_over"),
            delivery.isNull().alias("no_delivery"),
        )
        .agg(
            F.min(position).alias("first"),
            F.min(when(is_batter, position))
            .eqNullSafe(F.min(position))
            .alias("on_strike"),
            *ball_totals("mentions", "runs"),
            count_if(is_batter | is_bowler).alias("balls"),
            count_if((is_batter | is_bowler) & (runs == 4)).alias("fours"),
            count_if((is_batter | is_bowler) & (runs == 6)).alias("sixes"),
        )
    )


def reconcile_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Check each match row that has a winner against the runs and margin from its deliveries."""
    winner = col("outcome_winner")
    margin_unit = col("outcome_type")
    first = col("first_side")
    second = col("second_side")
    is_complete = col("two_sides") & (
        (first["team"] == winner) | (second["team"] == winner)
    )
    winning_side = when(
        is_complete, when(first["team"] == winner, first).otherwise(second)
    )
    losing_side = when(
        is_complete, when(first["team"] == winner, second).otherwise(first)
    )
    winner_totals = col("won")
    loser_totals = col("lost")
    margin = (
        when(margin_unit == "runs", winner_totals["runs"] - loser_totals["runs"])
        .when(
            margin_unit == "wickets",
            WICKETS_PER_INNINGS - winner_totals["last_wickets"],
        )
        .when(
            margin_unit == "innings", loser_totals["innings"] - winner_totals["innings"]
        )
    )
    status = (
        when(col("two_sides").isNull(), "no_balls")
        .when(winner_totals.isNull(), "incomplete")
        .when(winner_totals["runs"] <= loser_totals["runs"], "winner_differs")
        .when(margin != col("outcome_by"), "margin_differs")
        .otherwise("ok")
    )
    match_columns = (
        "format",
        "match_id",
        "outcome_winner",
        "outcome_type",
        "outcome_by",
    )
    decided = matches.filter(winner.isNotNull()).withColumn(
        "is_test", col("format") == "test"
    )
    return (
        join_lookup(decided, _compute_side_totals(deliveries), ["match_id", "is_test"])
        .withColumns({"won": winning_side, "lost": losing_side})
        .select(
            *match_columns,
            winner_totals["runs"].alias("winner_runs"),
            loser_totals["runs"].alias("other_runs"),
            margin.alias("margin"),
            status.alias("status"),
        )
    )


def _compute_side_totals(deliveries: DataFrame) -> DataFrame:
    """Return both teams' totals per match, once under Test and once under limited-overs rules."""
    team = col("batting_team")
    innings_totals = (
        deduplicate_balls(deliveries)
        .groupBy(*INNINGS_KEY, team)
        .agg(*ball_totals("balls", "runs"))
        .groupBy(*INNINGS_KEY)
        .agg(
            min_by(team, struct(team.isNull(), -col("balls"), team)).alias("team"),
            F.sum("runs").alias("runs"),
            F.sum("wickets").alias("wickets"),
        )
    )
    counts_in_all_formats = col("innings").isin(*LIMITED_OVERS_INNINGS)
    is_test_values = when(counts_in_all_formats, lit([True, False])).otherwise(
        lit([True])
    )
    side = struct("team", "runs", "innings", "last_wickets")
    return (
        innings_totals.withColumn("is_test", explode(is_test_values))
        .groupBy("match_id", "is_test", "team")
        .agg(
            F.sum("runs").alias("runs"),
            count("*").alias("innings"),
            max_by("wickets", "innings").alias("last_wickets"),
        )
        .groupBy("match_id", "is_test")
        .agg(
            ((count("*") == 2) & (count("team") == 2)).alias("two_sides"),
            F.min(side).alias("first_side"),
            F.max(side).alias("second_side"),
        )
    )


def _nulls_last(column_name: str) -> tuple[Column, Column]:
    return col(column_name).isNull(), col(column_name)

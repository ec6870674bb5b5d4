"""Team records computed from the match tables only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from scorebook.functions.cricket import has_two_sides, named_teams
from scorebook.functions.dates import earliest_date, latest_date
from scorebook.operators.joins import with_group_aggregates
from scorebook.operators.ordered import OrderedGroups


def get_fixtures(matches: DataFrame) -> DataFrame:
    """Return matches between two named teams, with the name that sorts first as ``team_a``."""
    return matches.filter(has_two_sides()).withColumns(
        {"team_a": array_min("teams"), "team_b": array_max("teams")}
    )


def get_decided_games(matches: DataFrame) -> DataFrame:
    """Return fixtures won by one of the two teams, with an ``a_won`` flag."""
    winner = col("outcome_winner")
    decided = get_fixtures(matches).filter(array_contains("teams", winner))
    return decided.withColumn("a_won", winner == col("team_a"))


def compute_season_records(matches: DataFrame) -> DataFrame:
    """Count won, lost and undecided matches per team, format and season from ``outcome_winner``."""
    winner = col("outcome_winner")
    team = col("team")
    return (
        _explode_teams(matches)
        .groupBy("format", "season", "team")
        .agg(
            count("*").alias("played"),
            count_if(winner == team).alias("won"),
            count_if(winner != team).alias("lost"),
            count_if(winner.isNull()).alias("undecided"),
        )
        .withColumn("win_percentage", 100 * col("won") / col("played"))
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record per format for each pair of teams that have played."""
    winner = col("outcome_winner")
    a_wins = count_if(winner == col("team_a"))
    b_wins = count_if(winner == col("team_b"))
    return (
        get_fixtures(matches)
        .groupBy("format", "team_a", "team_b")
        .agg(
            count("*").alias("played"),
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            (count("*") - a_wins - b_wins).alias("undecided"),
            F.max(latest_date("dates")).alias("last_played"),
        )
    )


def toss_advantage(matches: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate at each venue, along with the rate across all venues."""
    by_venue = (
        matches.dropna(subset=["toss_winner", "outcome_winner"])
        .groupBy("format", "venue", "toss_decision")
        .agg(
            count("*").alias("decided"),
            count_if(col("toss_winner") == col("outcome_winner")).alias(
                "toss_winner_won"
            ),
        )
        .withColumn("win_share", col("toss_winner_won") / col("decided"))
    )
    overall_share = F.sum("toss_winner_won") / F.sum("decided")
    return with_group_aggregates(
        by_venue, ["format", "toss_decision"], format_share=overall_share
    )


def find_longest_win_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning streak per format, choosing the earliest on ties."""
    won = col("won")
    match_date = col("match_date")
    results = (
        _explode_teams(matches)
        .groupBy("format", "team", "match_id")
        .agg(
            F.min(earliest_date("dates")).alias("match_date"),
            bool_or(col("outcome_winner").eqNullSafe(col("team"))).alias("won"),
        )
        .filter(match_date.isNotNull())
    )
    # Gaps and islands: consecutive wins share the same running count of non-wins.
    ordered_groups = OrderedGroups(["format", "team"], ["match_date", "match_id"])
    streaks = (
        ordered_groups.running_sums(
            ordered_groups.split(results), setbacks=(~won).cast("int")
        )
        .groupBy("format", "team", "setbacks")
        .agg(
            count("*").alias("played"),
            count_if(won).alias("longest"),
            F.min(when(won, match_date)).alias("first_date"),
            F.max(when(won, match_date)).alias("last_date"),
        )
    )
    longest_streak = max_by(
        struct("longest", "first_date", "last_date"),
        struct("longest", -col("setbacks")),
    )
    return (
        streaks.groupBy("format", "team")
        .agg(F.sum("played").alias("played"), longest_streak.alias("best"))
        .select("format", "team", "played", "best.*")
    )


def _explode_teams(matches: DataFrame) -> DataFrame:
    return matches.withColumn("team", explode(named_teams()))

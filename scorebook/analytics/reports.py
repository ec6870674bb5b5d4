"""Aggregations for the standard reports. Each works on matches of any format.

Input is not deduplicated: a match or ball that was loaded twice is counted twice. Null keys form
their own group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, desc, get

from scorebook.functions.cricket import is_wicket, is_win
from scorebook.functions.numbers import rounded_ratio
from scorebook.operators.balls import ball_weight, sum_over_match_join
from scorebook.operators.joins import join_lookup
from scorebook.operators.statistics import (
    correlation_matrix,
    count_by,
    crosstab,
    top_k,
    with_share,
)

# Maps each crosstab column name to the match result that it counts.
RESULT_HEADINGS = {"win": "win", "tie": "tie", "draw": "draw", "no_result": "no result"}


def top_run_scorers(deliveries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` batters by runs off the bat."""
    totals = sum_over_match_join(
        deliveries, matches, ["batter"], total_runs=col("runs_batter")
    )
    return top_k(
        totals.withColumnRenamed("batter", "player"), "total_runs", "player", k
    )


def top_wicket_takers(deliveries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` bowlers by wickets on their balls, including run-outs and retirements."""
    wicket_balls = deliveries.filter(is_wicket())
    totals = sum_over_match_join(
        wicket_balls, matches, ["bowler"], wickets=ball_weight(wicket_balls)
    )
    return top_k(totals.withColumnRenamed("bowler", "player"), "wickets", "player", k)


def leading_batters_by_season(
    deliveries: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Return runs per season for the all-time top ``k`` batters, omitting seasons not played."""
    season_totals = sum_over_match_join(
        deliveries, matches, ["season", "batter"], total_runs=col("runs_batter")
    ).withColumnRenamed("batter", "player")
    career_totals = season_totals.groupBy("player").agg(
        F.sum("total_runs").alias("career_runs"),
        (count("player") > 0).alias("is_named"),
    )
    # A null batter can rank in the top k but produces no rows. Filtering on the name directly would
    # push the predicate down into one side's scan and prevent shuffle reuse between the two sides.
    leaders = top_k(career_totals, "career_runs", "player", k).filter("is_named")
    leader_seasons = join_lookup(
        season_totals, broadcast(leaders.select("player")), ["player"], "inner"
    )
    return leader_seasons.orderBy("season", "player")


def most_economical_bowlers(
    deliveries: DataFrame, matches: DataFrame, k: int, more_balls_than: int
) -> DataFrame:
    """Return the ``k`` bowlers conceding the fewest runs per ball (not per over), extras included."""
    measures = {"runs": col("runs_total"), "deliveries": ball_weight(deliveries)}
    totals = sum_over_match_join(deliveries, matches, ["bowler"], **measures)
    economy_rates = totals.filter(col("deliveries") > more_balls_than).select(
        col("bowler").alias("player"),
        rounded_ratio(col("runs"), col("deliveries"), places=4).alias("economy"),
        "deliveries",
    )
    return top_k(economy_rates, "economy", "player", k, lowest=True)


def balls_by_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the balls bowled in each season."""
    weight = ball_weight(deliveries)
    return sum_over_match_join(
        deliveries, matches, ["season"], total_deliveries=weight
    ).orderBy("season")


def compute_pairing_win_percentages(matches: DataFrame) -> DataFrame:
    """Compute the percentage of matches won by either team, per order-sensitive ``teams`` array."""
    percentage = rounded_ratio(100 * col("wins"), col("total_matches"), places=2)
    return (
        matches.groupBy("teams")
        .agg(count("*").alias("total_matches"), count_if(is_win()).alias("wins"))
        .withColumn("win_percentage", percentage)
        .orderBy(desc("win_percentage"), "teams")
    )


def compute_result_shares(matches: DataFrame) -> DataFrame:
    """Return the count and share of matches with each result."""
    return with_share(count_by(matches, "outcome_result"), "count")


def pivot_results_by(matches: DataFrame, column: str) -> DataFrame:
    """Pivot match counts into one row per value of ``column`` and one column per result."""
    return crosstab(matches, column, "outcome_result", RESULT_HEADINGS).orderBy(column)


def filter_won_by_runs(matches: DataFrame) -> DataFrame:
    """Return the matches whose winning margin is measured in runs."""
    return matches.filter(col("outcome_type") == "runs")


def compute_mean_run_margins(matches: DataFrame) -> DataFrame:
    """Compute the mean margin of wins by runs in each season."""
    means = (
        filter_won_by_runs(matches)
        .groupBy("season")
        .agg(avg("outcome_by").alias("avg_margin"))
    )
    return means.orderBy("season")


def count_wins_by_season(matches: DataFrame) -> DataFrame:
    """Count the matches that ended in a win per season. Seasons with no wins are omitted."""
    return count_by(matches.filter(is_win()), "season", "wins").orderBy("season")


def get_most_common_values(matches: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` values of ``column`` by match count."""
    return top_k(count_by(matches, column), "count", column, k)


def get_top_winners(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` teams by wins."""
    wins = count_by(
        matches.filter(is_win()), col("outcome_winner").alias("team"), "wins"
    )
    return top_k(wins, "wins", "team", k)


def get_top_award_winners(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` players of the match. Shared awards count only for the first listed."""
    award_winners = matches.select(get("player_of_match", 0).alias("player")).dropna()
    return top_k(
        count_by(award_winners, "player", "frequency"), "frequency", "player", k
    )


def count_toss_wins(matches: DataFrame) -> DataFrame:
    """Count toss wins per team, in descending order."""
    counts = count_by(matches, col("toss_winner").alias("team"), "frequency")
    return counts.orderBy(desc("frequency"), "team")


def compute_attribute_correlations(matches: DataFrame) -> DataFrame:
    """Correlate match type number, overs and margin. Margins in runs and wickets are pooled."""
    features = matches.filter(col("outcome_by").isNotNull()).select(
        "match_type_number", "overs", col("outcome_by").alias("outcome_by_numeric")
    )
    return correlation_matrix(features, features.columns)

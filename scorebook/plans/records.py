"""Player, innings and team statistics computed from the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import innings, players, teams
from scorebook.sources.tables import read_matches, read_table, read_warehouse


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career batting statistics per player and format."""
    return players.batting_careers(*read_warehouse(spark, data_dir))


def bowling_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career bowling statistics per player and format, including their best innings."""
    return players.bowling_careers(*read_warehouse(spark, data_dir))


def fielding_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder."""
    return players.fielding_dismissals(read_table(spark, data_dir, "deliveries"))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per batter-bowler pair, alongside the batter's overall strike rate."""
    return players.compute_matchups(read_table(spark, data_dir, "deliveries"))


def batter_form(spark: SparkSession, data_dir: str, recent: int = 10) -> DataFrame:
    """Return every batting score with a running career total and a rolling average."""
    return players.compute_batting_form(*read_warehouse(spark, data_dir), recent)


def season_leaders(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Rank the top run scorers and wicket takers per format and season."""
    return players.season_leaders(*read_warehouse(spark, data_dir), places)


def innings_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running score of each innings by over."""
    over_totals = innings.compute_over_totals(read_table(spark, data_dir, "deliveries"))
    return innings.with_running_score(over_totals)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batting partnerships in each innings, with their batters and runs."""
    return innings.compute_partnerships(read_table(spark, data_dir, "deliveries"))


def team_run_milestones(
    spark: SparkSession, data_dir: str, step: int = 1000
) -> DataFrame:
    """Find the ball on which each team's cumulative runs passed each multiple of ``step``."""
    return innings.find_run_milestones(*read_warehouse(spark, data_dir), step)


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-innings totals per venue and format."""
    return innings.summarize_first_innings_by_venue(*read_warehouse(spark, data_dir))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's wins, losses and win percentage per format and season."""
    return teams.compute_season_records(read_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams per format."""
    return teams.head_to_head(read_matches(spark, data_dir))


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toss winner's match win rate by format, venue and toss decision."""
    return teams.toss_advantage(read_matches(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest win streak per format."""
    return teams.find_longest_win_streaks(read_matches(spark, data_dir))

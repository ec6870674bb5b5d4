"""Team and player ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics.networks import compute_dismissal_pagerank
from scorebook.analytics.teams import get_decided_games
from scorebook.models.elo import compute_season_ratings
from scorebook.models.strength import fit_team_strengths
from scorebook.sources.tables import read_matches, read_table


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by fitting a Bradley-Terry model to their results across all formats."""
    return fit_team_strengths(get_decided_games(read_matches(spark, data_dir)))


def team_elo(spark: SparkSession, data_dir: str, k_factor: float = 100.0) -> DataFrame:
    """Compute each team's Elo rating by season."""
    return compute_season_ratings(
        get_decided_games(read_matches(spark, data_dir)), k_factor
    )


def player_dismissal_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank players by PageRank over dismissals, so wickets of highly ranked players count more."""
    return compute_dismissal_pagerank(
        read_table(spark, data_dir, "deliveries"), damping
    )

"""Forecasting jobs that train on earlier seasons and score later ones.

Each job saves its model under ``out_dir`` and scores with the saved model. Seasons are compared as
strings, and ``first_scored_season`` is the first season held out from training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorebook.analytics.teams import get_decided_games
from scorebook.models import in_play
from scorebook.models.strength import fit_team_strengths, with_win_probability
from scorebook.sources.storage import checkpoint, new_scratch_path
from scorebook.sources.tables import read_matches, read_table, write_table

FIRST_TEST_SEASON = "2019"
BASELINE_PROBABILITY = 0.5


def chase_win_probability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_season: str = FIRST_TEST_SEASON,
) -> DataFrame:
    """Predict the probability that a T20 chase succeeds, after each over.

    Falls back to 0.5 unless the training data contains both a successful and a failed chase.
    """
    model_path = f"{out_dir or new_scratch_path(spark, 'forecast')}/chase_model"
    states = in_play.build_chase_states(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "t20_matches"),
    )
    train_df, test_df = _train_test_split(checkpoint(states), first_scored_season)
    if in_play.train_chase_model(train_df, model_path):
        predictions = in_play.with_chase_probability(test_df, model_path)
    else:
        predictions = test_df.withColumn("probability", lit(BASELINE_PROBABILITY))
    return predictions.select(
        "match_id",
        "over_number",
        "runs_needed",
        "wickets_down",
        "chased",
        "probability",
    )


def projected_innings_total(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_season: str = FIRST_TEST_SEASON,
) -> DataFrame:
    """Project the total of an ODI's first innings after each over.

    Falls back to the current score when there is no training data.
    """
    model_path = f"{out_dir or new_scratch_path(spark, 'forecast')}/total_model"
    states = in_play.build_first_innings_states(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "odi_matches"),
    )
    train_df, test_df = _train_test_split(checkpoint(states), first_scored_season)
    if in_play.train_total_model(train_df, model_path):
        predictions = in_play.with_projected_total(test_df, model_path)
    else:
        predictions = test_df.withColumn("projected", col("score").cast("double"))
    return predictions.select(
        "match_id", "over_number", "score", "wickets_down", "final_total", "projected"
    )


def predict_match_winner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_scored_season: str = FIRST_TEST_SEASON,
) -> DataFrame:
    """Predict the win probability of the team whose name sorts first, from earlier results."""
    out_dir = out_dir or new_scratch_path(spark, "forecast")
    games = get_decided_games(
        in_play.drop_ambiguous_matches(read_matches(spark, data_dir))
    )
    train_df, test_df = _train_test_split(games, first_scored_season)
    # Unseen teams default to strength 1, so the scale of the strengths matters, not just the ratios.
    model = write_table(fit_team_strengths(train_df), out_dir, "winner_model")
    return with_win_probability(
        test_df.select("match_id", "team_a", "team_b", "a_won"), model
    )


def _train_test_split(
    df: DataFrame, first_test_season: str
) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("season") < first_test_season), df.filter(
        col("season") >= first_test_season
    )

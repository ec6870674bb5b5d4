"""In-play prediction models, scored after each over using only the data available at that point."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit, sqrt, when

from scorebook.analytics.innings import compute_over_totals, with_running_score
from scorebook.operators.joins import join_lookup
from scorebook.sources.pruning import sieved

T20_OVERS = 20
ODI_OVERS = 50
MAX_WICKETS = 10

# Minimal regularisation to keep coefficients finite on small or perfectly separable datasets.
REG_PARAM = 1e-4


def drop_ambiguous_matches(matches: DataFrame) -> DataFrame:
    """Keep only the matches whose ``match_id`` appears exactly once."""
    unique_ids = matches.groupBy("match_id").count().filter(col("count") == 1)
    return join_lookup(matches, unique_ids, ["match_id"], "left_semi")


def build_chase_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the state of each second innings after every over, with the ``chased`` label."""
    over_states = _build_over_states(
        deliveries.filter(col("innings").isin(1, 2)), matches, T20_OVERS
    )

    def final_score(innings: int) -> Column:
        runs = when(col("innings") == innings, col("runs"))
        return F.sum(runs).over(Window.partitionBy("match_id"))

    return (
        over_states.withColumns(
            {"to_beat": final_score(1), "chased": final_score(2) > final_score(1)}
        )
        .filter((col("innings") == 2) & col("chased").isNotNull())
        .withColumn("runs_needed", col("to_beat") + 1 - col("score"))
    )


def train_chase_model(states: DataFrame, path: str) -> bool:
    """Fit and save a logistic regression. Return False unless both classes are present."""
    if states.select("chased").distinct().count() < 2:
        return False
    training_df = states.select(
        _chase_features(), col("chased").cast("double").alias("label")
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REG_PARAM, maxIter=10, predictionCol="probability"
    )
    regression.fit(training_df).write().overwrite().save(path)
    return True


def with_chase_probability(states: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` that each chase succeeds, as predicted by the saved model."""
    model = GeneralizedLinearRegressionModel.load(path)
    return model.transform(states.select("*", _chase_features())).drop("features")


def build_first_innings_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the state of each first innings after every over, with its ``final_total``."""
    over_states = _build_over_states(
        deliveries.filter(col("innings") == 1), matches, ODI_OVERS
    )
    innings_window = Window.partitionBy("match_id", "innings")
    return over_states.withColumn("final_total", F.sum("runs").over(innings_window))


def train_total_model(states: DataFrame, path: str) -> bool:
    """Fit and save a linear regression of the remaining runs. Return False on empty input."""
    if states.isEmpty():
        return False
    remaining_runs = (col("final_total") - col("score")).cast("double")
    training_df = states.select(_total_features(), remaining_runs.alias("label"))
    LinearRegression(regParam=REG_PARAM).fit(training_df).write().overwrite().save(path)
    return True


def with_projected_total(states: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``projected`` total, floored at the current score."""
    predictions = LinearRegressionModel.load(path).transform(
        states.select("*", _total_features())
    )
    projected = col("score") + greatest("prediction", lit(0.0))
    return predictions.select(*states.columns, projected.alias("projected"))


def _build_over_states(
    deliveries: DataFrame, matches: DataFrame, default_overs: int
) -> DataFrame:
    """Return the running score per over, with the season and the remaining overs and wickets."""
    valid_matches = drop_ambiguous_matches(matches).filter(col("season").isNotNull())
    overs_bowled = greatest(col("over_number") + 1.0, lit(1.0))
    scheduled_overs = coalesce("overs", lit(default_overs))
    # Most balls belong to other formats, so prune them before the shuffle.
    balls = sieved(deliveries, valid_matches, ["match_id"])
    over_totals = compute_over_totals(balls).join(
        valid_matches.select("match_id", "season", "overs"), "match_id"
    )
    return with_running_score(over_totals).withColumns(
        {
            "overs_bowled": overs_bowled,
            "overs_left": greatest(scheduled_overs - overs_bowled, lit(0)),
            "wickets_left": greatest(MAX_WICKETS - col("wickets_down"), lit(0)),
        }
    )


def _scoring_potential_terms() -> list[Column]:
    """Return feature terms whose weighted sum approximates the runs a team can still score."""
    overs = col("overs_left")
    wickets = col("wickets_left")
    # The current run rate becomes more predictive as more overs are bowled.
    run_rate_factor = overs * sqrt(wickets) / (col("overs_bowled") + 10)
    return [
        overs,
        overs * sqrt(wickets),
        overs * wickets,
        least(overs, 3 * wickets),
        least(overs, 7 * wickets),
        run_rate_factor,
        run_rate_factor * col("score"),
    ]


def _total_features() -> Column:
    return array_to_vector(array(*_scoring_potential_terms())).alias("features")


def _chase_features() -> Column:
    """Build features from runs needed and scoring potential, scaled by remaining uncertainty."""
    runs_needed = greatest("runs_needed", lit(0))
    uncertainty = sqrt(col("overs_left") + 0.5)
    scaled_terms = [
        term / uncertainty for term in (runs_needed, *_scoring_potential_terms())
    ]
    is_finished = (col("overs_left") == 0) | (col("wickets_left") == 0)
    result_indicator = (
        when(runs_needed == 0, 1.0).when(is_finished, -1.0).otherwise(0.0)
    )
    return array_to_vector(
        array(*scaled_terms, col("to_beat"), result_indicator)
    ).alias("features")

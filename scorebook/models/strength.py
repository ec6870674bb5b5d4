"""Bradley-Terry strengths: a team of strength s beats one of strength t with odds s to t."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from scorebook.operators.joins import join_lookup
from scorebook.operators.ordered import with_index
from scorebook.schemas import record
from scorebook.sources.storage import checkpoint, checkpoint_with_metric

# Maximum relative error allowed in a fitted strength.
TOLERANCE = 1e-3


class ConvergenceError(RuntimeError):
    """Raised when the fitted strengths do not converge to within ``TOLERANCE``."""


def fit_team_strengths(games: DataFrame, loss_tolerance: float = 1e-12) -> DataFrame:
    """Return each team's games ``played`` and ``won``, and its maximum-likelihood ``strength``.

    As a prior, each team gets one pseudo-win and one pseudo-loss against an opponent of strength 1.
    This keeps the strengths of unbeaten teams finite and makes teams that never met comparable.

    The model is a logistic regression with one coefficient per team, the log of its strength.
    It is fitted on one weighted row per pairing and winner, however many games were played.
    The loss is very flat along the common scale of all strengths, hence the tight tolerance.
    Raises :class:`ConvergenceError` if the result does not satisfy the likelihood equations.
    """
    results = checkpoint(games.groupBy("team_a", "team_b", "a_won").count())
    # Index teams by name so that ``team_a`` comes first in a sparse vector.
    teams, num_teams = checkpoint_with_metric(
        with_index(_aggregate_team_records(results), "team"), count("*")
    )
    regression = LogisticRegression(
        weightCol="weight", fitIntercept=False, maxIter=5000, tol=loss_tolerance
    )
    log_strengths = (
        regression.fit(
            _build_training_examples(results, teams, num_teams)
        ).coefficients.toArray()
        if num_teams
        else []
    )
    strength_table = pa.table(
        {
            "index": np.arange(num_teams, dtype="int32"),
            "strength": np.exp(log_strengths),
        }
    )
    strengths = teams.join(
        games.sparkSession.createDataFrame(strength_table), "index"
    ).drop("index")
    if num_teams and (error := _convergence_residual(results, strengths)) > TOLERANCE:
        raise ConvergenceError(
            f"Strengths are off by about {error:.2%}; lower loss_tolerance"
        )
    return strengths


def with_win_probability(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add the ``probability`` that ``team_a`` wins. Unknown teams default to strength 1."""
    with_strengths = _join_team_values(fixtures, strengths, "strength").fillna(
        1.0, ["of_a", "of_b"]
    )
    probability = col("of_a") / (col("of_a") + col("of_b"))
    return with_strengths.select(*fixtures.columns, probability.alias("probability"))


def _aggregate_team_records(results: DataFrame) -> DataFrame:
    team_results = results.unpivot(
        ["a_won", "count"], ["team_a", "team_b"], "side", "team"
    )
    is_winner = col("a_won") == (col("side") == "team_a")
    return team_results.groupBy("team").agg(
        F.sum("count").alias("played"),
        F.sum(is_winner.cast("int") * col("count")).alias("won"),
    )


def _build_training_examples(
    results: DataFrame, teams: DataFrame, num_teams: int
) -> DataFrame:
    observed_games = _join_team_values(results, teams, "index").select(
        _sparse_vector(num_teams, array("of_a", "of_b"), [1.0, -1.0]),
        col("a_won").cast("double").alias("label"),
        col("count").alias("weight"),
    )
    pseudo_games = teams.select(
        _sparse_vector(num_teams, array("index"), [1.0]),
        explode(lit([0.0, 1.0])).alias("label"),
        lit(1).alias("weight"),
    )
    return checkpoint(observed_games.unionByName(pseudo_games))


def _convergence_residual(results: DataFrame, strengths: DataFrame) -> float:
    """Return the largest remaining Newton step in log space, for one team or all teams jointly.

    At the optimum, each team's wins equal its expected wins.
    """
    strength_a = col("of_a")
    strength_b = col("of_b")
    strength = col("strength")
    win_probabilities = array(
        struct(
            col("team_a").alias("team"),
            (strength_a / (strength_a + strength_b)).alias("chance"),
        ),
        struct(
            col("team_b").alias("team"),
            (strength_b / (strength_a + strength_b)).alias("chance"),
        ),
    )
    observed_games = _join_team_values(results, strengths, "strength").select(
        inline(win_probabilities), "count"
    )
    pseudo_games = strengths.select(
        "team",
        (strength / (strength + 1)).alias("chance"),
        lit(2).alias("count"),
        "won",
    )
    expected_wins = col("count") * col("chance")
    variance = expected_wins * (1 - col("chance"))
    derivatives = (
        observed_games.unionByName(pseudo_games, allowMissingColumns=True)
        .groupBy("team")
        .agg(
            (F.sum("won") + 1 - F.sum(expected_wins)).alias("surplus"),
            F.sum(variance).alias("curvature"),
            F.sum(when(col("won").isNotNull(), variance)).alias("anchoring"),
        )
    )
    max_team_step = F.max(F.abs(col("surplus") / col("curvature")))
    return derivatives.agg(
        greatest(max_team_step, F.abs(F.sum("surplus") / F.sum("anchoring")))
    ).first()[0]


def _join_team_values(fixtures: DataFrame, teams: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both teams and add it as ``of_a`` and ``of_b``."""
    for side in "ab":
        lookup = teams.select("team", column).toDF(f"team_{side}", f"of_{side}")
        fixtures = join_lookup(fixtures, lookup, [f"team_{side}"])
    return fixtures


def _sparse_vector(size: int, indices: Column, values: list[float]) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no expression to create one."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        lit(values).alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("features")))
    return from_json(vector_json, record(features=VectorUDT()))["features"].alias(
        "features"
    )

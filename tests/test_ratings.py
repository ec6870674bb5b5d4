from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from scorebook.definitions import load_sql_definitions
from scorebook.models import strength
from scorebook.plans import ratings
from tests.support import assert_same_rows, run_sql, to_tuples


def read_decided_games(input_dir):
    """Return (season, winner, loser) for every game with a winner."""
    matches = run_sql(input_dir, load_sql_definitions()["all_matches"])
    return [
        (season, winner, teams[teams[0] == winner])
        for season, teams, winner in to_tuples(
            matches, "season", "teams", "outcome_winner"
        )
        if teams and len(teams) == len(set(teams) - {None}) == 2 and winner in teams
    ]


def reference_strengths(wins):
    """Fit Bradley-Terry strengths by damped Newton steps from counts keyed by (winner, loser)."""
    teams = sorted({team for pair in wins for team in pair})
    win_counts = np.array([[wins[a, b] for b in teams] for a in teams], dtype=float)
    game_counts = win_counts + win_counts.T
    log_strengths = np.zeros(len(teams))
    for _ in range(200):
        p = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        prior = 1 / (1 + np.exp(-log_strengths))
        curvature = game_counts * p * (1 - p)
        hessian = np.diag(curvature.sum(1) + 2 * prior * (1 - prior)) - curvature
        log_strengths += (
            np.linalg.solve(
                hessian, win_counts.sum(1) + 1 - 2 * prior - (game_counts * p).sum(1)
            )
            / 2
        )
    totals = (
        game_counts.sum(1).astype(int).tolist(),
        win_counts.sum(1).astype(int).tolist(),
    )
    return list(zip(teams, *totals, np.exp(log_strengths).tolist()))


def create_games_df(spark, wins):
    results = [(min(pair), max(pair), pair[0] < pair[1], n) for pair, n in wins.items()]
    results_df = spark.createDataFrame(
        results, "team_a string, team_b string, a_won boolean, n int"
    )
    return results_df.select("*", explode(sequence(lit(1), "n")))


@pytest.mark.parametrize(
    "wins",
    [
        Counter({("A", "B"): 300_000, ("B", "C"): 2, ("C", "B"): 1, ("D", "E"): 1}),
        Counter(
            {("A", "B"): 200_000, ("B", "A"): 100_000, ("B", "C"): 3, ("D", "C"): 1}
        ),
        Counter({("A", "B"): 1, ("B", "A"): 1}),
    ],
    ids=["one-sided hot pairing", "contested hot pairing", "all even"],
)
def test_strengths_match_reference_for_extreme_results(spark, wins):
    actual = strength.fit_team_strengths(create_games_df(spark, wins))
    assert_same_rows(actual, reference_strengths(wins), tolerance=1e-3)


def test_unconverged_fit_raises_convergence_error(spark):
    wins = Counter({("A", "B"): 3000, ("B", "C"): 2, ("C", "B"): 1})
    with pytest.raises(strength.ConvergenceError):
        strength.fit_team_strengths(create_games_df(spark, wins), loss_tolerance=0.01)


def test_dismissal_rank_matches_exact_pagerank(spark, data_dir):
    edges_sql = """
        SELECT wicket_player_out, bowler FROM (SELECT DISTINCT * FROM deliveries)
        WHERE wicket_player_out <> bowler"""
    edges = to_tuples(run_sql(data_dir, edges_sql))
    player_index = {
        name: i for i, name in enumerate({name for edge in edges for name in edge})
    }
    n = len(player_index)
    counts = np.zeros((n, n))
    for dismissed, bowler in edges:
        counts[player_index[bowler], player_index[dismissed]] += 1
    transition_matrix = np.where(
        counts.sum(0) > 0, counts / np.maximum(counts.sum(0), 1), 1 / n
    )
    scores = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n))
    expected = zip(player_index, counts.sum(1).astype(int).tolist(), scores.tolist())
    assert_same_rows(
        ratings.player_dismissal_rank(spark, data_dir), expected, tolerance=1e-3
    )

"""Elo ratings updated once per season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from scorebook.operators.joins import join_lookup
from scorebook.operators.ordered import with_index
from scorebook.sources.storage import checkpoint, checkpoint_with_metric, staged

INITIAL_RATING = 1500.0
SEASONS_PER_CHECKPOINT = 3

# Join each team's latest rating to its next-season opponents and to itself, then aggregate by team
# to compute the update. A team without games has only its own row. A lead of 400 points makes a
# win ten times as likely as a loss.
_SEASON_UPDATE_SQL = """
SELECT team, array_append(
    max(history),
    max(own) + :k_factor * coalesce(
        try_divide(sum(won - played / (1 + pow(10, (theirs - own) / 400))), sum(played)), 0)
) AS ratings
FROM (
    SELECT *, max(element_at(history, -1)) OVER (PARTITION BY team) AS own
    FROM (
        SELECT coalesce(pairing.team, sender.team) AS team, played, won,
            element_at(ratings, -1) AS theirs,
            if(pairing.team <> sender.team, NULL, ratings) AS history
        FROM ({before}) AS sender
        LEFT JOIN {{pairings}} AS pairing
            ON pairing.opponent = sender.team AND pairing.index = size(ratings) - 1
    )
)
GROUP BY team
"""


def compute_season_ratings(games: DataFrame, k_factor: float) -> DataFrame:
    """Compute each team's Elo rating after every season in which it played.

    All games in a season use the pre-season ratings. Each rating then changes by ``k_factor`` times
    the team's mean actual minus expected score. Seasons depend on earlier ones and run sequentially.
    Each takes one shuffle of one row per pairing, regardless of the number of games.
    """
    head_to_head = checkpoint(
        _aggregate_head_to_head(games.filter(col("season").isNotNull()))
    )
    seasons = with_index(head_to_head.select("season").distinct(), "season")
    seasons, num_seasons = checkpoint_with_metric(seasons, count("*"))
    pairings = staged(join_lookup(head_to_head, seasons, ["season"]), "pairings")

    # ``ratings`` lists a team's initial rating and its rating after each season so far.
    teams = (
        pairings.select("team").distinct().withColumn("ratings", lit([INITIAL_RATING]))
    )
    for start in range(0, num_seasons, SEASONS_PER_CHECKPOINT):
        season_indices = range(start, min(start + SEASONS_PER_CHECKPOINT, num_seasons))
        # Nest several seasons in one SQL query so the plan is analysed once, not once per operator.
        query = "SELECT * FROM {teams}"
        for _ in season_indices:
            query = _SEASON_UPDATE_SQL.format(before=query)
        tables = {
            "teams": teams,
            "pairings": pairings.filter(col("index").isin(*season_indices)),
        }
        teams = checkpoint(
            games.sparkSession.sql(query, {"k_factor": k_factor}, **tables)
        )

    return (
        pairings.groupBy("team", "season", "index")
        .agg(F.sum("played").alias("played"), F.sum("won").alias("won"))
        .join(teams, "team")
        .withColumn("rating", get("ratings", col("index") + 1))
        .drop("index", "ratings")
    )


def _aggregate_head_to_head(games: DataFrame) -> DataFrame:
    """Count games ``played`` and ``won`` per season, team and opponent, plus 0-game self-pairs."""
    unpivot_teams = expr("""stack(4,
            team_a, team_b, 1, int(a_won),
            team_b, team_a, 1, int(NOT a_won),
            team_a, team_a, 0, 0,
            team_b, team_b, 0, 0
        ) AS (team, opponent, played, won)""")
    return (
        games.select("season", unpivot_teams)
        .groupBy("season", "team", "opponent")
        .agg(F.sum("played").alias("played"), F.sum("won").alias("won"))
    )

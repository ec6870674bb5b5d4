"""Compare team results with and without each player."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, size, try_divide

from scorebook.functions.dates import earliest_date
from scorebook.functions.text import folded_name
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import staged

# Any further players listed on a team sheet are reserves.
PLAYERS_PER_SIDE = 11

_FIXTURE_KEYS = ["match_id", "team"]
_TEAM_KEYS = ["team", "gender"]


def compare_results_by_selection(
    team_sheets: DataFrame, matches: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Count fixtures played and missed per player and team, from first to last selection.

    Players are never joined to the fixtures they missed. Each fixture carries its team's cumulative
    played and won counts at the start and end of that day, so career totals come from subtraction.
    """
    lineups = team_sheets.filter(col("team").isNotNull() & (size("players") > 0))
    fixtures = _with_cumulative_record(
        staged(_build_team_fixtures(lineups, matches), "fixtures")
    )
    picked = count("*")
    picked_won = count_if("won")
    careers = (
        join_lookup(
            _resolve_selections(lineups, appearances), fixtures, _FIXTURE_KEYS, "inner"
        )
        .groupBy("player_id", *_TEAM_KEYS)
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            picked.alias("picked"),
            picked_won.alias("picked_won"),
            (F.max("played_after") - F.min("played_before") - picked).alias("missed"),
            (F.max("won_after") - F.min("won_before") - picked_won).alias("missed_won"),
        )
    )
    win_rate_diff = col("picked_won") / col("picked") - try_divide(
        "missed_won", "missed"
    )
    return careers.withColumn("difference", win_rate_diff)


def _build_team_fixtures(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per team and match with a ``won`` flag, for matches with a gender and date."""
    match_aggs = F.min("gender").alias("gender"), F.min(earliest_date("dates")).alias(
        "match_date"
    )
    metadata = matches.groupBy("match_id").agg(*match_aggs).dropna()
    sides = join_lookup(
        lineups.select(*_FIXTURE_KEYS).distinct(), metadata, ["match_id"], "inner"
    )
    winners = matches.select("match_id", col("outcome_winner").alias("team")).distinct()
    return join_lookup(sides, winners.withColumn("won", lit(True)), _FIXTURE_KEYS)


def _with_cumulative_record(fixtures: DataFrame) -> DataFrame:
    """Add each team's cumulative played and won counts before and after the match date.

    Aggregating by day first bounds each window partition, however many matches a team plays.
    """
    daily_totals = fixtures.groupBy(*_TEAM_KEYS, "match_date").agg(
        count("*").alias("played"), count_if("won").alias("won")
    )
    window = Window.partitionBy(*_TEAM_KEYS).orderBy("match_date")
    running_totals = {}
    for name in ("played", "won"):
        running_totals[f"{name}_after"] = F.sum(name).over(window)
        running_totals[f"{name}_before"] = running_totals[f"{name}_after"] - col(name)
    records = daily_totals.withColumns(running_totals).drop("played", "won")
    return join_lookup(fixtures, records, [*_TEAM_KEYS, "match_date"])


def _resolve_selections(lineups: DataFrame, appearances: DataFrame) -> DataFrame:
    """Resolve the selected players in each lineup to player IDs.

    Appearances use a team's canonical spelling, so the join key is the normalized team name.
    """
    teams = (
        lineups.select("team").distinct().withColumn("team_key", folded_name("team"))
    )
    teams = staged(teams, "teams")
    player_name = explode(F.slice("players", 1, PLAYERS_PER_SIDE)).alias("spelling")
    players = join_lookup(lineups, teams, ["team"]).select(
        *_FIXTURE_KEYS, "team_key", player_name
    )
    join_keys = ["match_id", "team_key", "spelling"]
    player_ids = join_lookup(appearances, teams, ["team"], "inner").select(
        *join_keys, "player_id"
    )
    selections = join_lookup(players, player_ids.distinct(), join_keys, "inner")
    return selections.select("player_id", *_FIXTURE_KEYS).distinct()

"""Player identity resolution, similarity and partnership network jobs."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import identities, networks, selection
from scorebook.models.styles import (
    PROFILE_FEATURES,
    build_batter_profiles,
    style_centres,
    with_style_cluster,
)
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.sources.storage import checkpoint, new_scratch_path, staged_for_now
from scorebook.sources.tables import (
    read_matches,
    read_table,
    read_warehouse,
    table_path,
    write_table,
)


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, accents or spacing, and pick the most common spelling."""
    return identities.find_name_variants(read_table(spark, data_dir, "deliveries"))


def resolve_player_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_break: int = 10
) -> DataFrame:
    """Assign player ids, merging name variants and separating namesakes by team, gender and era.

    Writes and returns ``players``. ``player_appearances`` maps each name in a match to its id.
    """
    out_dir = out_dir or new_scratch_path(spark, "identities")
    appearances = identities.extract_ball_appearances(*read_warehouse(spark, data_dir))
    return _write_player_register(
        identities.assign_player_ids(appearances, max_break), out_dir
    )


def identify_squad_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_break: int = 10
) -> DataFrame:
    """Assign each player in ``team_sheets`` a single id across their national and club teams.

    Writes ``player_appearances``, and writes and returns ``players`` with one row per id and team.
    """
    out_dir = out_dir or new_scratch_path(spark, "identities")
    lineups = read_table(spark, data_dir, "team_sheets")
    matches = read_matches(spark, data_dir)
    appearances = identities.extract_lineup_appearances(lineups, matches)
    with staged_for_now(
        identities.assign_player_ids(appearances, max_break), "careers"
    ) as careers:
        return _write_player_register(
            identities.merge_club_identities(careers, matches, max_break), out_dir
        )


def results_with_and_without(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each team's results with and without each player during that player's tenure.

    Player ids come from ``identify_squad_players``, whose tables are written to ``out_dir``.
    A player counts as selected if listed in the first eleven of a team sheet, and as absent from
    the team's other matches of that gender between their first and last selection. Matches without
    a gender, date or team sheet are excluded. ``difference`` is the win rate with the player minus
    the win rate without.
    """
    out_dir = out_dir or new_scratch_path(spark, "identities")
    identify_squad_players(spark, data_dir, out_dir)
    appearances = spark.read.parquet(table_path(out_dir, "player_appearances"))
    lineups = read_table(spark, data_dir, "team_sheets")
    matches = read_matches(spark, data_dir)
    return selection.compare_results_by_selection(lineups, matches, appearances)


def partnership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the batting partnership graph."""
    return networks.find_partnership_components(
        read_table(spark, data_dir, "deliveries")
    )


def similar_batters(
    spark: SparkSession, data_dir: str, k: int = 5, more_balls_than: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each qualifying batter by scoring profile."""
    profiles = _load_batter_profiles(spark, data_dir, more_balls_than)
    return nearest_neighbours(profiles, "player", list(PROFILE_FEATURES), k)


def batter_style_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    styles: int = 5,
    more_balls_than: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Cluster qualifying batters by scoring style and write the centroids to ``style_centres``."""
    clustered_df = with_style_cluster(
        _load_batter_profiles(spark, data_dir, more_balls_than), styles, seed
    )
    write_table(
        style_centres(clustered_df),
        out_dir or new_scratch_path(spark, "styles"),
        "style_centres",
    )
    return clustered_df


def _write_player_register(resolved_appearances: DataFrame, out_dir: str) -> DataFrame:
    appearances = write_table(resolved_appearances, out_dir, "player_appearances")
    return write_table(
        identities.build_player_register(appearances), out_dir, "players"
    )


def _load_batter_profiles(
    spark: SparkSession, data_dir: str, more_balls_than: int
) -> DataFrame:
    return checkpoint(
        build_batter_profiles(
            read_table(spark, data_dir, "deliveries"), more_balls_than
        )
    )

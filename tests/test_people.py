import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from scorebook.operators.graph import connected_components
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.plans import people
from tests.support import (
    assert_same_rows,
    ball,
    to_dicts,
    match,
    run_sql,
    read_stored_rows,
    to_tuples,
)

PROFILES_SQL = """
    SELECT batter, count(*), avg((runs_batter = 0)::INT), avg((runs_batter = 1)::INT),
        avg((runs_batter = 4)::INT), avg((runs_batter = 6)::INT)
    FROM deliveries WHERE batter IS NOT NULL AND runs_batter IS NOT NULL
    GROUP BY batter HAVING count(*) > 50"""


def assert_exact_neighbours(actual, points, k):
    coordinates = np.array(list(points.values()))
    expected = []
    for name, point in points.items():
        distances = np.sort(np.linalg.norm(coordinates - point, axis=1))[1 : k + 1]
        expected += [
            (name, rank, d) for rank, d in enumerate(distances.tolist(), start=1)
        ]
    assert_same_rows(
        [(name, rank, distance) for name, rank, _, distance in actual], expected
    )
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in actual if name != neighbour}
    ) == len(actual)
    for name, _, neighbour, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(points[name], points[neighbour]))
        )


def test_similar_batters_are_exact_nearest_neighbours(spark, data_dir):
    profiles = {row[0]: row[2:] for row in to_tuples(run_sql(data_dir, PROFILES_SQL))}
    assert_exact_neighbours(
        to_tuples(people.similar_batters(spark, data_dir)), profiles, k=5
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("crowd", [0, 300])
def test_nearest_neighbours_with_duplicates_dense_cluster_and_outliers(spark, crowd):
    rng = random.Random(1)
    coordinates = [
        *[(0.0, 0.0), (1.0, 1.0), (0.0, 1.0)],
        *[(0.5, 0.25)] * crowd,
        *((rng.gauss(0.5, 1e-7), rng.gauss(0.5, 1e-7)) for _ in range(crowd)),
        *((rng.random(), rng.random() / 2) for _ in range(crowd)),
    ]
    points = dict(enumerate(coordinates))
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in points.items()], ["n", "x", "y"]
    )
    assert_exact_neighbours(
        to_tuples(nearest_neighbours(points_df, "n", ["x", "y"], 3)), points, k=3
    )


def test_style_clusters_have_low_within_cluster_variance(spark, sample_dir, out_dir):
    clustered = to_tuples(people.batter_style_clusters(spark, sample_dir, out_dir))
    assert_same_rows(
        [row[:-1] for row in clustered], to_tuples(run_sql(sample_dir, PROFILES_SQL))
    )

    points = np.array([row[2:6] for row in clustered])
    styles = np.array([row[6] for row in clustered])
    centroids = np.array([points[styles == style].mean(0) for style in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == styles).mean() >= 0.95
    assert ((points - centroids[styles]) ** 2).sum() <= 0.2 * (
        (points - points.mean(0)) ** 2
    ).sum()
    stored_centroids = sorted(to_tuples(read_stored_rows(out_dir, "style_centres")))
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


def test_clustering_handles_fewer_profiles_than_clusters(spark, tables):
    balls = [ball(batter=name, runs=runs) for name, runs in zip("ABC", (0, 0, 4))] * 51
    clustered_df = people.batter_style_clusters(spark, tables(deliveries=balls))
    styles = dict(to_tuples(clustered_df, "player", "style"))
    assert styles["A"] == styles["B"] != styles["C"]


@pytest.mark.usefixtures("like_a_cluster")
def test_each_long_chain_is_one_connected_component(spark):
    ids_df = spark.range(600).filter("id != 199").repartition(5, "id")
    edges_df = ids_df.selectExpr("string(id) AS source", "string(id + 1) AS target")
    node_id = col("node").cast("int")
    by_component = connected_components(edges_df).groupBy("component")
    ranges_df = by_component.agg(F.min(node_id), F.max(node_id), count("*")).drop(
        "component"
    )
    assert sorted(to_tuples(ranges_df)) == [(0, 199, 200), (200, 600, 401)]


def test_merges_spelling_variants_and_separates_players_with_same_name(
    spark, tables, out_dir
):
    def make_match(match_id, year, gender="female"):
        return match(
            match_id, dates=[f"{year}-05-01"], gender=gender, teams=["Ayr", "Bude"]
        )

    def make_ball(match_id, batter, team="Ayr", **overrides):
        fields = {"bowler": None, "non_striker": None, **overrides}
        return ball(match_id, batter=batter, batting_team=team, **fields)

    matches = [
        make_match("1", 2001),
        make_match("2", 2008),
        make_match("3", 2024),
        make_match("4", 2001, "male"),
    ]
    balls = [
        *[make_ball("1", "Zoë Kay")] * 3,
        # The same player bowls and fields for Ayr while Bude bat.
        make_ball("2", "", "Bude", bowler="ZOE  KAY", wicket_fielders=["Zoë Kay"]),
        make_ball("2", "Zoë Kay", "AYR"),
        # This match has no metadata, so the name resolves to the best-known Zoë Kay.
        make_ball("lost", "zoë kay", None),
        # Different players with the same name: a later era, another gender and another team.
        make_ball("3", "Zoë Kay"),
        make_ball("4", "Zoë Kay"),
        make_ball("1", "Zoë Kay", "Bude"),
    ]
    input_dir = tables(odi_matches=matches, deliveries=balls)
    players = to_dicts(people.resolve_player_identities(spark, input_dir, out_dir))
    career_columns = (
        "team",
        "gender",
        "first_year",
        "last_year",
        "matches",
        "spellings",
    )
    assert sorted(to_tuples(players, *career_columns)) == [
        ("Ayr", "female", 2001, 2008, 3, ["ZOE  KAY", "Zoë Kay", "zoë kay"]),
        ("Ayr", "female", 2024, 2024, 1, ["Zoë Kay"]),
        ("Ayr", "male", 2001, 2001, 1, ["Zoë Kay"]),
        ("Bude", "female", 2001, 2001, 1, ["Zoë Kay"]),
    ]
    assert {row["name"] for row in players} == {"Zoë Kay"}


def test_two_incomplete_appearances_resolve_to_one_player(spark, tables):
    balls = [ball("1", batting_team=None), ball("lost")]
    input_dir = tables(
        odi_matches=[match("1", season="2019/20", gender="female")], deliveries=balls
    )
    players_df = people.resolve_player_identities(spark, input_dir).filter(
        "name = 'Ann'"
    )
    career_columns = ("team", "gender", "first_year", "matches")
    assert to_tuples(players_df, *career_columns) == [("Ayr", "female", 2019, 2)]


def test_every_name_in_a_match_resolves_to_a_player(spark, data_dir, out_dir):
    players = to_dicts(people.resolve_player_identities(spark, data_dir, out_dir))
    appearances = read_stored_rows(out_dir, "player_appearances")
    assert sorted(row["player_id"] for row in players) == sorted(
        {row["player_id"] for row in appearances}
    )
    mentions_sql = """
        SELECT match_id, name, count(*) FROM (
            SELECT match_id, unnest(list_concat(
                [batter, bowler, non_striker, wicket_player_out], wicket_fielders)) AS name
            FROM deliveries)
        WHERE trim(name) <> '' GROUP BY ALL"""
    mention_counts = defaultdict(int)
    for row in appearances:
        mention_counts[row["match_id"], row["spelling"]] += row["uses"]
    assert mention_counts == {
        row[:2]: row[2] for row in to_tuples(run_sql(data_dir, mentions_sql))
    }


def test_rare_name_in_national_and_club_teams_resolves_to_one_player(spark, tables):
    squads = [
        (
            "Ayr",
            "international",
            2010,
            ["Rare One", "rare  one", "Common", "Old Hand", None, ""],
        ),
        ("Ayr", "international", 2010, None),
        ("Bude", "international", 2010, ["Common"]),
        ("Otters", "club", 2012, ["RARE ONE", "Common"]),
        ("Otters", "club", 2024, ["Old Hand"]),
    ]
    input_dir = tables(
        odi_matches=[
            match(str(n), team_type=team_type, season=str(year), gender="male")
            for n, (_, team_type, year, _) in enumerate(squads)
        ],
        team_sheets=[
            {"sheet_id": n, "match_id": str(n % 5), "team": team, "players": players}
            for n, (team, _, _, players) in enumerate(squads * 2)
        ],
    )
    teams_by_player = defaultdict(list)
    for row in to_dicts(people.identify_squad_players(spark, input_dir)):
        assert row["matches"] == 1
        teams_by_player[row["player_id"], row["name"].title()].append(row["team"])
    assert sorted(
        (name, sorted(teams)) for (_, name), teams in teams_by_player.items()
    ) == [
        *(("Common", [team]) for team in ("Ayr", "Bude", "Otters")),
        *(("Old Hand", [team]) for team in ("Ayr", "Otters")),
        ("Rare One", ["Ayr", "Otters"]),
    ]

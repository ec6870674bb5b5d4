import re
import unicodedata
from collections import defaultdict
from contextlib import suppress
from datetime import date

from scorebook.plans.people import results_with_and_without
from scorebook.schemas import MATCH_TABLES
from tests.support import assert_same_rows, match, read_stored_rows, to_tuples


def normalize_name(name):
    base_chars = (
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )
    return " ".join("".join(base_chars).lower().split())


def reference_results(data_dir, appearances):
    player_ids = {
        (row["match_id"], normalize_name(row["team"]), row["spelling"]): row[
            "player_id"
        ]
        for row in appearances
        if row["team"] is not None
    }
    genders = defaultdict(set)
    match_dates = defaultdict(set)
    winners = set()
    for row in (
        row
        for table in MATCH_TABLES.values()
        for row in read_stored_rows(data_dir, table)
    ):
        genders[row["match_id"]] |= {row["gender"]} - {None}
        winners.add((row["match_id"], row["outcome_winner"]))
        for date_str in row["dates"] or []:
            if re.fullmatch(r"\d{4}-\d\d-\d\d", date_str or ""):
                with suppress(ValueError):
                    match_dates[row["match_id"]].add(date.fromisoformat(date_str))

    team_matches = defaultdict(set)
    selections = defaultdict(set)
    for sheet in read_stored_rows(data_dir, "team_sheets"):
        match_id, team = sheet["match_id"], sheet["team"]
        if (
            team is not None
            and sheet["players"]
            and genders[match_id]
            and match_dates[match_id]
        ):
            team_key = team, min(genders[match_id])
            team_matches[team_key].add(match_id)
            for name in sheet["players"][:11]:
                if player_id := player_ids.get((match_id, normalize_name(team), name)):
                    selections[player_id, team_key].add(match_id)

    for (player_id, team_key), selected in selections.items():
        first_date, last_date = (
            agg(min(match_dates[m]) for m in selected) for agg in (min, max)
        )
        missed = {
            m
            for m in team_matches[team_key] - selected
            if first_date <= min(match_dates[m]) <= last_date
        }
        wins_with, wins_without = (
            sum((m, team_key[0]) in winners for m in ids) for ids in (selected, missed)
        )
        rate_diff = (
            wins_with / len(selected) - wins_without / len(missed) if missed else None
        )
        yield player_id, *team_key, first_date, last_date, len(
            selected
        ), wins_with, len(missed), wins_without, rate_diff


def test_selection_results_match_reference_implementation(spark, sample_dir, out_dir):
    result_df = results_with_and_without(spark, sample_dir, out_dir)
    expected = list(
        reference_results(sample_dir, read_stored_rows(out_dir, "player_appearances"))
    )
    assert len(expected) > 100
    assert_same_rows(result_df, expected)


def test_selection_results_for_single_player(spark, tables):
    reserve_lineup = [*[None] * 11, "Ann"]
    match_specs = [
        (1, "female", "Ayr", [""]),
        (2, "female", "Ayr", ["Ann", "ANN"]),
        (2, "female", "Ayr", reserve_lineup),
        (3, "female", "Bray", reserve_lineup),
        (3, "female", None, reserve_lineup),
        (3, "female", "ayr", reserve_lineup),
        (4, "male", "Ayr", [""]),
        (4, "female", "Ayr", []),
        (5, "female", None, ["Ánn"]),
        (6, "female", "Ayr", reserve_lineup),
    ]
    matches = [
        match(str(n), dates=[f"2020-05-0{day}"], gender=gender, outcome_winner=winner)
        for n, (day, gender, winner, _) in enumerate(match_specs)
    ]
    sheets = [
        {"match_id": str(n), "team": "Ayr", "players": spec[3]}
        for n, spec in enumerate(match_specs)
    ]
    result_df = results_with_and_without(
        spark, tables(odi_matches=matches * 2, team_sheets=sheets * 2)
    )
    assert to_tuples(result_df.drop("player_id")) == [
        ("Ayr", "female", date(2020, 5, 2), date(2020, 5, 5), 2, 1, 4, 1, 0.25)
    ]

"""Tests record, audit and dashboard jobs against hand-computed results for a small synthetic series."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from scorebook.catalog import JOBS
from scorebook.schemas import MATCHES_SCHEMA
from tests.support import (
    assert_same_rows,
    ball,
    make_document,
    timestamp_at_hour,
    match,
    make_match_file,
    read_stored_rows,
    to_tuples,
    write_tables,
)


def make_played_match(match_id, day, winner, **columns):
    header = {
        "season": "2020",
        "venue": "Oval",
        "teams": ["Bude", "Ayr"],
        "gender": "female",
    }
    toss = {
        "toss_winner": "Ayr",
        "toss_decision": "bat",
        "outcome_result": winner and "win",
    }
    return match(
        match_id,
        dates=["soon", f"2020-05-0{day}"],
        outcome_winner=winner,
        **header,
        **toss,
        **columns,
    )


def out(kind, player, *fielders):
    return {
        "wicket_kind": kind,
        "wicket_player_out": player,
        "wicket_fielders": list(fielders),
    }


BUDE_BATTING = {
    "batting_team": "Bude",
    "batter": "Bea",
    "bowler": "Ann",
    "non_striker": "Eve",
}
ODI_MATCHES = [
    *[make_played_match("1", 1, "Ayr", outcome_type="runs", outcome_by=8)] * 2,
    make_played_match("2", 2, "Ayr", outcome_type="wickets", outcome_by=9),
    make_played_match("3", 3, "Bude"),
    make_played_match("4", 4, None),
]
BALLS = [
    *[ball("1", 1, 0, 1, runs=4)] * 2,
    ball("1", 1, 0, 2, runs=1, **out("run out", "Cy", "Eve", "Eve", "Bea")),
    ball("1", 1, 1, 1, runs=6, batter="Di", non_striker="Ann"),
    ball("1", 2, 0, 1, runs=2, **BUDE_BATTING) | {"runs_extras": 1, "runs_total": 3},
    ball("1", 2, 0, 2, **BUDE_BATTING, **out("caught", "Bea", "Di")),
    ball("2", 1, 0, 1, runs=1, **BUDE_BATTING),
    ball("2", 2, 0, 1, runs=1000),
    ball("9", batter="ÁNN", bowler=None, non_striker=None),
]
TWO_WICKETS = [
    {"kind": "caught", "player_out": "Ann", "fielders": [{"name": "Eve"}, {}]},
    {"kind": "retired"},
]
FILES = [
    make_match_file(1, "2.json", make_document(1, city="Ayr"), at=1),
    make_match_file(2, "2.json", make_document(1, city="Ayr"), at=2),
    make_match_file(4, "late/2.json", make_document(2, city="Bude"), at=3),
    make_match_file(
        3,
        "2.json",
        make_document(1, 4, city="Ayr", venue="Oval", teams=["Bude", "Ayr"]),
        at=4,
    ),
    make_match_file(
        5,
        "7.json",
        {
            "innings": [
                {"overs": [{"over": 3, "deliveries": [{"wickets": TWO_WICKETS}]}]}
            ]
        },
    ),
]
RAW_MATCHES = [
    match("1", city=city, event_match_number=None)
    for city in (None, "", " ", "Ayr", "Ayr")
]
MAY_1, MAY_2, MAY_3, MAY_4 = (date(2020, 5, day) for day in (1, 2, 3, 4))
UNFILLED_COLUMNS = (
    "season",
    "venue",
    "outcome_result",
    "outcome_winner",
    "event_name",
    "event_match_number",
)
OUTCOME_COLUMNS = ["outcome_winner", "outcome_type", "outcome_by"]
CHANGED_COLUMNS = [
    "city",
    "dates",
    "toss_winner",
    "toss_decision",
    *OUTCOME_COLUMNS,
    "event_name",
]

EXPECTED = {
    "batting_careers": [
        ("odi", "Ann", 2, 1005, 3, 1000, 1, 0, None, 33500.0),
        ("odi", "Bea", 2, 3, 3, 2, 0, 1, 3.0, 100.0),
        ("odi", "Di", 1, 6, 1, 6, 0, 0, None, 600.0),
    ],
    "bowling_careers": [
        ("odi", "Ann", 2, 3, 4, 1, 4 / 3, 4.0, 1, 3),
        ("odi", "Bea", 2, 4, 1011, 1, 252.75, 1011.0, 1, 11),
    ],
    "fielding_dismissals": [
        ("Bea", 1, 0, 0, 1, 1),
        ("Di", 1, 1, 0, 0, 1),
        ("Eve", 1, 0, 0, 1, 1),
    ],
    "batter_bowler_matchups": [
        ("Ann", "Bea", 2, 3, 1005, 0, 33500.0, 33500.0),
        ("Bea", "Ann", 2, 3, 3, 1, 100.0, 100.0),
        ("Di", "Bea", 1, 1, 6, 0, 600.0, 600.0),
    ],
    "batter_form": [
        ("odi", "Ann", "1", 1, MAY_1, 5, 5, 5.0),
        ("odi", "Ann", "2", 2, MAY_2, 1000, 1005, 502.5),
        ("odi", "Bea", "1", 2, MAY_1, 2, 2, 2.0),
        ("odi", "Bea", "2", 1, MAY_2, 1, 3, 1.5),
        ("odi", "Di", "1", 1, MAY_1, 6, 6, 6.0),
    ],
    "season_leaders": [
        ("odi", "2020", "runs", "Ann", 1005, 1),
        ("odi", "2020", "runs", "Di", 6, 2),
        ("odi", "2020", "runs", "Bea", 3, 3),
        ("odi", "2020", "wickets", "Ann", 1, 1),
        ("odi", "2020", "wickets", "Bea", 1, 1),
    ],
    "innings_progress": [
        ("1", 1, 0, 2, 5, 1, 5, 1),
        ("1", 1, 1, 1, 6, 0, 11, 1),
        ("1", 2, 0, 2, 3, 1, 3, 1),
        ("2", 1, 0, 1, 1, 0, 1, 0),
        ("2", 2, 0, 1, 1000, 0, 1000, 0),
        ("9", 1, 0, 1, 0, 0, 0, 0),
    ],
    "partnerships": [
        ("1", 1, 1, ["Ann", "Cy"], 2, 5, True),
        ("1", 1, 2, ["Ann", "Di"], 1, 6, False),
        ("1", 2, 1, ["Bea", "Eve"], 2, 3, True),
        ("2", 1, 1, ["Bea", "Eve"], 1, 1, False),
        ("2", 2, 1, ["Ann", "Cy"], 1, 1000, False),
        ("9", 1, 1, ["ÁNN"], 1, 0, False),
    ],
    "team_run_milestones": [("Ayr", 1000, MAY_2, "2", 2, 0, 1, 1011)],
    "venue_scoring": [("odi", "Oval", 2, 1, 11, 6.0, 6.0)],
    "team_season_records": [
        ("odi", "2020", "Ayr", 5, 3, 1, 1, 60.0),
        ("odi", "2020", "Bude", 5, 1, 3, 1, 20.0),
    ],
    "head_to_head": [("odi", "Ayr", "Bude", 5, 3, 1, 1, MAY_4)],
    "toss_advantage": [("odi", "Oval", "bat", 4, 3, 0.75, 0.75)],
    "team_win_streaks": [
        ("odi", "Ayr", 4, 2, MAY_1, MAY_2),
        ("odi", "Bude", 4, 1, MAY_3, MAY_3),
    ],
    "reconcile_matches_deliveries": [
        ("1", 2, 6, 5, "repeated_match"),
        ("2", 1, 2, 2, "ok"),
        ("3", 1, 0, 0, "no_balls"),
        ("4", 1, 0, 0, "no_balls"),
        ("9", 0, 1, 1, "no_match"),
    ],
    "verify_match_results": [
        *[("odi", "1", "Ayr", "runs", 8, 11, 3, 8, "ok")] * 2,
        ("odi", "2", "Ayr", "wickets", 9, 1000, 1, 10, "margin_differs"),
        ("odi", "3", "Bude", None, None, None, None, None, "no_balls"),
    ],
    "match_scorecards": [
        ("1", 1, "batting", "Ann", 1, 2, 5, 1, 0, 0, None, None),
        ("1", 1, "batting", "Cy", 2, 0, 0, 0, 0, 1, "run out", "Bea"),
        ("1", 1, "batting", "Di", 3, 1, 6, 0, 1, 0, None, None),
        ("1", 1, "bowling", "Bea", 1, 3, 11, 1, 1, 1, None, None),
        ("1", 2, "batting", "Bea", 1, 2, 2, 0, 0, 1, "caught", "Ann"),
        ("1", 2, "batting", "Eve", 2, 0, 0, 0, 0, 0, None, None),
        ("1", 2, "bowling", "Ann", 1, 2, 3, 0, 0, 1, None, None),
        ("2", 1, "batting", "Bea", 1, 1, 1, 0, 0, 0, None, None),
        ("2", 1, "batting", "Eve", 2, 0, 0, 0, 0, 0, None, None),
        ("2", 1, "bowling", "Ann", 1, 1, 1, 0, 0, 0, None, None),
        ("2", 2, "batting", "Ann", 1, 1, 1000, 0, 0, 0, None, None),
        ("2", 2, "batting", "Cy", 2, 0, 0, 0, 0, 0, None, None),
        ("2", 2, "bowling", "Bea", 1, 1, 1000, 0, 0, 0, None, None),
        ("9", 1, "batting", "ÁNN", 1, 1, 0, 0, 0, 0, None, None),
    ],
    "missing_field_profile": [
        ("odi", "city", 5, 1, 1, 2),
        *(("odi", name, 5, 5, 0, 0) for name in UNFILLED_COLUMNS),
    ],
    "player_name_variants": [("Ann", "Ann", 8, 2), ("ÁNN", "Ann", 1, 2)],
    "match_file_history": [
        ("2", 1, 1, timestamp_at_hour(1), timestamp_at_hour(3), "Ayr", None),
        ("2", 2, 4, timestamp_at_hour(3), timestamp_at_hour(4), "Bude", None),
        ("2", 3, 3, timestamp_at_hour(4), None, "Ayr", None),
        ("7", 1, 5, timestamp_at_hour(0), None, None, None),
    ],
    "flatten_wickets": [
        (5, "7", 1, None, 3, 1, 1, None, "caught", "Ann", ["Eve"], False),
        (5, "7", 1, None, 3, 1, 2, None, "retired", None, [], True),
    ],
    "preview_corrections": [
        ("2", 3, 1, CHANGED_COLUMNS, 1, 1, 1, 1001, 5),
        ("7", 5, 0, [], 1, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def series(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("series")
    return write_tables(
        input_dir,
        odi_matches=ODI_MATCHES,
        deliveries=BALLS,
        match_files=FILES,
        raw_matches=RAW_MATCHES,
    )


@pytest.fixture(scope="module")
def results(spark, series):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: to_tuples(job(spark, series)), JOBS[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_dashboard_cube_has_one_row_per_grouping_set(spark, series, out_dir):
    dimension_values = ("odi", "2020", "female", None)
    expected = [
        (
            grouping_id,
            *(
                None if grouping_id & 8 >> index else value
                for index, value in enumerate(dimension_values)
            ),
            5,
            4,
            1,
            14,
            1037,
            4,
        )
        for grouping_id in range(16)
    ]
    assert_same_rows(JOBS["dashboard_cube"](spark, series, out_dir), expected)
    assert len(read_stored_rows(out_dir, "dashboard_cube")) == 16


def test_dashboard_writes_full_match_schema_and_partitions_deliveries_by_format(
    spark, tables, out_dir
):
    input_dir = tables(
        odi_matches=ODI_MATCHES, t20_matches=[match("9")], deliveries=BALLS
    )
    JOBS["union_formats"](spark, input_dir, out_dir)
    assert list(read_stored_rows(out_dir, "matches")[0]) == [
        "format",
        *MATCHES_SCHEMA.names,
    ]
    JOBS["format_deliveries"](spark, input_dir, out_dir)
    t20_df = spark.read.parquet(f"{out_dir}/format_deliveries.parquet/format=t20")
    assert to_tuples(t20_df, "batter") == [("ÁNN",)]


def test_preview_corrections_writes_old_and_new_values(spark, series, out_dir):
    JOBS["preview_corrections"](spark, series, out_dir)
    field_diffs = to_tuples(
        read_stored_rows(out_dir, "changed_fields"), "field", "old_value", "new_value"
    )
    assert {("city", None, "Ayr"), ("dates", '["soon","2020-05-02"]', "[]")} < set(
        field_diffs
    )
    ball_diffs = to_tuples(
        read_stored_rows(out_dir, "changed_balls"),
        "change",
        "runs_total",
        "old_copies",
        "new_copies",
    )
    added_rows = [("added", 4, 0, 1), ("added", None, 0, 1)]
    assert_same_rows(
        ball_diffs,
        [
            *added_rows,
            ("removed", 1000, 1, 0),
            ("altered", 1, 1, 0),
            ("altered", 1, 0, 1),
        ],
    )


def test_rows_at_same_position_as_wicket_belong_to_same_partnership(spark, tables):
    balls = [
        ball(over=9, number=6, runs=1),
        ball(over=9, number=6, **out("bowled", "Ann")),
        ball(over=9, number=6, **out("run out", "Cy")),
        ball(over=9, number=7, runs=2, batter="Di"),
        ball(over=10, runs=4, batter="Eve"),
    ]
    partnerships_df = JOBS["partnerships"](spark, tables(deliveries=balls))
    assert sorted(
        to_tuples(partnerships_df, "stand", "batters", "balls", "runs", "broken")
    ) == [
        (1, ["Ann", "Cy"], 3, 1, True),
        (3, ["Cy", "Di", "Eve"], 2, 6, False),
    ]


def test_outcome_type_uses_first_margin_key_even_if_value_is_null(spark, tables):
    margins = [{"runs": None, "wickets": 3}, {"runs": None}]
    files = [
        make_match_file(n, f"{n}.json", make_document(outcome={"by": margin}))
        for n, margin in enumerate(margins)
    ]
    flattened_df = JOBS["flatten_matches"](spark, tables(match_files=files))
    assert sorted(to_tuples(flattened_df, "file_id", "outcome_type", "outcome_by")) == [
        (0, "runs", None),
        (1, "runs", None),
    ]

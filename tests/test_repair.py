import pytest

from scorebook.operators.repair import repair
from scorebook.plans.repair import repair_matches, route_formats
from scorebook.schemas import MATCH_TABLES, MATCHES_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_dicts,
    create_df,
    read_stored_rows,
    to_tuples,
)

INPUT_COLUMNS = (
    "match_type",
    "season",
    "venue",
    "city",
    "teams",
    "event_name",
    "event_match_number",
)

# Maps match_id to (INPUT_COLUMNS values, expected (city, event_name, event_match_number)).
REPAIR_CASES = {
    "10": (
        ("test", "2020", "V1", "Alpha", ["A", "B"], "Cup", "2"),
        ("Alpha", "Cup", 2),
    ),
    # New match numbers start after the existing maximum. IDs sort as strings, so '100' precedes '9'.
    "100": (("test", "2020", "V1", None, ["B", "A"], "Cup", None), ("Alpha", "Cup", 3)),
    "9": (("test", "2020", "V1", "", ["A", "B"], "Cup", "x"), ("Alpha", "Cup", 4)),
    "20": (
        ("odi", "2020", "V1", "Beta", ["A", "B"], "Shield", None),
        ("Beta", "Shield", 1),
    ),
    # A donor row in the same city takes priority over an earlier one. The comparison uses the
    # original city, not the imputed one.
    "21": (
        ("odi", "2020", "V2", "Beta", ["B", "A"], None, None),
        ("Beta", "Shield", 2),
    ),
    "22": (("odi", "2020", "V2", None, ["A", "B"], None, None), ("Beta", "Cup", 1)),
    "23": (("odi", "2020", "V3", "Gamma", ["A", "B"], "", None), ("Gamma", "Cup", 2)),
    "30": (("t20", "2021", "V4", "", ["C", "D"], "Bash", "5"), (None, "Bash", 5)),
    # Null venues do not join, so this row does not get its city from match 34.
    "31": (("t20", "2021", None, None, ["C", "D"], "Blast", None), (None, "Blast", 1)),
    # A null city does not match the donor row whose city is '', but an empty city does.
    "32": (("t20", "2021", "V4", None, ["D", "C"], None, None), (None, "Blast", 2)),
    "33": (("t20", "2021", "V4", "", ["C", "D"], None, None), (None, "Bash", 6)),
    # These two rows have an incomplete event key (null event name or season).
    "34": (
        ("t20", "2021", None, "Delta", ["E", "F"], None, None),
        ("Delta", None, None),
    ),
    "0": (("t20", None, "V1", "Omega", ["G", "H"], "Bash", "1"), ("Omega", "Bash", 1)),
}


@pytest.mark.parametrize(
    ("keep_unkeyed", "dropped"), [(False, {"34", "0"}), (True, set())]
)
def test_repair_imputes_city_and_event_fields(spark, keep_unkeyed, dropped):
    rows = [
        dict(zip(INPUT_COLUMNS, inputs), match_id=key)
        for key, (inputs, _) in REPAIR_CASES.items()
    ]
    repaired_df = repair(
        create_df(spark, "raw_matches", rows), keep_unkeyed=keep_unkeyed
    )
    assert_same_rows(
        to_tuples(repaired_df, "match_id", "city", "event_name", "event_match_number"),
        [
            (key, *expected)
            for key, (_, expected) in REPAIR_CASES.items()
            if key not in dropped
        ],
    )


def test_repair_matches_reference_implementation(spark, data_dir, out_dir):
    expected = list(brute_force.repaired(read_stored_rows(data_dir, "raw_matches")))
    result_df = repair_matches(spark, data_dir, out_dir)
    actual = to_dicts(result_df)
    # Rows with the same match_id can be numbered in any order, so compare the numbering separately.
    numbering_columns = [
        "format",
        "season",
        "event_name",
        "match_id",
        "event_match_number",
    ]
    for columns in (numbering_columns, result_df.drop("event_match_number").columns):
        assert_same_rows(to_tuples(actual, *columns), to_tuples(expected, *columns))

    columns = [name for name in MATCHES_SCHEMA.names if name != "event_match_number"]
    for match_format, table in MATCH_TABLES.items():
        format_rows = [row for row in expected if row["format"] == match_format]
        assert_same_rows(
            to_tuples(read_stored_rows(out_dir, table), *columns),
            to_tuples(format_rows, *columns),
        )


def test_unknown_match_types_are_written_as_unrouted(spark, tables, out_dir):
    rows = [
        {"match_id": "1", "match_type": "IT20"},
        {"match_id": "2", "match_type": "beach"},
    ]
    routed_df = route_formats(spark, tables(raw_matches=rows), out_dir)
    assert to_tuples(routed_df, "match_id", "format") == [("1", "t20")]
    written_rows = to_tuples(
        read_stored_rows(out_dir, "routed_matches"), "match_id", "format"
    )
    assert sorted(written_rows) == [("1", "t20"), ("2", "unrouted")]

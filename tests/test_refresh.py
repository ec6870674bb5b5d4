"""Tests that an incremental refresh matches a full rebuild. Corrupt downloads are synthetic."""

import random
from pathlib import Path

import pytest

from scorebook.plans import refresh
from scorebook.plans.rebuild import rebuild_from_archives
from scorebook.plans.refresh import refresh_from_archives
from scorebook.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from scorebook.sources import merge_target
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_document,
    make_download,
    timestamp_at_hour,
    crash_after,
    read_stored_rows,
    to_tuples,
)


def random_document(rng):
    """Build a random match document.

    Fields are low-cardinality and often missing, so most imputed values depend on other matches.
    """
    return make_document(
        *range(rng.randint(0, 2)),
        match_type=rng.choice(["Test", "ODI", "ODI", "ODI", "other"]),
        season=rng.choice([2020, 2020, 2020, "", None]),
        venue=rng.choice([*"abcdefgh", None]),
        city=rng.choice(["Ayr", "Bray", "Cork", "", None, None]),
        teams=rng.sample("VWXYZ", 2),
        event={
            "name": rng.choice(["Cup", "Plate", "", None, None, None]),
            "match_number": rng.choice([None, None, None, "final", rng.randint(1, 9)]),
        },
    )


def random_downloads(count):
    rng = random.Random(4)
    for archive_id in range(count):
        files = {
            f"{n}/{rng.randint(1, 40)}.json": random_document(rng) for n in range(7)
        }
        content = b"cut off" if archive_id % 7 == 6 else {**files, "broken.json": b"{"}
        # Some downloads arrive out of order, after a newer one with the same file name.
        fetched_hour = archive_id - 6 if archive_id % 5 == 4 else archive_id
        yield make_download(
            archive_id, f"{rng.randint(1, 9)}.zip", content, at=fetched_hour
        )


def assert_matches_full_rebuild(spark, data_dir, out_dir):
    rebuild_from_archives(spark, data_dir, f"{out_dir}-rebuilt")
    columns_by_table = {
        **{name: TABLE_SCHEMAS[name].names for name in WAREHOUSE_TABLES},
        "invalid_archives": ["archive_id", "file_name", "error"],
        "rejected_files": ["archive_id", "source_path", "content", "reason"],
    }
    for name, columns in columns_by_table.items():
        actual, expected = (
            read_stored_rows(path, name) for path in (out_dir, f"{out_dir}-rebuilt")
        )
        assert_same_rows(to_tuples(actual, *columns), to_tuples(expected, *columns))


def list_data_files(out_dir, table="*"):
    return set(Path(out_dir).glob(f"{table}.parquet/*/*.parquet"))


def test_imputation_donor_backfills_and_renumbers_older_matches_until_removed(
    spark, tables, out_dir, monkeypatch
):
    old_files = {
        "5.json": make_document(4, venue="Oval", teams=["A", "B"], event=None),
        "7.json": make_document(6, venue="Oval"),
        "9.json": make_document(1, match_type="T20", venue="Park"),
    }
    donor_files = {
        "6.json": make_document(2, venue="Oval", city="Ayr", teams=["B", "A"])
    }
    input_dir = tables(
        match_archives=[
            make_download(1, "old.zip", old_files, at=0),
            make_download(2, "new.zip", donor_files, at=1),
            make_download(3, "new.zip", b"cut off", at=2),
        ]
    )
    original_unpack, unpacked_ids = refresh.unpack, []

    def spy_unpack(archives_df, **kwargs):
        unpacked_ids.append(to_tuples(archives_df, "archive_id"))
        return original_unpack(archives_df, **kwargs)

    def run_refresh(cutoff_hour):
        report_df = refresh_from_archives(
            spark,
            input_dir,
            out_dir,
            f"{timestamp_at_hour(cutoff_hour):%Y-%m-%d %H:%M}",
        )
        return sorted(
            to_tuples(report_df, "match_id", "action", "city", "event_match_number")
        )

    monkeypatch.setattr(refresh, "unpack", spy_unpack)
    assert run_refresh(1) == [("7", "inserted", None, 1), ("9", "inserted", None, 1)]
    unchanged_files = list_data_files(out_dir, "deliveries") | list_data_files(
        out_dir, "t20_matches"
    )
    assert run_refresh(2) == [
        ("5", "inserted", "Ayr", 1),
        ("6", "inserted", "Ayr", 2),
        ("7", "updated", "Ayr", 3),
        ("9", "kept", None, 1),
    ]
    assert run_refresh(3) == [
        ("5", "removed", "Ayr", 1),
        ("6", "removed", "Ayr", 2),
        ("7", "updated", None, 1),
        ("9", "kept", None, 1),
    ]
    files_before = list_data_files(out_dir)
    assert run_refresh(4) == [("7", "kept", None, 1), ("9", "kept", None, 1)]
    assert unchanged_files < files_before == list_data_files(out_dir)
    assert unpacked_ids == [[(1,)], [(2,)], [(3,)]]


@pytest.mark.parametrize(
    "stop",
    [(merge_target.MergeTarget, "_stage", 4), (merge_target, "move_data_files", 2)],
)
def test_refresh_recovers_from_crash(spark, tables, out_dir, monkeypatch, stop):
    input_dir = tables(match_archives=list(random_downloads(7)))
    crash_after(monkeypatch, *stop)
    with pytest.raises(SimulatedCrash):
        refresh_from_archives(spark, input_dir, out_dir)
    refresh_from_archives(spark, input_dir, out_dir)
    assert_matches_full_rebuild(spark, input_dir, out_dir)

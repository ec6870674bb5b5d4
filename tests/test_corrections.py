import pytest
from pyspark.sql.functions import explode, lit

from scorebook.plans import corrections
from scorebook.sources import merge_target
from scorebook.sources.merge_target import ChangeSet, KeyedTable, MergeTarget
from tests.support import (
    SimulatedCrash,
    ball,
    make_document,
    match,
    make_match_file,
    crash_after,
    read_stored_rows,
    to_tuples,
)


def create_key_value_df(spark, keys, value):
    return spark.range(1).select(
        explode(lit(keys)).alias("key"), lit(value).alias("value")
    )


def open_target(spark, target_dir, *table_names):
    initial_table = KeyedTable(
        create_key_value_df(spark, [None, *range(1, 30)], "old"), ["key"]
    )
    return MergeTarget(spark, target_dir, dict.fromkeys(table_names, initial_table))


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_rewrites_only_affected_segments(spark, tmp_path):
    target = open_target(spark, str(tmp_path), "t")
    files_before = set(tmp_path.glob("t.parquet/*/*.parquet"))
    changes_df = create_key_value_df(spark, [None, 1], "new").filter("key IS NULL")
    target.merge({"t": ChangeSet(changes_df, changes_df)})
    assert (
        len(files_before - set(tmp_path.glob("t.parquet/*/*.parquet")))
        == 1
        < len(files_before)
    )
    assert dict(to_tuples(target.read("t"))) == {
        None: "new",
        **dict.fromkeys(range(1, 30), "old"),
    }


def test_bytes_written_per_insert_batch_do_not_grow_with_table(spark, tmp_path):
    def get_file_sizes():
        return {
            path: path.stat().st_size for path in tmp_path.glob("t.parquet/*/*.parquet")
        }

    target = open_target(spark, str(tmp_path), "t")
    bytes_written = []
    for batch in range(1, 11):
        sizes_before = get_file_sizes()
        inserts_df = spark.range(1000 * batch, 1000 * (batch + 1)).selectExpr(
            "int(id) AS key", "'new' AS value"
        )
        target.merge({"t": ChangeSet(inserts_df, inserts_df)})
        assert sizes_before.items() < get_file_sizes().items()
        bytes_written.append(
            sum(get_file_sizes().values()) - sum(sizes_before.values())
        )
    assert max(bytes_written) < 1.1 * min(bytes_written)
    assert target.read("t").count() == 30 + 10_000


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_can_delete_all_rows_in_a_segment(spark, out_dir):
    target = open_target(spark, out_dir, "t")
    target.merge(
        {
            "t": ChangeSet(
                create_key_value_df(spark, [None, *range(30)], ""),
                create_key_value_df(spark, [7], "new"),
            )
        }
    )
    assert to_tuples(target.read("t")) == [(7, "new")]


def test_merge_recovers_from_crash_during_overwrite(spark, out_dir, monkeypatch):
    target = open_target(spark, out_dir, "a", "b")
    changes_df = create_key_value_df(spark, [None, *range(1, 29)], "new")
    crash_after(monkeypatch, merge_target, "write_note", calls=1)
    with pytest.raises(SimulatedCrash):
        target.merge(dict.fromkeys("ab", ChangeSet(changes_df, changes_df)))
    # Simulate the worst case: a table's old files are deleted before its new ones are in place.
    changes_df.limit(0).write.parquet(f"{out_dir}/a.parquet/segment=0", "overwrite")

    reopened = open_target(spark, out_dir, "a", "b")
    for name in "ab":
        assert dict(to_tuples(reopened.read(name).groupBy("value").count())) == {
            "new": 29,
            "old": 1,
        }


def test_rejects_reopening_target_with_different_tables(spark, out_dir):
    open_target(spark, out_dir, "a")
    with pytest.raises(ValueError, match="other tables"):
        open_target(spark, out_dir, "b")


def test_job_refuses_to_overwrite_its_input(spark, tables):
    input_dir = tables(deliveries=[ball()])
    with pytest.raises(ValueError, match="its own input"):
        corrections.replace_match_deliveries(spark, input_dir, f"file://{input_dir}/")


INITIAL_TABLES = {
    "odi_matches": [match("1", season="2019"), *[match("2", season="2020")] * 2],
    "deliveries": [ball("1", runs=1), ball("2", runs=2)],
}
FIRST_FILES = [
    make_match_file(1, "1.json", make_document(4, 4), at=5),
    make_match_file(2, "3.json", make_document(6, batter="Di"), at=5),
    # Deliberately truncated JSON.
    make_match_file(3, "2.json", b"{", at=9),
]
# A stale version of match 1, and an update that reclassifies match 3 as non-ODI.
LATER_FILES = [
    make_match_file(4, "1.json", make_document(1), at=4),
    make_match_file(5, "3.json", make_document(match_type="other"), at=6),
]


@pytest.mark.parametrize(
    ("job", "stop", "columns", "expected"),
    [
        (
            corrections.upsert_match_headers,
            (MergeTarget, "_stage", 1),
            ("match_id", "action", "season"),
            [("1", "updated", "2020"), ("2", "kept", "2020"), ("2", "kept", "2020")],
        ),
        (
            corrections.replace_match_deliveries,
            (merge_target, "write_note", 2),
            ("match_id", "action", "total_runs"),
            [("1", "replaced", 8), ("2", "kept", 2)],
        ),
        (
            corrections.refresh_season_totals,
            (merge_target, "move_data_files", 1),
            ("season", "player", "balls", "total_runs"),
            [("2020", "Ann", 4, 12)],
        ),
    ],
)
def test_changes_apply_exactly_once_across_crashes_and_reruns(
    spark, tables, out_dir, monkeypatch, job, stop, columns, expected
):
    first_input_dir = tables(**INITIAL_TABLES, match_files=FIRST_FILES)
    crash_after(monkeypatch, *stop)
    with pytest.raises(SimulatedCrash):
        job(spark, first_input_dir, out_dir)
    job(spark, first_input_dir, out_dir)

    merged_df = job(spark, tables(**INITIAL_TABLES, match_files=LATER_FILES), out_dir)
    assert sorted(to_tuples(merged_df, *columns)) == expected
    assert to_tuples(read_stored_rows(out_dir, "rejected_files"), "source_path") == [
        ("2.json",)
    ]


def test_processed_documents_are_not_reparsed(spark, tables, out_dir, monkeypatch):
    original_parse = corrections.parse_for_reuse
    parsed_file_ids = []

    def spy_parse(files_df):
        parsed_file_ids.append(
            sorted(file_id for (file_id,) in to_tuples(files_df, "file_id"))
        )
        return original_parse(files_df)

    monkeypatch.setattr(corrections, "parse_for_reuse", spy_parse)
    for files in (FIRST_FILES, FIRST_FILES + LATER_FILES, FIRST_FILES + LATER_FILES):
        corrections.upsert_match_headers(
            spark, tables(**INITIAL_TABLES, match_files=files), out_dir
        )
    assert parsed_file_ids == [[1, 2, 3], [4, 5], []]

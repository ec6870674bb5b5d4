"""Tests that merge cost stays low however many merges a target has received."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from scorebook.sources import merge_target
from scorebook.sources.merge_target import ChangeSet, KeyedTable, MergeTarget
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    measure_cost,
    read_stored_rows,
    to_tuples,
)


def create_hashed_key_df(spark, start, count):
    return spark.range(start, start + count).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    )


def open_target(spark, target_dir, initial_rows=1):
    table = KeyedTable(
        create_hashed_key_df(spark, -initial_rows, initial_rows), ["key"]
    )
    return MergeTarget(spark, target_dir, {"t": table})


def upsert(target, df):
    target.merge({"t": ChangeSet(df, df)})


def list_data_files(target_dir):
    return set(Path(target_dir).glob("t.parquet/*/*.parquet"))


@pytest.fixture
def crowds_of_three(monkeypatch):
    monkeypatch.setattr(merge_target, "CROWD", 3)


@pytest.fixture
def always_sieved(monkeypatch):
    monkeypatch.setattr(merge_target, "SIEVED_TABLE_BYTES", 0)


def test_small_segment_has_small_bloom_filter(spark, out_dir):
    open_target(spark, out_dir)
    assert 0 < sum(file.stat().st_size for file in list_data_files(out_dir)) < 8192


@pytest.mark.usefixtures("crowds_of_three")
def test_compacts_small_segments_and_reuses_their_directories(spark, out_dir):
    open_target(spark, out_dir, initial_rows=5000)
    large_files = list_data_files(out_dir)
    for batch in range(12):
        upsert(open_target(spark, out_dir), create_hashed_key_df(spark, batch, 1))
    assert len({file.parent for file in list_data_files(out_dir) - large_files}) <= 5
    assert large_files <= list_data_files(out_dir)
    expected = to_tuples(create_hashed_key_df(spark, -5000, 5012))
    assert_same_rows(open_target(spark, out_dir).read("t"), expected)
    assert_same_rows(
        to_tuples(read_stored_rows(out_dir, "t"), "key", "value"), expected
    )


@pytest.mark.usefixtures("crowds_of_three")
@pytest.mark.parametrize("step", ["_stage_joined", "_publish_table"])
def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, out_dir, monkeypatch, step
):
    target = open_target(spark, out_dir)
    original_step = getattr(MergeTarget, step)
    upsert(target, create_hashed_key_df(spark, 0, 1))

    def run_step_then_crash(self, name, segments):
        original_step(self, name, segments)
        if segments:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MergeTarget, step, run_step_then_crash)
        upsert(target, create_hashed_key_df(spark, 1, 1))
    target = open_target(spark, out_dir)
    assert_same_rows(target.read("t"), to_tuples(create_hashed_key_df(spark, -1, 3)))
    upsert(target, create_hashed_key_df(spark, 2, 1))
    assert_same_rows(target.read("t"), to_tuples(create_hashed_key_df(spark, -1, 4)))


@pytest.mark.usefixtures("crowds_of_three", "always_sieved")
def test_random_merges_match_reference_dict(spark, out_dir):
    rng = random.Random(4)
    target = open_target(spark, out_dir)
    expected = dict(to_tuples(target.read("t")))
    for batch, new_key in enumerate([None, "", *"abcdef"]):
        old_keys = rng.sample(list(expected), 2) if batch % 3 == 2 else []
        upserts = dict.fromkeys([new_key, *old_keys[:1]], batch)
        keys_df = spark.createDataFrame(
            [(key,) for key in [new_key, *old_keys]], "key string"
        )
        upserts_df = spark.createDataFrame(
            list(upserts.items()), "key string, value long"
        )
        target.merge({"t": ChangeSet(keys_df, upserts_df)})
        expected = {
            key: value for key, value in expected.items() if key not in old_keys
        } | upserts
        assert_same_rows(target.read("t"), list(expected.items()))


@pytest.mark.usefixtures("always_sieved")
def test_prefilter_prunes_stored_keys_before_shuffle_for_scattered_changes(
    spark, out_dir
):
    target = open_target(spark, out_dir, initial_rows=50_000)
    changes_df = create_hashed_key_df(spark, -100, 3000)
    candidate_keys = set(to_tuples(target._places("t", changes_df), "key"))
    assert (
        set(to_tuples(create_hashed_key_df(spark, -100, 100), "key")) <= candidate_keys
    )
    assert len(candidate_keys) < 100 + 50_000 / 250


@pytest.mark.usefixtures("always_sieved", "like_a_cluster")
def test_segment_rewrite_does_not_shuffle_unchanged_rows(spark, out_dir):
    target = open_target(spark, out_dir, initial_rows=50_000)
    changes_df = create_hashed_key_df(spark, -100, 200).withColumn(
        "value", col("value") * 2
    )
    shuffled_rows, _ = measure_cost(spark, lambda: upsert(target, changes_df))
    assert shuffled_rows < 5000
    assert_same_rows(
        target.read("t"),
        to_tuples(create_hashed_key_df(spark, -50_000, 49_900).union(changes_df)),
    )


def test_segments_are_written_without_sorting(spark, out_dir):
    assert measure_cost(
        spark, lambda: open_target(spark, out_dir, initial_rows=1000)
    ) == (1000, 0)

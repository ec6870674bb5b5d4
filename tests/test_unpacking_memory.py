"""Tests that per-task memory during unpacking does not grow with archive count or size."""

import random

import pytest

from scorebook.operators import joins
from scorebook.plans.acquire import unpack_archive_folder
from scorebook.sources import archives
from scorebook.sources.row_batches import flat_map
from scorebook.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    measure_cost,
    make_download,
    to_tuples,
    make_zip,
)
from tests.test_archives import random_bytes, make_zip_with_bad_checksum

MEMBERS = {f"{index}.json": random_bytes(index, 100) for index in range(1200)}


@pytest.fixture
def download_dir(tmp_path):
    """Create a directory with one valid archive and one deliberately corrupted archive."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "sound.zip").write_bytes(make_zip(MEMBERS))
    (input_dir / "bad.zip").write_bytes(
        make_zip_with_bad_checksum(MEMBERS, "1199.json")
    )
    return str(input_dir)


def test_archives_are_sent_to_python_in_small_arrow_batches(spark, tables, monkeypatch):
    small_batches = spark.sparkContext.accumulator(0)
    large_batches = spark.sparkContext.accumulator(0)

    def count_batches(batches):
        for batch in batches:
            (large_batches if batch.nbytes > 4 << 20 else small_batches).add(1)
            yield batch

    def spy_flat_map(df, convert, schema):
        return flat_map(df.mapInArrow(count_batches, df.schema), convert, schema)

    monkeypatch.setattr(archives, "flat_map", spy_flat_map)
    rng = random.Random(0)
    downloads = [
        make_download(n, f"{n}.zip", {"noise": rng.randbytes(1 << 18)})
        for n in range(48)
    ]
    members_df = archives.unpack(
        read_table(spark, tables(match_archives=downloads), "match_archives")
    )
    assert members_df.filter(members_df["size_bytes"] == 1 << 18).count() == 48
    assert small_batches.value > 0 and large_batches.value == 0


@pytest.mark.usefixtures("like_a_cluster")
def test_members_are_written_and_listed_without_shuffle(spark, download_dir, out_dir):
    actual = []

    def unpack():
        listing_df = unpack_archive_folder(spark, download_dir, out_dir)
        actual.extend(to_tuples(listing_df, "archive", "source_path"))

    shuffled_rows, _ = measure_cost(spark, unpack)
    valid_rows = [("sound.zip", f"sound/{name}") for name in MEMBERS]
    assert_same_rows(actual, [*valid_rows, ("bad.zip", None)])
    assert shuffled_rows < len(MEMBERS) / 10


@pytest.mark.usefixtures("like_a_cluster")
def test_archive_is_split_across_tasks_when_dropped_keys_exceed_broadcast_limit(
    spark, download_dir, out_dir, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(archives, "PACKED_BYTES_PER_TASK", 50_000)
    archives_df = archives.list_archives(spark, download_dir)
    stored_df = archives.unpack(archives_df, part_bytes=1000, out_dir=out_dir)
    valid_rows = [
        ("sound.zip", f"sound/{name}", content) for name, content in MEMBERS.items()
    ]
    assert_same_rows(
        stored_df.select("file_name", "source_path", "content"),
        [*valid_rows, ("sound.zip", None, None), ("bad.zip", None, None)],
    )
    rows_per_file = to_tuples(stored_df.groupBy("_metadata.file_name").count(), "count")
    assert max(rows_per_file) < (len(MEMBERS) * 2 / 3,)

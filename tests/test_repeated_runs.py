"""Tests that incremental runs read only the data that changed since the previous run."""

import os

import pytest
from pyspark.sql.functions import expr

from scorebook.plans.acquire import pending_downloads, select_download_links
from scorebook.plans.transform import ingest_match_folder
from scorebook.sources import link_catalogue
from scorebook.sources.merge_target import ChangeSet, KeyedTable, MergeTarget
from scorebook.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_document,
    encode_content,
    make_page,
    crash_after,
    read_stored_rows,
    to_tuples,
)


def test_folder_ingestion_reads_only_new_and_modified_files(spark, tmp_path, out_dir):
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def ingest(**files):
        for name, content in files.items():
            (input_dir / f"{name}.json").write_bytes(encode_content(content))
        status_df = ingest_match_folder(spark, str(input_dir), out_dir)
        return {
            row[0]: row[1:]
            for row in to_tuples(status_df, "match_id", "status", "deliveries")
        }

    # The truncated JSON documents are synthetic test data.
    ingest(
        same=make_document(1),
        longer=make_document(1),
        gone=make_document(1),
        mended=b"{",
        spoilt=make_document(1),
    )
    (input_dir / "gone.json").unlink()
    # Corrupt this file but preserve its size and mtime, so it is rejected only if it is re-read.
    original_stat = (input_dir / "same.json").stat()
    (input_dir / "same.json").write_bytes(bytes(original_stat.st_size))
    os.utime(
        input_dir / "same.json",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )

    changes = {
        "longer": make_document(1, 2),
        "mended": make_document(),
        "new": make_document(1, 2, 3),
    }
    expected = {
        "same": ("accepted", 1),
        "longer": ("accepted", 2),
        "mended": ("accepted", 0),
        "new": ("accepted", 3),
        "spoilt": ("rejected", 0),
    }
    assert ingest(**changes, spoilt=b"{") == expected
    assert_same_rows(
        to_tuples(read_stored_rows(out_dir, "match_files"), "source_path", "content"),
        [
            (f"{name}.json", encode_content(doc))
            for name, doc in {**changes, "same": make_document(1)}.items()
        ],
    )
    assert to_tuples(read_stored_rows(out_dir, "rejected_files"), "source_path") == [
        ("spoilt.json",)
    ]
    output_files = set(tmp_path.glob("out/**/*.parquet"))
    assert (
        ingest() == expected and set(tmp_path.glob("out/**/*.parquet")) == output_files
    )


def test_incremental_page_parsing_matches_full_rebuild(
    spark, tables, out_dir, monkeypatch
):
    original_page_links = link_catalogue.page_links
    parsed_page_ids = []

    def spy_page_links(pages):
        parsed_page_ids.append(
            sorted(page_id for (page_id,) in to_tuples(pages, "page_id"))
        )
        return original_page_links(pages)

    def run(*page_ids):
        pages = [
            make_page(n, f"<a href=/{n}/a.zip>JSON</a><a href=/{n}.zip>JSON</a>")
            for n in page_ids
        ]
        wanted_archives = [
            {"file_name": name} for name in ("a.zip", "1.zip", "3.zip", "5.zip")
        ]
        input_dir = tables(index_pages=pages, wanted_archives=wanted_archives)
        manifest = dict(to_tuples(pending_downloads(spark, input_dir, out_dir)))
        links_df = link_catalogue.update_link_catalogue(
            read_table(spark, input_dir, "index_pages"), out_dir
        )
        assert_same_rows(
            links_df, to_tuples(select_download_links(spark, input_dir).drop("wanted"))
        )
        return sorted(
            href.removeprefix("https://example.org/") for href in manifest.values()
        )

    monkeypatch.setattr(link_catalogue, "page_links", spy_page_links)
    assert run(1, 2) == ["1.zip", "2/a.zip"]
    crash_after(monkeypatch, link_catalogue.BatchedTable, "write", calls=1)
    with pytest.raises(SimulatedCrash):
        run(1, 2, 5)
    assert run(1, 2, 5) == ["1.zip", "5.zip", "5/a.zip"]
    assert run(2, 3, 5) == ["3.zip", "5.zip", "5/a.zip"]
    assert parsed_page_ids == [[1, 2], [5], [5], [2, 3, 5]]


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("key", "batch_rows"),
    [("md5(string(id))", 3), ("md5(string(id))", 500), ("id", 600)],
)
def test_merging_new_keys_does_not_scan_existing_rows(spark, out_dir, key, batch_rows):
    def make_batch(start, count):
        return spark.range(start, start + count).select(expr(key).alias("key"))

    target = MergeTarget(
        spark, out_dir, {"t": KeyedTable(make_batch(-900, 900), ["key"])}
    )
    scan_counts = []
    for batch_index in range(10):
        batch_df = make_batch(batch_index * batch_rows, batch_rows)
        scan_counts.append(count_scanned_rows(target._places("t", batch_df)))
        target.merge({"t": ChangeSet(batch_df, batch_df)})
    assert target.read("t").count() == 900 + 10 * batch_rows
    # Allow for occasional Bloom filter false positives.
    assert sorted(scan_counts)[:8] == [0] * 8
    assert (
        0
        < count_scanned_rows(target._places("t", make_batch(0, 1)))
        <= 900 + batch_rows
    )


def test_rewritten_segment_is_still_pruned(spark, out_dir):
    def make_batch(*bounds):
        return spark.range(*bounds).selectExpr("md5(string(id)) AS key")

    target = MergeTarget(spark, out_dir, {"t": KeyedTable(make_batch(900), ["key"])})
    target.merge({"t": ChangeSet(make_batch(1), make_batch(1))})
    assert count_scanned_rows(target._places("t", make_batch(900, 910))) == 0

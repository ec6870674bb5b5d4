import hashlib
import io
import zipfile

import pytest
from pyspark.sql.functions import spark_partition_id

from scorebook.operators.links import page_links
from scorebook.plans import acquire
from scorebook.sources.archives import StagedMembers, summarize_archives, unpack
from scorebook.sources.documents import read_members
from scorebook.sources.tables import write_table
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_dicts,
    make_download,
    create_df,
    timestamp_at_hour,
    make_page,
    crash_after,
    read_stored_rows,
    to_tuples,
    make_zip,
)


def extract_links(spark, html):
    return to_tuples(
        page_links(create_df(spark, "index_pages", [make_page(1, html)])),
        "anchor_text",
        "href",
    )


def test_links_match_reference_html_parser(spark, data_dir):
    assert_same_rows(
        acquire.extract_links(spark, data_dir), brute_force.links(data_dir)
    )


def test_extracts_links_from_edge_case_markup(spark):
    html = """
        <abbr href="/no">x</abbr><!-- <a href="/no">x</a> --><img alt="<a href='/no'>">
        <SCRIPT>s = "<!--"; t = '<a href="/no">x</a>'</SCRIPT>
        <A title='a > b href="/no"' data-href="/no" HREF = '/one'>&nbsp;<b>1</b> &lt;i&gt;</A >
        <a href=two.zip?a=1&amp;b=2&copy=3 rel=x>it&#39;s<!-- </a> --> 2</a>
        <a name="three">3</a><a href>4</a><a\nhref="">5</a><a hreflang=en href="#six"></a>
    """
    assert extract_links(spark, html) == [
        ("1 <i>", "https://example.org/one"),
        ("it's 2", "https://example.org/m/two.zip?a=1&b=2&copy=3"),
        ("3", None),
        ("4", "https://example.org/m/"),
        ("5", "https://example.org/m/"),
        ("", "https://example.org/m/#six"),
    ]


def test_handles_large_and_malformed_markup(spark):
    html = (
        f"<a {'x=1 ' * 50_000} href='/a'>{'y ' * 200_000}</a><a href='http://['>z"
        + "<a " * 9999
    )
    assert [href for _, href in extract_links(spark, html)][:2] == [
        "https://example.org/a",
        "http://[",
    ]


def test_selects_last_link_per_file_name(spark, data_dir):
    wanted_names = brute_force.names(data_dir, "wanted_archives")
    expected = [
        (name, *links[-1], len(links), name in wanted_names)
        for name, links in brute_force.collect_download_links(data_dir).items()
    ]
    assert_same_rows(acquire.select_download_links(spark, data_dir), expected)


def test_expands_every_downloaded_archive(spark, data_dir, out_dir):
    expected = []
    for archive in read_stored_rows(data_dir, "match_archives"):
        files = brute_force.unzip_download(archive)
        archive_id = archive["archive_id"]
        if files is None:
            expected.append((archive_id, 0, False, None, None, None))
        for member_number, (path, content) in enumerate(files or [], start=1):
            digest = hashlib.sha256(content).hexdigest()
            expected.append(
                (archive_id, member_number, True, path, len(content), digest)
            )
    assert_same_rows(acquire.expand_archives(spark, data_dir, out_dir), expected)
    invalid_ids = {
        row["archive_id"] for row in read_stored_rows(out_dir, "invalid_archives")
    }
    assert invalid_ids == {row[0] for row in expected if not row[2]} != set()


@pytest.mark.parametrize("part_bytes", [1, 1_000_000])
def test_corrupt_member_invalidates_only_its_archive(spark, part_bytes):
    valid_zip = make_zip({"1.json": b"first", "2.json": b"second"}, zipfile.ZIP_STORED)
    # Deliberately corrupt one member of the first archive.
    archives = [
        make_download(1, "a.zip", valid_zip.replace(b"second", b"sec0nd")),
        make_download(2, "b", valid_zip),
    ]
    unpacked_df = unpack(create_df(spark, "match_archives", archives), part_bytes)
    assert sorted(
        to_tuples(unpacked_df, "archive_id", "member_number", "source_path", "content")
    ) == [
        (1, 0, None, None),
        (2, 0, None, None),
        (2, 1, "b/1.json", b"first"),
        (2, 2, "b/2.json", b"second"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_large_archive_is_unpacked_across_multiple_partitions(spark):
    compression_methods = [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ]
    buffer = io.BytesIO(b"bytes before the first member")
    with zipfile.ZipFile(buffer, "a") as archive:
        for number in range(200):
            archive.mkdir(f"é{number}")
            archive.writestr(
                f"é{number}/m.json",
                b"%d" % number * number,
                compression_methods[number % 4],
            )
        archive.writestr("inner.zip", make_zip({"1.json": {}}))
        # Members are numbered in central directory order, which may differ from byte offset order.
        archive.filelist.reverse()
    large_archive = make_download(1, "all.zip", buffer.getvalue())

    members_df = unpack(
        create_df(spark, "match_archives", [large_archive]), part_bytes=1000
    ).dropna(subset="source_path")
    expected = [
        (number, *file)
        for number, file in enumerate(
            brute_force.unzip_download(large_archive), start=1
        )
    ]
    assert (
        sorted(to_tuples(members_df, "member_number", "source_path", "content"))
        == expected
    )
    assert (
        max(
            size
            for _, size in to_tuples(members_df.groupBy(spark_partition_id()).count())
        )
        < 100
    )


def test_members_larger_than_chunk_size_round_trip(spark, out_dir):
    files = {
        "1.json": b"{}",
        "big.json": bytes(range(256)) * 4,
        "even.txt": b"x" * 200,
        "none": b"",
    }
    archives_df = create_df(spark, "match_archives", [make_download(1, "a.zip", files)])
    stored_df = write_table(
        unpack(archives_df, chunk_bytes=100), out_dir, "archive_members"
    )
    assert to_tuples(
        summarize_archives(stored_df),
        "error",
        "members",
        "json_members",
        "member_bytes",
    ) == [(None, 4, 2, 1226)]
    rows = sorted(to_dicts(stored_df), key=lambda row: row["chunk"] or 0)
    for name, content in files.items():
        chunks = [row for row in rows if row["source_path"] == f"a/{name}"]
        assert b"".join(row["content"] for row in chunks) == content
        assert all(len(row["content"]) <= 100 for row in chunks)
        assert to_tuples(chunks[-1:], "size_bytes", "sha256") == [
            (len(content), hashlib.sha256(content).hexdigest())
        ]
    documents = dict(to_tuples(read_members(spark, out_dir), "source_path", "content"))
    assert len(documents) == 4 and documents["a/big.json"] == files["big.json"]


def test_empty_and_underscore_prefixed_zip_files_are_not_skipped(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(b"")
    (tmp_path / "_b.zip").write_bytes(make_zip({"1.json": {}}))
    expanded_df = acquire.expand_archives(spark, str(tmp_path))
    assert sorted(to_tuples(expanded_df, "valid", "source_path")) == [
        (False, None),
        (True, "_b/1.json"),
    ]


def test_pending_archives_are_unpacked_and_recorded(spark, data_dir, out_dir):
    pending = brute_force.find_pending_downloads(data_dir)
    downloads = brute_force.get_latest_downloads(data_dir)
    expected, members = [], []
    for name, href in pending.items():
        archive = downloads.get(name)
        files = archive and brute_force.unzip_download(archive)
        status = (
            "missing" if archive is None else "invalid" if files is None else "unpacked"
        )
        files = files or []
        num_json_members = sum(path.endswith(".json") for path, _ in files)
        stats = len(files), num_json_members, sum(len(content) for _, content in files)
        expected.append((name, href, archive and archive["archive_id"], status, *stats))
        members += files

    assert_same_rows(acquire.acquire_archives(spark, data_dir, out_dir), expected)
    assert dict(to_tuples(read_stored_rows(out_dir, "manifest"))) == pending
    stored_rows = to_tuples(
        read_stored_rows(out_dir, "archive_members"), "source_path", "content"
    )
    assert sorted(row for row in stored_rows if row[0]) == sorted(members) != []
    unpacked_names = {row[0] for row in expected if row[3] == "unpacked"}
    initial_ledger_names = brute_force.names(data_dir, "fetch_ledger")
    assert (
        brute_force.names(out_dir, "fetch_ledger")
        == initial_ledger_names | unpacked_names
    )


def test_resumes_after_crash_and_retries_invalid_archive_after_redownload(
    spark, tables, out_dir, monkeypatch
):
    names = ["a.zip", "b.zip", "c.zip", "d.zip", "e.zip"]
    base_tables = {
        "index_pages": [
            make_page(1, "".join(f"<a href={name}>JSON</a>" for name in names))
        ],
        "wanted_archives": [{"file_name": name} for name in names],
        "fetch_ledger": [{"file_name": "e.zip", "finished_at": timestamp_at_hour(0)}],
    }
    archives = [
        make_download(1, "a.zip", {"1.json": {}}),
        make_download(2, "b.zip", {}),
        make_download(3, "c.zip", b"not a ZIP file"),
    ]
    input_dir = tables(**base_tables, match_archives=archives)
    crash_after(monkeypatch, StagedMembers, "commit", calls=1)
    with pytest.raises(SimulatedCrash):
        acquire.acquire_archives(spark, input_dir, out_dir, archives_per_commit=1)
    resumed_df = acquire.acquire_archives(spark, input_dir, out_dir)
    assert dict(to_tuples(resumed_df, "file_name", "status")) == {
        "a.zip": "unpacked",
        "b.zip": "unpacked",
        "c.zip": "invalid",
        "d.zip": "missing",
    }

    refetched = [
        make_download(4, "c.zip", {"3.json": {}}, 1),
        make_download(5, "a.zip", {"5.json": {}}, 1),
    ]
    acquire.acquire_archives(
        spark, tables(**base_tables, match_archives=archives + refetched), out_dir
    )
    stored_rows = to_tuples(
        read_stored_rows(out_dir, "archive_members"),
        "batch",
        "archive_id",
        "member_number",
    )
    assert sorted(stored_rows) == [
        (0, 1, 0),
        (0, 1, 1),
        (1, 2, 0),
        (1, 3, 0),
        (2, 4, 0),
        (2, 4, 1),
    ]
    ledger_names = [
        row["file_name"] for row in read_stored_rows(out_dir, "fetch_ledger")
    ]
    assert sorted(ledger_names) == ["a.zip", "b.zip", "c.zip", "e.zip"]

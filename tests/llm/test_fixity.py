"""Tests for WARC fixity checks. All archives and their corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import fixity, warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples

DATE = "2025-01-01T00:00:00Z"
RECORDS = [
    warc.build_resource_record(
        str(n), f"http://example.org/{n}", DATE, generate_prose(n, 40).encode()
    )
    for n in range(40)
]
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
PLAIN = b"".join(RECORDS)
PACKED = b"".join(MEMBERS)
REPLICAS = ["a", "b", "c"]


def offset(parts, index):
    return sum(map(len, parts[:index]))


def flip_bit(content, position):
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def forest_of(spark, rows):
    archives_df = spark.createDataFrame(
        rows, "replica string, archive string, content binary"
    )
    return fixity.build_merkle_forest(
        with_conflicting_columns(archives_df, "digest", "position"), 2048, fan_out=1024
    )


@settings(deadline=None)
@given(st.sampled_from([RECORDS, MEMBERS]), st.integers(0, 39), st.integers(0, 300))
def test_scan_isolates_corruption_to_one_record_and_covers_all_bytes(
    parts, index, position
):
    content = flip_bit(b"".join(parts), offset(parts, index) + position)
    records = list(warc.scan_records(content))
    assert [(r.offset, r.length) for r in records] == [
        (offset(parts, n), len(p)) for n, p in enumerate(parts)
    ]
    assert all(record.intact for n, record in enumerate(records) if n != index)


@settings(deadline=None)
@given(st.sampled_from([PLAIN, PACKED]), st.integers(0, 9000), st.integers(12, 700))
def test_records_and_digests_are_independent_of_read_size(
    content, position, read_bytes
):
    content = flip_bit(content, position)[:-5]
    expected = list(warc.scan_records(content))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "_READ_BYTES", read_bytes)
        assert list(warc.scan_records(io.BytesIO(content))) == expected
    for record in expected:
        record_bytes = content[record.offset :][: record.length]
        assert record.digest == hashlib.sha256(record_bytes).hexdigest()


def test_scans_large_record_with_bounded_memory():
    record = warc.build_resource_record(
        "1", "http://example.org/", DATE, bytes(32 << 20)
    )
    for content in (record, gzip.compress(record, 1)):
        tracemalloc.start()
        actual = [scanned[:3] for scanned in warc.scan_records(content)]
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert actual == [(0, len(content), True)] and peak_bytes < 1 << 20


def test_locates_corruption_beyond_2gb_offset(spark, tmp_path):
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**31
    hole_bytes = 2**31
    for replica, last_member in (("a", MEMBERS[0]), ("b", flip_bit(MEMBERS[0], 99))):
        (tmp_path / replica).mkdir()
        # Write a sparse file so the first record's block uses no disk space.
        with open(tmp_path / replica / "x.warc", "wb") as file:
            file.write(header)
            file.seek(hole_bytes, io.SEEK_CUR)
            file.write(b"\r\n\r\n" + last_member)
    archives_df = warc.read_replicas(
        spark, {name: f"{tmp_path}/{name}" for name in "ab"}
    )
    forest = fixity.build_merkle_forest(archives_df, fan_out=1 << 15)
    assert forest.roots.count() == 2
    findings = to_tuples(
        fixity.audit_replicas(forest, ["a", "b"]), "replica", "offset", "finding"
    )
    assert findings == [("b", len(header) + hole_bytes + 4, "corrupt")]


def test_verifies_third_party_records_against_their_block_digest():
    digest = base64.b32encode(hashlib.sha1(b"WARC/1.0\r\n").digest())
    template = (
        b"WARC/1.0\r\ncontent-length:10\r\nWARC-Block-Digest: sha1:%b\r\n\r\n%b\r\n\r\n"
    )
    content = template % (digest, b"WARC/1.0\r\n") + template % (digest, b"0123456789")
    assert [record.intact for record in warc.scan_records(content)] == [True, False]


def test_packs_pages_into_gzip_readable_archives(spark):
    rows = [(None, None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "http://é\r\nX: y", "again")
    ] * 2
    archives = to_tuples(
        warc.pack_archives(table(spark, "pages", rows), DATE, 500), "content"
    )
    blocks = [
        gzip.decompress(content[record.offset :][: record.length]).partition(
            b"\r\n\r\n"
        )[2][:-4]
        for (content,) in archives
        for record in warc.scan_records(content)
        if record.intact
    ]
    assert len(archives) > 3 and sorted(blocks) == sorted(
        (row[2] or "").encode() for row in rows
    )


def test_archives_are_independent_of_partitioning(spark):
    pages_df = table(
        spark,
        "pages",
        [(n, f"http://example.org/{n}", generate_prose(n)) for n in range(150)],
    )
    few_partitions_df, many_partitions_df = (
        warc.pack_archives(pages_df.repartition(count), DATE, 2000) for count in (4, 16)
    )
    assert_same_rows(few_partitions_df, to_tuples(many_partitions_df))


def test_scans_record_with_very_long_header():
    record = warc.build_resource_record(
        "1", f"http://example.org/{'a' * (5 << 20)}", DATE, b"page"
    )
    for content in (record, gzip.compress(record)):
        assert [scanned[:3] for scanned in warc.scan_records(content)] == [
            (0, len(content), True)
        ]


def test_verifies_every_record_in_a_gzip_member():
    def scan_member(content):
        (record,) = warc.scan_records(gzip.compress(content))
        return record.intact, record.target_uri

    assert scan_member(PLAIN) == (True, "http://example.org/0")
    assert scan_member(flip_bit(PLAIN, offset(RECORDS, 4) - 9)) == (
        False,
        "http://example.org/3",
    )
    assert (
        scan_member(PLAIN[:-9])
        == scan_member(flip_bit(PLAIN, offset(RECORDS, 4)))
        == (False, None)
    )


def test_audits_underscore_prefixed_hidden_and_empty_files(spark, tmp_path):
    corrupted = flip_bit(RECORDS[0], len(RECORDS[0]) - 9)
    for name, content in {
        "_y": corrupted,
        "_late/x": corrupted,
        ".z": corrupted,
        "empty": b"",
    }.items():
        for replica, replica_content in (("a", RECORDS[0]), ("b", content)):
            (tmp_path / replica / name).parent.mkdir(exist_ok=True)
            (tmp_path / replica / f"{name}.warc").write_bytes(replica_content)
    archives_df = warc.read_replicas(
        spark, {name: f"{tmp_path}/{name}" for name in "ab"}
    )
    findings_df = fixity.audit_replicas(
        fixity.build_merkle_forest(archives_df, 1 << 31), ["a", "b"]
    )
    assert sorted(to_tuples(findings_df, "archive", "replica", "finding")) == [
        (f"{name}.warc", "b", "corrupt") for name in (".z", "_late/x", "_y", "empty")
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_reports_offset_and_replica_for_each_corruption_type(spark):
    altered_record = warc.build_resource_record(
        "x", "http://example.org/5", DATE, generate_prose(5, 40).encode()
    )
    contents_by_archive = {
        "same": (PACKED, PACKED, PACKED),
        "rot": (PACKED, flip_bit(PACKED, offset(MEMBERS, 17) + 99), PACKED),
        "shared rot": (*[flip_bit(PLAIN, offset(RECORDS, 4) - 9)] * 2, PLAIN),
        "cut": (PACKED, PACKED, PACKED[: offset(MEMBERS, 38) + 20]),
        "forged": (PLAIN.replace(RECORDS[5], altered_record), PLAIN, PLAIN),
        "tie": (RECORDS[5], altered_record),
        None: (MEMBERS[0], MEMBERS[0], None),
    }
    rows = [
        (r, name, content)
        for name, contents in contents_by_archive.items()
        for r, content in zip(REPLICAS, contents)
    ]
    findings_df = fixity.audit_replicas(
        forest_of(spark, [*rows, *rows[:5], (None, "rot", b"")]), REPLICAS
    )
    assert_same_rows(
        to_tuples(
            findings_df,
            "archive",
            "replica",
            "offset",
            "finding",
            "repair_from",
            "target_uri",
        ),
        [
            (
                archive,
                replica,
                offset(parts, index),
                finding,
                repair_from,
                f"http://example.org/{page}",
            )
            for archive, replica, parts, index, finding, repair_from, page in [
                ("rot", "b", MEMBERS, 17, "corrupt", "a", 17),
                ("shared rot", "a", RECORDS, 3, "corrupt", "c", 3),
                ("shared rot", "b", RECORDS, 3, "corrupt", "c", 3),
                ("cut", "c", MEMBERS, 38, "corrupt", "a", 38),
                ("cut", "c", MEMBERS, 39, "missing", "a", 39),
                ("forged", "a", RECORDS, 5, "altered", "b", 5),
                ("tie", "b", RECORDS, 0, "altered", "a", 5),
                ("tie", "c", RECORDS, 0, "missing", "a", 5),
                ("", "c", MEMBERS, 0, "corrupt", "a", 0),
            ]
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_inserted_or_deleted_bytes_flag_one_record_and_mark_the_rest_shifted(spark):
    insert_offset = offset(MEMBERS, 10) + 50
    duplicate = MEMBERS[1]
    with_duplicates = [MEMBERS[0], duplicate, MEMBERS[2], duplicate]
    contents_by_archive = {
        "added": (
            PACKED[:insert_offset] + b"noise" + PACKED[insert_offset:],
            PACKED,
            PACKED,
        ),
        "lost": (PACKED, PACKED.replace(MEMBERS[20], b""), PACKED),
        "swapped": (PACKED, PACKED, b"".join([MEMBERS[1], MEMBERS[0], *MEMBERS[2:]])),
        "lost twin": (
            *[b"".join(with_duplicates)] * 2,
            b"".join(with_duplicates).replace(duplicate, b"", 1),
        ),
    }
    rows = [
        (r, name, content)
        for name, contents in contents_by_archive.items()
        for r, content in zip(REPLICAS, contents)
    ]
    findings_df = fixity.audit_replicas(forest_of(spark, rows), REPLICAS)
    sizes = [len(member) for member in MEMBERS]
    assert_same_rows(
        to_tuples(
            findings_df, "archive", "replica", "offset", "length", "finding", "shift"
        ),
        [
            ("added", "a", offset(MEMBERS, 10), sizes[10], "corrupt", None),
            ("added", "a", offset(MEMBERS, 11), sum(sizes[11:]), "shifted", 5),
            ("lost", "b", offset(MEMBERS, 20), sizes[20], "missing", None),
            ("lost", "b", offset(MEMBERS, 21), sum(sizes[21:]), "shifted", -sizes[20]),
            ("swapped", "c", 0, sizes[0], "shifted", sizes[1]),
            ("swapped", "c", sizes[0], sizes[1], "shifted", -sizes[0]),
            ("lost twin", "c", offset(with_duplicates, 1), sizes[1], "missing", None),
            (
                "lost twin",
                "c",
                offset(with_duplicates, 2),
                sizes[2],
                "shifted",
                -sizes[1],
            ),
            ("lost twin", "c", offset(with_duplicates, 3), sizes[1], "missing", None),
        ],
    )


def test_traverses_only_the_mismatched_merkle_branch_for_replica_directories(
    spark, tmp_path
):
    corrupt_offset = offset(MEMBERS, 30)
    for replica, content in (
        ("a", PACKED),
        ("b", flip_bit(PACKED, corrupt_offset + 50)),
    ):
        (tmp_path / f"copy {replica}" / "2025").mkdir(parents=True)
        (tmp_path / f"copy {replica}" / "2025" / "x.warc.gz").write_bytes(content)
        (tmp_path / f"copy {replica}" / "y.warc").write_bytes(PLAIN)
    archives_df = warc.read_replicas(
        spark, {name: f"{tmp_path}/copy {name}" for name in "ab"}
    )
    forest = fixity.build_merkle_forest(archives_df, range_bytes=2048, fan_out=1024)
    roots = {row[:2]: row[2] for row in to_tuples(forest.roots)}
    assert roots["a", "y.warc"] == roots["b", "y.warc"]
    assert roots["a", "2025/x.warc.gz"] != roots["b", "2025/x.warc.gz"]
    suspect_leaves = to_tuples(
        fixity.find_suspect_leaves(forest, ["a", "b"]), "archive", "position"
    )
    assert {(name, position // 2048) for name, position in suspect_leaves} == {
        ("2025/x.warc.gz", corrupt_offset // 2048)
    }


def test_empty_input_returns_no_findings(spark):
    assert to_tuples(fixity.audit_replicas(forest_of(spark, []), REPLICAS)) == []

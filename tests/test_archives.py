"""Tests for reading ZIP files by byte range. All corrupt inputs are synthetic."""

import io
import os
import random
import struct
import zipfile
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.plans.acquire import unpack_archive_folder
from scorebook.sources import file_access, zip_parts
from scorebook.sources.archives import StagedMembers, list_archives, unpacking
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_after,
    read_stored_rows,
    to_tuples,
    make_zip,
)

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]
PART_FIELDS = dict.fromkeys((*zip_parts.ORIGIN_COLUMNS, "location", "content", "error"))


def random_bytes(seed, size=1000):
    return random.Random(seed).randbytes(size)


def split_into_parts(source, part_bytes):
    source_fields = (
        {"location": source.as_uri()}
        if isinstance(source, Path)
        else {"content": source}
    )
    parts = zip_parts.cut([{**PART_FIELDS, "stem": "a", **source_fields}], part_bytes)
    return [{**PART_FIELDS, **part} for part in parts]


def read_in_parts(source, part_bytes=200):
    """Read a ZIP path or bytes in parts and return its members in order, or None if corrupt."""
    rows = list(
        zip_parts.inflate(split_into_parts(source, part_bytes), chunk_bytes=1 << 20)
    )
    if any(row.get("error") for row in rows):
        return None
    assert [row["member_number"] for row in rows] == [*range(1, len(rows)), 0]
    return [
        (row["source_path"].removeprefix("a/"), row["content"]) for row in rows[:-1]
    ]


def read_with_zipfile(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (e.filename, archive.read(e)) for e in archive.infolist() if not e.is_dir()
        ]
    except Exception:
        return None


def make_zip_with_bad_checksum(members, corrupt_member):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in members.items():
            archive.writestr(member, content)
        archive.getinfo(corrupt_member).CRC ^= 1
    return buffer.getvalue()


@pytest.fixture(scope="module")
def zip_path(tmp_path_factory):
    return tmp_path_factory.mktemp("one archive") / "a 100%.zip"


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("aé/ ", min_size=1, max_size=5),
        st.tuples(st.binary(), st.sampled_from(COMPRESSION_METHODS)),
    ),
    st.binary(max_size=40),
    st.booleans(),
    st.randoms(),
)
def test_archive_members_round_trip(zip_path, members, padding, use_zip64, rng):
    buffer = io.BytesIO()
    with pytest.MonkeyPatch.context() as patch:
        # Force the writer to emit ZIP64 records, normally used for files over 4 GB.
        patch.setattr(zipfile, "ZIP64_LIMIT", -1 if use_zip64 else zipfile.ZIP64_LIMIT)
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.comment = padding
            for name, (content, method) in members.items():
                archive.writestr(name, content, method)
            rng.shuffle(archive.filelist)
    content = padding + buffer.getvalue()
    expected = [
        (e.filename, members[e.filename][0]) for e in archive.filelist if not e.is_dir()
    ]
    zip_path.write_bytes(content)
    assert read_in_parts(content) == read_in_parts(zip_path) == expected


@pytest.mark.parametrize("method", COMPRESSION_METHODS[:3])
def test_bit_flips_and_truncation_never_return_wrong_content(zip_path, method):
    members = {f"{number}.json": b"content %d " % number * 5 for number in range(3)}
    valid_zip = make_zip(members, method)
    for offset in range(len(valid_zip)):
        assert read_in_parts(valid_zip[:offset]) is None
        flipped = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 1])
            + valid_zip[offset + 1 :]
        )
        zip_path.write_bytes(flipped)
        actual = read_in_parts(flipped, part_bytes=1)
        assert actual == read_in_parts(zip_path)
        assert actual in (None, list(members.items()))
        assert actual is None or read_with_zipfile(flipped) is not None


def test_reads_archive_with_zip64_member_count():
    content = make_zip(dict.fromkeys(map(str, range(66_000)), b""), zipfile.ZIP_STORED)
    assert read_in_parts(content, 1 << 20) == [
        (str(number), b"") for number in range(66_000)
    ]


def test_uses_name_from_unicode_path_extra_field():
    entry = zipfile.ZipInfo("e.json")
    entry.extra = (
        struct.pack("<HHBI", 0x7075, 12, 1, zlib.crc32(b"e.json")) + "é.json".encode()
    )
    assert read_in_parts(make_zip({entry: b"{}"})) == [("é.json", b"{}")]


def test_rejects_overlapping_members():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("1.json", random_bytes(1))
        archive.filelist *= 50
    assert read_in_parts(buffer.getvalue()) is None


def test_tasks_read_only_their_byte_range_and_inflate_each_member_once(
    zip_path, monkeypatch
):
    zip_path.write_bytes(
        make_zip({f"{n}.json": random_bytes(n, 50_000) for n in range(100)})
    )
    read_sizes, inflated_names = [], []
    original_readinto = file_access._ByteRangeReader.readinto
    original_inflating = zip_parts.inflating

    def spy_readinto(file, buffer):
        read_sizes.append(original_readinto(file, buffer))
        return read_sizes[-1]

    def spy_inflating(file, entry):
        inflated_names.append(entry.name)
        return original_inflating(file, entry)

    monkeypatch.setattr(file_access, "_BUFFER_BYTES", 4096)
    monkeypatch.setattr(file_access._ByteRangeReader, "readinto", spy_readinto)
    monkeypatch.setattr(zip_parts, "inflating", spy_inflating)
    *parts, _ = split_into_parts(zip_path, part_bytes=500_000)
    assert len(parts) == 10 and sum(read_sizes) < 100_000 and not inflated_names
    for part in parts:
        read_sizes.clear()
        assert len(list(zip_parts.inflate([part], 1 << 20))) == 10
        assert len(part["content"]) < 1000 and sum(read_sizes) < 520_000
    assert inflated_names == [f"{number}.json" for number in range(100)]


def test_read_failure_raises_instead_of_marking_archive_invalid(zip_path, monkeypatch):
    zip_path.write_bytes(make_zip({"1.json": {}}))
    parts = split_into_parts(zip_path, 100)
    original_init = file_access._ByteRangeReader.__init__

    def init_and_close_file(reader, file):
        original_init(reader, file)
        file.close()

    monkeypatch.setattr(file_access._ByteRangeReader, "__init__", init_and_close_file)
    with pytest.raises(file_access.StorageError):
        split_into_parts(zip_path, 100)
    with pytest.raises(file_access.StorageError):
        list(zip_parts.inflate(parts, 100))


def test_splits_archive_across_tasks_and_rewrites_only_files_with_errors(
    spark, tmp_path, out_dir
):
    members = {f"{number}.json": random_bytes(number) for number in range(90)}
    (tmp_path / "large.zip").write_bytes(make_zip(members))
    (tmp_path / "bad.zip").write_bytes(
        make_zip_with_bad_checksum({"1": b"1", "2": b"2"}, "2")
    )
    with unpacking(
        list_archives(spark, str(tmp_path)), out_dir, part_bytes=5000
    ) as staged:
        staged_files = {Path(file).name for file in staged.rows.inputFiles()}
        row_counts = to_tuples(
            staged.rows.groupBy("_metadata.file_name").count(), "count"
        )
        stored_df = staged.commit(f"{out_dir}/members")
    assert len(row_counts) == 3 and max(row_counts) < (45,)
    assert (
        1
        <= len(staged_files & {Path(file).name for file in stored_df.inputFiles()})
        < 3
    )
    assert_same_rows(
        stored_df.selectExpr(
            "file_name", "source_path", "content", "error LIKE '%CRC%'"
        ),
        [
            *(
                ("large.zip", f"large/{name}", content, None)
                for name, content in members.items()
            ),
            ("large.zip", None, None, None),
            ("bad.zip", None, None, True),
        ],
    )
    assert os.listdir(out_dir) == ["members"]
    assert stored_df.filter(stored_df.content == members["7.json"]).count() == 1
    assert stored_df.filter(stored_df.content.isNotNull()).count() == 90
    assert stored_df.filter(stored_df.content.isNull()).count() == 2


def test_unpacks_each_archive_in_folder_atomically(spark, tmp_path, out_dir):
    members = {"m/1.json": b"{}", "m/same.json": b"{}", "m/": b"", "é empty": b""}
    large_zip = make_zip({f"{n}.json": b"" for n in range(10_050)})
    corrupt_offset = large_zip.rindex(b"PK\x01\x02")
    archives = {
        "a+b c%20.zip": make_zip(members),
        "deep/.hidden.v2.zip": make_zip(members),
        "none.zip": make_zip({}),
        "empty.zip": b"",
        "checksum.zip": make_zip_with_bad_checksum(members, "m/same.json"),
        "directory.zip": large_zip[:corrupt_offset]
        + b"?"
        + large_zip[corrupt_offset + 1 :],
        "notes.txt": b"no archive",
    }
    for name, content in archives.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    expected_members = [
        (f"{stem}.zip", f"{stem}/{name}", content)
        for stem in ("a+b c%20", ".hidden.v2")
        for name, content in members.items()
        if name != "m/"
    ]
    invalid = ["checksum.zip", "directory.zip", "empty.zip"]
    assert_same_rows(
        unpack_archive_folder(spark, str(tmp_path / "in"), out_dir),
        [
            *(
                (*names, True, len(data), sha256(data).hexdigest())
                for *names, data in expected_members
            ),
            *((name, None, False, None, None) for name in invalid),
        ],
    )
    stored = to_tuples(
        read_stored_rows(out_dir, "archive_members"),
        "file_name",
        "source_path",
        "content",
    )
    assert_same_rows([row for row in stored if row[1]], expected_members)
    assert (
        sorted(
            row["file_name"] for row in read_stored_rows(out_dir, "invalid_archives")
        )
        == invalid
    )


def test_resumed_run_skips_committed_archives(spark, tmp_path, out_dir, monkeypatch):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for number in (1, 2, 3):
        (input_dir / f"{number}.zip").write_bytes(
            make_zip({"m": random_bytes(number, 1000 * number)})
        )
    crash_after(monkeypatch, StagedMembers, "commit", calls=2)
    with pytest.raises(SimulatedCrash):
        unpack_archive_folder(spark, str(input_dir), out_dir, commit_bytes=1000)

    # Corrupt the committed archives, keeping size and mtime, so a re-read would mark them invalid.
    for path in (input_dir / "1.zip", input_dir / "2.zip"):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    resumed_df = unpack_archive_folder(spark, str(input_dir), out_dir)
    assert sorted(to_tuples(resumed_df, "source_path", "size_bytes")) == [
        ("1/m", 1000),
        ("2/m", 2000),
        ("3/m", 3000),
    ]
    stored = set(
        to_tuples(read_stored_rows(out_dir, "archive_members"), "batch", "file_name")
    )
    assert stored == {(0, "1.zip"), (1, "2.zip"), (2, "3.zip")}

    (input_dir / "3.zip").write_bytes(make_zip({"new": b""}))
    replaced_df = unpack_archive_folder(spark, str(input_dir), out_dir)
    assert sorted(to_tuples(replaced_df, "source_path")) == [
        ("1/m",),
        ("2/m",),
        ("3/new",),
    ]

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_dicts, read_stored_rows, to_tuples


def dense_differencing(lengths, num_bins):
    """Return the non-zero bin loads from a dense reference implementation of Karmarkar-Karp."""
    partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return [load for load in partitions[0] if load]


def sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    return list(sizes.values())


@pytest.mark.parametrize("count", [1, 2, 3, 7, 60])
def test_sparse_differencing_matches_dense_reference(count):
    for seed in range(20):
        lengths = random.Random(seed).sample(range(1, 10**12), 40)
        loads = sorted(
            load for load, _ in packing.partition_by_differencing(lengths, count)
        )
        assert loads == dense_differencing(lengths, count)


def test_window_count_increases_when_differencing_overflows():
    # An optimal split fits two windows of 15, but differencing gives 16 and 14.
    assert len(packing.pack_lengths([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_lengths([8, 7, 6, 5, 4], 15)) == 3
    with pytest.raises(ValueError, match="longer"):
        packing.pack_lengths([17], 16)


@given(st.lists(st.integers(1, 64), max_size=80))
def test_each_item_is_packed_once_within_window_capacity(lengths):
    windows = packing.pack_lengths(lengths, 64)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 64 for window in windows)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_token_ids(spark, tokenizer_dir, vocabulary):
    path = f"{tokenizer_dir}/{vocabulary}"
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>x 's 1,234",
        *[generate_prose(1)] * 3,
        generate_prose(2, 3000),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "start", "ids"
    )
    pieces_df = with_conflicting_columns(
        packing.tokenize_into_pieces(documents_df, path, 2, 128),
        "offset",
        "sequence_id",
    )
    assignments = packing.assign_sequences(pieces_df, 128, pieces_per_group=50)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in to_dicts(packing.assemble_sequences(assignments, 70_000, 128))
    }
    assignments, ids_by_doc = to_dicts(assignments), defaultdict(list)
    for piece in sorted(assignments, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert ids_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    assert {len(ids) for ids in sequences.values()} == {128}
    padding = sum(ids.count(70_000) for ids in sequences.values())
    assert padding == 128 * len(sequences) - sum(sequence_sizes(assignments))


def assert_packed_whole(pieces, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    packed_counts = Counter()
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(to_tuples(pieces)):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert length > 0 and checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length]
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 4096 and np.mean(sizes) > 0.97 * 4096


def test_sample_is_fully_packed_with_little_padding(spark, sample_dir, tokenizer_dir):
    texts = to_tuples(read_stored_rows(sample_dir, "documents"), "doc_id", "text")
    assert_packed_whole(
        to_dicts(queries.packed_pieces(spark, sample_dir)), texts, tokenizer_dir
    )


def test_documents_over_half_sequence_length_are_split_to_reduce_padding(
    spark, tokenizer_dir
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["one", "two", "six"], k=2100)) for _ in range(80)]
    pieces = to_dicts(queries.build_packing_plan(create_documents_df(spark, texts)))
    assert_packed_whole(pieces, enumerate(texts), tokenizer_dir)
    assert sum(piece["length"] == piece["doc_tokens"] for piece in pieces) >= 40


@pytest.mark.parametrize(
    "sizes", [(1400, 1400), (2100, 2100), (1500, 3000), (4000, 4096), (1, 900)]
)
def test_padding_is_small_across_length_distributions(sizes):
    rng = random.Random(1)
    lengths = [rng.randint(*sizes) for _ in range(1500)]
    windows = packing.fill_windows(lengths, 4096)
    packed_counts = [0] * len(lengths)
    for item, start, length in sorted(part for window in windows for part in window):
        assert start == packed_counts[item] and length > 0
        packed_counts[item] += length
    assert packed_counts == lengths and sum(lengths) >= 0.98 * 4096 * len(windows)
    assert max(sum(part.length for part in window) for window in windows) <= 4096
    # Every window starts with the unsplit items that differencing assigned to it.
    windows_by_first_item = {
        items[0]: items for items in packing.pack_lengths(lengths, 4096)
    }
    for window in windows:
        initial_items = windows_by_first_item[window[0].item]
        assert window[: len(initial_items)] == [
            (item, 0, lengths[item]) for item in initial_items
        ]


def test_power_of_two_sequences_can_skip_padding(spark):
    rows = [(size, 0, size, bytes(4 * size)) for size in (1, 3, 4, 6)]
    assignments_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences_df = packing.assemble_sequences(
        assignments_df, 0, 8, keep_powers_of_two=True
    )
    assert {row[0]: len(row[1]) // 4 for row in to_tuples(sequences_df)} == {
        1: 1,
        3: 8,
        4: 4,
        6: 8,
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (7, ""), (7, "")]])
def test_handles_empty_input_and_null_or_duplicate_ids(spark, tokenizer_dir, rows):
    pieces = to_dicts(queries.build_packing_plan(table(spark, "documents", rows)))
    assert len(pieces) == sum(sequence_sizes(pieces)) == len(rows)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_id", [None, 7])
def test_duplicate_pieces_of_hot_key_are_spread_across_groups(spark, hot_id):
    rows = [(hot_id, 0, 9)] * 1000 + [(1000 + n, 0, 1 + n % 60) for n in range(2000)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    assignments = to_dicts(
        packing.assign_sequences(with_conflicting_columns(pieces_df, "count"), 64, 100)
    )

    def count_token_positions(parts):
        return Counter(
            (part[0], part[1] + offset) for part in parts for offset in range(part[2])
        )

    assert count_token_positions(to_tuples(assignments)) == count_token_positions(rows)
    assert max(sequence_sizes(assignments)) <= 64
    assert (
        max(Counter(piece["sequence_id"] % 30 for piece in assignments).values()) <= 200
    )

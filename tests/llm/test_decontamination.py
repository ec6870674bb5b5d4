import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import decontamination, queries, tiling
from scorebook.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows, to_tuples


def reference_tiles(item, text, min_length):
    """Compute greedy string tiling by brute force, repeatedly taking the longest unmarked match."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_length:
            return tiles
        item[i : i + n], text[j : j + n] = [-1] * n, [-2] * n
        tiles.append(best)


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


tokens = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, max_examples=200)
@given(tokens, tokens, st.integers(1, 5))
def test_tiling_matches_reference(item, text, min_length):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == reference_tiles(item, text, min_length)


def test_repeated_token_produces_single_tile():
    assert greedy_string_tiling(
        np.ones(300, np.uint64), np.ones(20_000, np.uint64), 4
    ) == [(0, 0, 300)]


def test_tiling_scales_to_a_billion_tied_matches():
    item = np.tile(np.array([1, 1, 1, 1, 2], np.uint64), 5_000)
    text = np.tile(np.array([1, 1, 1, 1, 3], np.uint64), 200_000)
    assert greedy_string_tiling(item, text, 4) == [
        (start, start, 4) for start in range(0, len(item), 5)
    ]


@settings(deadline=None, max_examples=200)
@given(tokens, tokens, st.integers(1, 5))
def test_hash_collisions_do_not_affect_tiling(item, text, min_length):
    # Force collisions: with a base of 1, all n-grams with the same token sum have the same hash.
    with mock.patch.multiple(tiling, _BASE=1, _INVERSE=1):
        actual = greedy_string_tiling(
            np.array(item, np.uint64), np.array(text, np.uint64), min_length
        )
    assert actual == reference_tiles(item, text, min_length)


@pytest.mark.parametrize(
    ("search", "doc_ids"),
    [
        (decontamination.benchmark_overlaps, [0, 1, 2]),
        (decontamination.drop_contaminated, [3]),
    ],
)
def test_broadcasts_one_benchmark_block_at_a_time(spark, monkeypatch, search, doc_ids):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    live_counts = []

    def spy_broadcast(block):
        broadcasts.append(original_broadcast(block))
        live_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    texts = [generate_prose(seed, 30) for seed in range(4)]
    benchmark_df = table(spark, "benchmark", enumerate(texts[:3]))
    result_df = search(create_documents_df(spark, texts), benchmark_df, block_chars=1)
    assert sorted(doc_id for (doc_id,) in to_tuples(result_df, "doc_id")) == doc_ids
    assert live_counts == [1, 1, 1]


@pytest.mark.parametrize("block_chars", [400, 10**6])
def test_overlaps_match_pairwise_reference(spark, block_chars):
    rng = random.Random(3)
    items = [generate_prose(100 + i, 24) for i in range(5)] + [None, "", "too short"]
    texts = [None, "", "too short"]
    for i in range(25):
        item_words = rng.choice(items[:5]).split()
        parts = [" ".join(item_words[start : start + 6]) for start in range(0, 24, 6)]
        texts.append(
            f" {generate_prose(i, 5)} ".join(
                rng.sample(parts, rng.randint(1, 4))
            ).upper()
        )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered = sum(
                tile[2]
                for tile in reference_tiles(split_words(item), split_words(text), 4)
            )
            if covered and 2 * covered >= len(split_words(item)):
                expected.append((doc_id, item_id, covered / len(split_words(item))))
    benchmark_df = table(spark, "benchmark", enumerate(items))
    overlaps_df = decontamination.benchmark_overlaps(
        create_documents_df(spark, texts), benchmark_df, block_chars=block_chars
    )
    assert_same_rows(overlaps_df.drop("tiles"), expected)
    assert 10 < len(expected) < 25


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    item = generate_prose(1, 30)
    contaminated_rows = [
        (20, f"{generate_prose(2, 30_000)} {item}"),
        (21, item),
        (21, item),
        (None, item),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [*enumerate(EDGE_CASE_TEXTS), *contaminated_rows]),
        "item_id",
        "coverage",
    )
    benchmark_df = with_conflicting_columns(
        table(spark, "benchmark", [(9, item), (5, item), (5, item)]), "doc_id"
    )
    expected_clean = [
        (doc_id, False, 0, 0.0, None) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    expected_contaminated = [
        (doc_id, True, 2, 1.0, 5) for doc_id, _ in contaminated_rows
    ]
    assert_same_rows(
        decontamination.detect_contamination(docs_df, benchmark_df),
        expected_clean + expected_contaminated,
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        to_tuples(docs_df)[: len(expected_clean)],
    )


@pytest.mark.parametrize("block_chars", [1, 10**6])
def test_keeps_clean_rows_that_share_an_id_with_contaminated_rows(spark, block_chars):
    items = [generate_prose(1, 30), generate_prose(2, 30)]
    clean_rows = [
        (None, generate_prose(3, 100_000)),
        (None, None),
        (1, generate_prose(4)),
    ]
    docs_df = table(
        spark, "documents", [*clean_rows, (None, items[0]), (1, items[1])]
    ).coalesce(1)
    benchmark_df = table(spark, "benchmark", enumerate(items))
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.usefixtures("like_a_cluster")
def test_drop_contaminated_does_not_shuffle(spark):
    benchmark_df = table(spark, "benchmark", [(1, generate_prose(1, 30))])
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, [generate_prose(2)]), benchmark_df
    )
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_detects_long_verbatim_match_regardless_of_item_length(spark):
    item_words = generate_prose(1, 200).split()
    docs_df = create_documents_df(
        spark, [" ".join(item_words[50 : 50 + length]) for length in (12, 13)]
    )
    result_df = decontamination.detect_contamination(
        docs_df, table(spark, "benchmark", [(1, " ".join(item_words))])
    )
    assert sorted(to_tuples(result_df, "doc_id", "coverage")) == [
        (0, 0.0),
        (1, 13 / 200),
    ]


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, ["a b c d"])
    empty_df = create_documents_df(spark, [])
    assert (
        decontamination.drop_contaminated(
            docs_df, table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert decontamination.detect_contamination(
        empty_df, table(spark, "benchmark", [(1, "a b c d")])
    ).isEmpty()


def test_detects_sample_contamination_without_false_positives(spark, sample_dir):
    items = [
        " ".join(split_words(row["text"]))
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(split_words(row["text"]))
        for row in read_stored_rows(sample_dir, "documents")
    }
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    is_contaminated = dict(
        to_tuples(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    assert is_contaminated.keys() == texts.keys() and any(is_contaminated.values())
    for doc_id, text in texts.items():
        assert (
            any(item in text for item in items)
            <= is_contaminated[doc_id]
            <= any(h in text for h in halves)
        )

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import near_duplicates, queries
from scorebook.llm.components import find_connected_components
from scorebook.llm.definitions import load_sql_definition
from scorebook.llm.minhash import ShingleSets, SimilarityConfig, prune_candidates
from scorebook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from scorebook.llm.rare_shingles import assign_candidate_groups
from scorebook.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    run_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples


def numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def reference_shingle_sets(texts):
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        yield {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_similar_pairs(shingle_sets):
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 85 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            yield a, b


def reference_clusters(texts, first_id=0):
    shingle_sets, labels = list(reference_shingle_sets(texts)), list(range(len(texts)))
    for a, b in reference_similar_pairs(shingle_sets):
        low, high = sorted((labels[a], labels[b]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return [
        (first_id + n, len(shingle_sets[n]), first_id + label, n == label)
        for n, label in enumerate(labels)
    ]


def generate_templated_pages(count):
    """Generate pages from one template, adding a near-duplicate for one page in twenty.

    Each base page has enough unique text to stay below the similarity threshold with the others.
    """
    pages = [
        f"{numbered_words(0, 120)} {numbered_words(0, 20, f'own{page}-')}"
        for page in range(count)
    ]
    return pages + [f"{page} more" for page in pages[::20]]


def test_required_matches_are_consistent_with_posterior():
    config = SimilarityConfig(0.8, miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for batch, min_matches in enumerate(config.required_matches(), start=1):
        assert (
            posterior_above_threshold(min_matches - 1, 32 * batch)
            < 1e-3 / 16
            <= posterior_above_threshold(min_matches, 32 * batch)
        )


@pytest.mark.parametrize(("shift", "survivors"), [(10, 300), (30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, survivors):
    config = SimilarityConfig(0.8)
    texts = [
        numbered_words(start, start + 94, f"p{pair}-")
        for pair in range(300)
        for start in (0, shift)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    signatures = config.signatures(shingle_sets)
    required_matches = config.required_matches()
    match_rate = np.mean(signatures[::2] == signatures[1::2])
    assert match_rate == pytest.approx((90 - shift) / (90 + shift), abs=0.01)
    band_keys = config.band_keys(shingle_sets)
    assert np.mean(band_keys[::2] == band_keys[1::2]) == pytest.approx(
        match_rate**5, abs=0.02
    )
    retained_candidates = [
        prune_candidates(signatures, i, np.array([i + 1]), required_matches)
        for i in range(0, 600, 2)
    ]
    assert sum(map(len, retained_candidates)) == survivors


def test_sample_clusters_match_all_pairs_comparison(spark, sample_dir):
    expected = to_tuples(run_sql(sample_dir, load_sql_definition("near_duplicates")))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_large_clusters_spanning_many_blocks_match_all_pairs_comparison(
    spark, tmp_path
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "ONE",
            "a b c d",
            "A  b\nc d",
            "a b c d e",
            "É",
            "é",
            generate_prose(7, 9000),
            generate_prose(7, 9001),
        ],
        # A pair exactly at the threshold (85 of 100 shingles), one just below, and a transitive chain.
        *[
            numbered_words(0, 104),
            numbered_words(0, 89),
            numbered_words(0, 104, "v"),
            numbered_words(0, 88, "v"),
        ],
        *(numbered_words(6 * step, 6 * step + 104, "chain") for step in range(20)),
        *[generate_prose(1)] * 60,
        *(apply_random_edits(generate_prose(2, 300), 1, rng) for _ in range(80)),
        *(
            apply_random_edits(generate_prose(3, 100), rng.randint(1, 3), rng)
            for _ in range(150)
        ),
    ]
    rng.shuffle(texts)
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts, start=-50))
    documents_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "leader", "kept", "component_id"
    )
    clusters_df = cluster_near_duplicates(
        documents_df, SimilarityConfig(0.85), block_bytes=50_000
    )
    actual = to_tuples(clusters_df)
    assert_same_rows(
        actual, to_tuples(run_sql(corpus_dir, load_sql_definition("near_duplicates")))
    )
    assert_same_rows(actual, reference_clusters(texts, first_id=-50))


def test_rows_sent_for_verification_scale_linearly_with_templated_pages(
    spark, monkeypatch
):
    original_confirmed_links = near_duplicates._confirmed_links
    row_counts = []

    def confirmed_links_spy(candidates_df, config):
        row_counts[-1] += candidates_df.count()
        return original_confirmed_links(candidates_df, config)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    for texts in (generate_templated_pages(200), generate_templated_pages(400)):
        row_counts.append(0)
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(0.85), 200_000
        )
        assert_same_rows(clusters_df, reference_clusters(texts))
    assert row_counts[1] < 2.3 * row_counts[0]


def test_similar_documents_always_share_a_candidate_group(spark):
    rng = random.Random(2)
    texts = [
        f"{numbered_words(rng.randint(0, 3), size, f'f{template_id}-')} {numbered_words(0, num_unique_words, f'{template_id}-{n}-')}"
        for template_id, size in enumerate([9, 21, 24, 38, 44, 64, 89, 104] * 12)
        for n, num_unique_words in enumerate(rng.choices(range(size // 5), k=3))
    ]
    texts += [
        numbered_words(0, 104),
        numbered_words(0, 89),
        numbered_words(0, 41, "v"),
        numbered_words(3, 44, "v"),
    ]
    group_by_doc_id = dict(
        to_tuples(
            assign_candidate_groups(
                create_documents_df(spark, texts), SimilarityConfig(0.85)
            )
        )
    )
    similar_pairs = list(reference_similar_pairs(list(reference_shingle_sets(texts))))
    assert len(similar_pairs) > 30 and all(
        group_by_doc_id[a] == group_by_doc_id[b] for a, b in similar_pairs
    )
    assert len(group_by_doc_id) < 0.7 * len(texts)


def test_copies_connected_only_through_the_original_need_no_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_words = numbered_words(0, 204).split()
    block_pair_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def block_pairs_spy(*args):
        block_pair_counts.append(original_block_pairs(*args).count())
        return original_block_pairs(*args)

    def make_variant(doc_id):
        edited_positions = rng.sample(range(204), 3) if doc_id != 77 else []
        return " ".join(
            f"own{doc_id}" if i in edited_positions else w
            for i, w in enumerate(original_words)
        )

    monkeypatch.setattr(near_duplicates, "_block_pairs", block_pairs_spy)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, map(make_variant, range(300))),
        SimilarityConfig(0.85),
        50_000,
    )
    assert to_tuples(clusters_df, "component_id") == [
        (0,)
    ] * 300 and block_pair_counts == [0]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first_text = numbered_words(0, 99)
    second_text = generate_prose(2)
    documents = [
        (3, first_text, "a"),
        (3, first_text, "a"),
        (4, f"{first_text} more"),
        (5, second_text),
        (6, None),
        (7, None),
    ]
    documents = with_conflicting_columns(
        table(
            spark, "documents", [*documents, (None, second_text), (None, second_text)]
        ),
        "row",
        "n",
        "kept",
    )
    input_rows = to_tuples(documents)
    assert_same_rows(drop_near_duplicates(documents), [input_rows[0], *input_rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(cluster_near_duplicates(create_documents_df(spark, []))) == []


@pytest.mark.usefixtures("like_a_cluster")
def test_components_spanning_tasks_are_labelled_with_min_node_id(spark):
    ids = random.Random(1).sample(range(1000), 300)
    edges = [*zip(ids[:199], ids[1:200]), *((ids[200], target) for target in ids[201:])]
    edges_df = spark.createDataFrame(edges, "source long, target long").repartition(5)
    expected = [
        (node, min(component))
        for component in (ids[:200], ids[200:])
        for node in component
    ]
    assert_same_rows(find_connected_components(edges_df, links_per_task=80), expected)

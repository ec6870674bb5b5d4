import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from scorebook.llm import quality, queries
from scorebook.llm.additive_model import BoostingConfig, fit_additive_model
from scorebook.llm.sampling import sample_by_id
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_repetition_counts,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_dicts, read_stored_rows, to_tuples

# Every third text is deliberately corrupted to serve as a low-quality example.
TEXTS = [
    generate_prose(n) if n % 3 else generate_prose(n).replace(" ", "### ")
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def held_out_accuracy(label_fn, config):
    values = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    model = fit_additive_model(
        values[:3000], label_fn(values[:3000]).astype(float), config
    )
    return model, np.mean(
        (model.probabilities(values[3000:]) > 0.5) == label_fn(values[3000:])
    )


def reference_features(text):
    words, num_duplicate_lines, num_words_in_repeated_bigrams = (
        reference_repetition_counts(text, width=2)
    )
    num_lines = max(sum(map(bool, text.split("\n"))), 1)

    def mean(metric_fn):
        return sum(map(metric_fn, words)) / max(len(words), 1)

    return {
        "words": len(words),
        "words_per_line": len(words) / num_lines,
        "word_length": mean(len),
        "short_words": mean(lambda word: len(word) <= 3),
        "words_seen_before": (len(words) - len(set(words))) / max(len(words), 1),
        "words_in_repeated_pairs": num_words_in_repeated_bigrams / max(len(words), 1),
        "duplicate_lines": num_duplicate_lines / num_lines,
        "words_with_symbols": mean(
            lambda word: not set(word).isdisjoint("#*$%&|<>{}\\^~=_")
        ),
        "words_with_digits": mean(lambda word: not set(word).isdisjoint("0123456789")),
        "words_without_letters": mean(lambda word: not any(map(str.isalpha, word))),
        "capitalised_words": mean(lambda word: word[0].isupper()),
        "upper_case_words": mean(
            lambda word: word[0].isupper() and word[1:2].isupper()
        ),
        "sentence_ends": mean(lambda word: word[-1] in ".?。"),
        "clause_ends": mean(lambda word: word[-1] in ",;:"),
        "exclamations": mean(lambda word: word[-1] == "!"),
    }


def reference_boosting(values, labels, terms, config):
    """Return fitted probabilities from an exhaustive split search on rows, without histograms."""
    rows = range(len(labels))
    num_positive = sum(labels)
    logits = [math.log((num_positive + 1) / (len(labels) - num_positive + 1))] * len(
        labels
    )

    def compute_leaf_stats(leaf):
        probabilities = [1 / (1 + math.exp(-logits[row])) for row in leaf]
        return sum(labels[leaf]) - sum(probabilities), 1 + sum(
            p * (1 - p) for p in probabilities
        )

    def find_best_split(leaf, term):
        def split_leaf(thresholds):
            sides = [tuple(values[row, term.features] > thresholds) for row in leaf]
            return [
                [row for row, row_side in zip(leaf, sides) if row_side == side]
                for side in set(sides)
            ]

        no_split_edge = [math.inf] if len(term.features) == 2 else []
        candidates = map(
            split_leaf, product(*([*edges, *no_split_edge] for edges in term.edges))
        )
        valid_splits = [
            split for split in candidates if no_split_edge or len(split) > 1
        ] or [[leaf]]
        return max(
            valid_splits,
            key=lambda split: sum(r * r / h for r, h in map(compute_leaf_stats, split)),
        )

    main_terms, pair_terms = (
        [term for term in terms if len(term.features) == n] for n in (1, 2)
    )
    for term in main_terms * config.cycles + pair_terms * config.pair_cycles:
        leaves = [list(rows)]
        for _ in range(config.depth if len(term.features) == 1 else 1):
            leaves = [child for leaf in leaves for child in find_best_split(leaf, term)]
        for leaf in leaves:
            residual, hessian = compute_leaf_stats(leaf)
            for row in leaf:
                logits[row] += config.learning_rate * residual / hessian
    return [1 / (1 + math.exp(-logit)) for logit in logits]


def test_features_match_reference_implementation():
    texts = [*EDGE_CASE_TEXTS[1:], *TEXTS[:6], "BUY 2 NOW!! a_b; Why? 好。 A1 --"]
    features = quality.extract_text_features(pa.array(texts))
    for row, text in enumerate(texts):
        assert {name: features[name][row] for name in features} == pytest.approx(
            reference_features(text)
        )


def test_histogram_boosting_matches_row_level_reference():
    rng = np.random.default_rng(1)
    values = rng.uniform(-1, 1, (150, 3))
    labels = (
        values[:, 0] + values[:, 1] * values[:, 2] > rng.normal(0, 0.3, 150)
    ).astype(float)
    config = BoostingConfig(
        bins=8, pair_bins=4, pairs=2, cycles=4, pair_cycles=3, learning_rate=0.3
    )
    model = fit_additive_model(values, labels, config)
    expected = reference_boosting(values, labels, model.terms, config)
    assert model.probabilities(values) == pytest.approx(expected)


def test_main_effects_learn_nonlinear_relationship():
    _, accuracy = held_out_accuracy(
        lambda x: np.abs(x[:, 0]) > 0.5, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.97


def test_learning_interaction_requires_pairwise_term():
    def has_same_sign(values):
        return values[:, 1] * values[:, 3] > 0

    assert held_out_accuracy(has_same_sign, BoostingConfig(pairs=0))[1] < 0.6
    model, accuracy = held_out_accuracy(
        has_same_sign, BoostingConfig(pairs=1, pair_bins=32)
    )
    assert model.terms[-1].features == (1, 3) and accuracy > 0.93


def test_sample_by_id_selects_rows_with_smallest_hashes(spark):
    ids_df = spark.range(0, 20_000, numPartitions=4).toDF("doc_id")
    assert (
        to_tuples(sample_by_id(ids_df, 50))
        == to_tuples(ids_df.orderBy(xxhash64("doc_id")))[:50]
    )


def test_per_class_recall_on_held_out_documents(spark, large_dir):
    labels = dict(to_tuples(read_stored_rows(large_dir, "labels"), "doc_id", "quality"))
    rows = to_dicts(queries.quality_scores(spark, large_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = [
        (n, 1 - q if zlib.crc32(b"%d" % n) % 5 == 0 else q) for n, q in LABELS
    ]
    original_dir, flipped_dir = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=enumerate(TEXTS), labels=labels
        )
        for labels in (LABELS, flipped_labels)
    )
    assert_same_rows(
        queries.quality_scores(spark, original_dir),
        to_tuples(queries.quality_scores(spark, flipped_dir)),
    )


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, None),
        (200, generate_prose(0, 50_000)),
    ]
    documents_df = table(
        spark, "documents", [*enumerate(TEXTS), (1, TEXTS[1]), *edge_case_rows]
    )
    documents_df = with_conflicting_columns(
        documents_df, "label", "quality", "values", "lot"
    )
    labels_df = table(
        spark,
        "labels",
        [*LABELS, (1, 1), (2, None), (None, 1), (4, 7), (999, 0), (100, 0)],
    )
    model = quality.fit_quality_model(
        documents_df, with_conflicting_columns(labels_df, "text"), max_rows=80
    )
    assert all(
        0 < score < 1
        for (score,) in to_tuples(documents_df.select(quality.quality_score(model)))
    )
    filtered_df = quality.drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    expected_ids = sorted([1, *(n for n, label in LABELS if label)])
    assert (
        sorted(n for (n,) in to_tuples(filtered_df.filter("doc_id < 100"), "doc_id"))
        == expected_ids
    )


def test_keeps_all_documents_without_labels(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    model = quality.fit_quality_model(documents_df, table(spark, "labels", []))
    assert set(to_tuples(documents_df.select(quality.quality_score(model)))) == {(0.5,)}
    assert quality.drop_low_quality(create_documents_df(spark, []), model).isEmpty()

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import language_id, queries
from scorebook.llm.language_id import NgramHasher, fit_language_model, with_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_dicts, read_stored_rows, to_tuples

# These sentences are synthetic test data.
LABELLED_TEXTS = [
    ("The weather was fine, and they walked through the old town.", "en"),
    ("What should we think of this other thing?", "en"),
    ("Das Wetter war schön, und sie gingen durch die alte Stadt.", "de"),
    ("Погода была хорошая, и они гуляли по старому городу.", "ru"),
    ("天气很好，他们走过老城。", "zh"),
    (None, "de"),
    ("12 + 30", "ru"),
    ("qqq xxx qqq", None),
]
UNSEEN_TEXTS = [
    "THROUGH the other town",
    "durch die Stadt",
    "старому городу",
    "老城",
    "a",
    "w",
    "qx ξ",
]
PREDICTION_COLUMNS = ("lang_pred", "score", "runner_up", "margin")


def create_labelled_df(spark, pairs=LABELLED_TEXTS):
    return table(
        spark, "documents", [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )


def reference_ngrams(text):
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", (text or "").lower()), ""])
    return [padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]


def reference_prediction(text, smoothing=0.1):
    """Predict the language with naive Bayes on raw n-grams, without feature hashing."""
    priors = Counter(lang for _, lang in LABELLED_TEXTS if lang)
    counts_by_lang = {
        lang: Counter(
            ngram
            for row in LABELLED_TEXTS
            if row[1] == lang
            for ngram in reference_ngrams(row[0])
        )
        for lang in sorted(priors)
    }
    vocabulary = set().union(*counts_by_lang.values())
    log_joint = {
        lang: math.log(priors[lang])
        + sum(
            math.log(
                (counts[ngram] + smoothing)
                / (counts.total() + smoothing * len(vocabulary))
            )
            for ngram in reference_ngrams(text)
            if ngram in vocabulary
        )
        for lang, counts in counts_by_lang.items()
    }
    best, runner_up, *_ = sorted(log_joint, key=lambda lang: -log_joint[lang])
    score = 1 / sum(math.exp(value - log_joint[best]) for value in log_joint.values())
    return best, score, runner_up, (log_joint[best] - log_joint[runner_up]) / len(text)


def count_ngrams(hasher, texts, chunk_size):
    counts = [Counter() for _ in texts]
    for rows, starts, buckets in hasher.of(pa.array(texts, pa.string()), chunk_size):
        for row, row_buckets in zip(rows, np.split(buckets, starts[1:])):
            counts[row].update(row_buckets[row_buckets < hasher.buckets].tolist())
    return counts


def test_predictions_match_reference_naive_bayes(spark):
    model = fit_language_model(create_labelled_df(spark), NgramHasher(bits=22))
    predictions_df = with_language(
        create_documents_df(spark, UNSEEN_TEXTS), model
    ).select("text", *PREDICTION_COLUMNS)
    assert_same_rows(
        predictions_df,
        [(text, *reference_prediction(text)) for text in UNSEEN_TEXTS],
        tolerance=1e-4,
    )
    assert [reference_prediction(text)[0] for text in UNSEEN_TEXTS[:4]] == [
        "en",
        "de",
        "ru",
        "zh",
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text("abÉж老 ,1\n", max_size=12), max_size=5), st.integers(1, 9))
def test_ngrams_are_independent_of_batch_chunking(texts, chunk_size):
    hasher = NgramHasher(bits=30)
    batch_counts = count_ngrams(hasher, texts, chunk_size)
    assert batch_counts == [count_ngrams(hasher, [text], 1000)[0] for text in texts]
    for text, counts in zip(texts, batch_counts):
        assert sorted(counts.values()) == sorted(
            Counter(reference_ngrams(text)).values()
        )


def test_flushing_partial_counts_preserves_totals(monkeypatch):
    def compute_totals():
        batches = [
            pa.record_batch({"text": [text], "lang": [lang]})
            for text, lang in LABELLED_TEXTS[:5]
        ]
        partial_counts = language_id._count_ngrams(
            NgramHasher(bits=8), ["de", "en", "ru", "zh"], iter(batches * 2)
        )
        grouped = pa.Table.from_batches(partial_counts).group_by(["language", "bucket"])
        return sorted(to_tuples(grouped.aggregate([("n", "sum")])))

    single_flush_totals = compute_totals()
    monkeypatch.setattr(language_id, "_COUNTED_CELLS", 300)
    assert compute_totals() == single_flush_totals


def test_model_is_independent_of_partitioning(spark):
    single_partition_model, multi_partition_model = (
        fit_language_model(create_labelled_df(spark).repartition(n)) for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_model.log_probabilities,
        multi_partition_model.log_probabilities,
    )


def test_long_text_is_not_truncated(spark):
    text = LABELLED_TEXTS[0][0] * 10_000 + LABELLED_TEXTS[2][0] * 30_000
    predictions_df = with_language(
        create_documents_df(spark, [text]),
        fit_language_model(create_labelled_df(spark)),
    )
    assert to_tuples(predictions_df, "lang_pred", "score") == [("de", 1.0)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    model = fit_language_model(
        with_conflicting_columns(
            create_labelled_df(spark), "n", "bucket", "language", "count"
        )
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀 ́", "one"]
    documents_df = table(spark, "documents", [(None, text, "ru") for text in texts])
    predictions = to_dicts(
        with_language(
            with_conflicting_columns(documents_df, *PREDICTION_COLUMNS, "verdict"),
            model,
        )
    )
    assert [row["text"] for row in predictions] == texts
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (
            (row["lang_pred"] in model.languages)
            == has_letter
            == (0 < row["score"] <= 1)
        )
        assert has_letter or [row[name] for name in PREDICTION_COLUMNS] == [
            "und",
            0,
            None,
            0,
        ]
    assert predictions[3] == predictions[-1] and predictions[0]["verdict"] == "clash"


def test_breaks_ties_alphabetically_by_language_code(spark):
    model = fit_language_model(
        create_labelled_df(spark, [("same words", "zz"), ("same words", "aa")])
    )
    predictions_df = with_language(create_documents_df(spark, ["same"]), model)
    assert to_tuples(predictions_df, *PREDICTION_COLUMNS) == [("aa", 0.5, "zz", 0.0)]


def test_margin_separates_mixed_from_monolingual_text_regardless_of_length(spark):
    english, german = (f"{LABELLED_TEXTS[i][0]} " for i in (0, 2))
    texts = [german * 10, german * 1000, german * 600 + english * 400]
    predictions_df = with_language(
        create_documents_df(spark, texts), fit_language_model(create_labelled_df(spark))
    )
    short, long, mixed = to_dicts(predictions_df)
    assert short["score"] == long["score"] == mixed["score"] == 1
    assert short["margin"] == pytest.approx(long["margin"], rel=0.05)
    assert (mixed["lang_pred"], mixed["runner_up"]) == ("de", "en")
    assert mixed["margin"] < long["margin"] / 2


def test_language_is_undetermined_without_labels(spark, tmp_path):
    assert queries.document_languages(spark, write_corpus(tmp_path)).count() == 0
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=[(None, "words")])
    )
    assert to_tuples(predictions_df) == [(None, False, "und", 0.0, None, 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="only 3 languages"):
        fit_language_model(create_labelled_df(spark), max_model_bytes=3 << 20)


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = [
        (n, "zzz zz", "xx") if is_held_out(n) else (n, "words", "en") for n in range(40)
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert sorted(to_tuples(predictions_df)) == [
        (n, is_held_out(n), "en", 1.0, None, 0.0) for n in range(40)
    ]


def test_held_out_accuracy_exceeds_threshold(spark, large_dir):
    labels = dict(to_tuples(read_stored_rows(large_dir, "documents"), "doc_id", "lang"))
    predictions = to_dicts(queries.document_languages(spark, large_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.97

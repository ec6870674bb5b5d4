"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import combinations, islice, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import pii, queries
from scorebook.llm.bilstm_crf import Tagger, viterbi
from scorebook.llm.pii_examples import encode_bio_tags, generate_training_windows
from scorebook.llm.pii_patterns import PII_KINDS, Span, find_regex_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_dicts, read_stored_rows, to_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger([(generate_prose(seed), []) for seed in range(50)])


def make_small_tagger(seed):
    rng = np.random.default_rng(seed)
    initial_model = Tagger.initial(5, np.ones((3, 3), bool), rng, width=2, hidden=3)
    return (
        Tagger(
            *(array + rng.normal(0, 0.3, array.shape) for array in initial_model.arrays)
        ),
        rng,
    )


def find_pii_values(tagger, text):
    return [
        (s.kind, text[s.start : s.end])
        for s in pii.find_spans(tagger, pa.array([text]))[0]
    ]


TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "25",
    "256",
    "1.",
    "b.c",
    "4111111111111111",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16))
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_regex_spans(text)] == list(reference_spans(text))


def test_long_words_and_numbers_do_not_cause_catastrophic_backtracking():
    assert (
        find_regex_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 +1" + " " * 500_000
        )
        == []
    )


def test_gradients_match_finite_differences():
    model, rng = make_small_tagger(0)
    symbols = rng.integers(0, 5, (6, 4))
    tags = rng.integers(0, 3, (6, 4))
    loss, gradients = model.loss_and_gradients(symbols, tags)
    for array, gradient in zip(model.arrays, gradients):
        for index in np.ndindex(array.shape):
            array[index] += 1e-7
            numerical_gradient = (
                model.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-7
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for sequence, decoded_path in enumerate(viterbi(scores, transitions).T):
        path_scores = {
            path: scores[range(5), path, sequence].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=5)
        }
        assert tuple(decoded_path) == max(path_scores, key=path_scores.get)


def test_decode_fast_path_matches_full_viterbi():
    has_entity_flags = set()
    for seed in range(20):
        model, rng = make_small_tagger(seed)
        model.output[...] *= 2
        symbols = rng.integers(0, 5, (6, 200))
        tags = viterbi(model.emissions(model.states(symbols)), model.transitions)
        assert (model.decode(symbols) == tags).all()
        has_entity_flags.update(tags.any(axis=0).tolist())
    assert has_entity_flags == {True, False}


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 12), st.integers(1, 5)), st.integers(1, 9), max_size=7
    )
)
def test_overlap_resolution_selects_max_weight_disjoint_spans(interval_weights):
    weights = {
        Span("ip", start, start + size, False): w
        for (start, size), w in interval_weights.items()
    }

    def are_disjoint(spans):
        return all(
            a.end <= b.start or b.end <= a.start for a, b in combinations(spans, 2)
        )

    subsets = (
        s for size in range(len(weights) + 1) for s in combinations(weights, size)
    )
    selected = pii.resolve_overlapping_spans(weights)
    assert are_disjoint(selected)
    assert sum(map(weights.get, selected)) == max(
        sum(map(weights.get, s)) for s in filter(are_disjoint, subsets)
    )


def test_recall_and_precision_on_held_out_windows(tagger):
    held_out = [(generate_prose(seed), []) for seed in range(100, 120)]
    texts, true_tags = zip(
        *islice(generate_training_windows(held_out, 700, random.Random(9)), 200)
    )
    predicted_spans = pii.find_spans(tagger, pa.array(texts))
    predicted_mask = (
        np.stack(
            [
                encode_bio_tags(700, [span[:3] for span in spans])
                for spans in predicted_spans
            ]
        )
        > 0
    )
    true_mask = np.stack(true_tags) > 0
    assert (predicted_mask & true_mask).sum() > 0.9 * true_mask.sum()
    assert (predicted_mask & true_mask).sum() > 0.98 * predicted_mask.sum()


def test_tagger_finds_pii_missed_by_regex_without_false_positives(tagger):
    text = (
        "Ring (415) 555-0132 or mail jo[at]example.org about card 4111 1111 1111 1112 from "
        "10.0.0.7 soon. On 2024-05-06 we paid $1,200.50 for version 3.11.2 of the tool."
    )
    assert find_pii_values(tagger, text) == [
        ("email", "jo[at]example.org"),
        ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1112"),
        ("phone", "(415) 555-0132"),
    ]


def test_value_is_detected_once_across_window_boundaries(tagger):
    filler = generate_prose(1, 300)
    texts = [
        f"😀{filler[:offset]} (212) 555-0198 {filler}" for offset in range(310, 400)
    ]
    actual = pii.find_spans(tagger, pa.array(texts))
    assert actual == [
        [Span("phone", offset + 2, offset + 16, False)] for offset in range(310, 400)
    ]


def test_redaction_handles_edge_case_rows(spark, tagger):
    long_text = generate_prose(2, 40_000)
    pii_texts = [f"{long_text} a@b.cc", "é 1.2.3.4@host.example, +44 20 7946 0000."]
    documents_df = table(
        spark,
        "documents",
        [(None, text) for text in (*EDGE_CASE_TEXTS, *pii_texts, pii_texts[1])],
    )
    redacted_df = pii.redact_pii(
        with_conflicting_columns(documents_df, "spans"), tagger
    )
    expected = [*EDGE_CASE_TEXTS, f"{long_text} [EMAIL]", *["é [EMAIL], [PHONE]."] * 2]
    assert to_tuples(redacted_df, "text", "spans") == [
        (text, "clash") for text in expected
    ]
    assert pii.redact_pii(create_documents_df(spark, []), tagger).isEmpty()


def test_redacts_credentials_without_false_positives(spark, tagger):
    # None of these keys is real.
    hex_digits = "0123456789abcdef" * 2
    redactions = {
        f'a token = "{hex_digits}" b@c.dd': 'a token = "[SECRET]" [EMAIL]',
        f'{{"API_KEY": "{hex_digits}=="}}': '{"API_KEY": "[SECRET]"}',
        f"AKIA{'EXAMPLE0' * 2}, Bearer {hex_digits}.": "[SECRET], Bearer [SECRET].",
    }
    unchanged = [
        f"commit {hex_digits}",
        "a token: short",
        "the secret of a task-oriented life",
    ]
    redacted_df = pii.redact_pii(
        create_documents_df(spark, [*redactions, *unchanged]), tagger
    )
    assert [text for (text,) in to_tuples(redacted_df, "text")] == [
        *redactions.values(),
        *unchanged,
    ]


def test_spans_late_in_long_text_are_sampled_with_original_context(spark):
    text = f"a@b.cc {generate_prose(1, 20_000)} write to late@example.org or to 10.0.0.7 soon"
    labelled_df = pii.label_by_patterns(create_documents_df(spark, [text]))
    assert sum(
        len(passage)
        for passage, _ in pii.sample_training_passages(labelled_df, 10**5, 10)
    ) == len(text)
    passages = pii.sample_training_passages(labelled_df, 10)
    values = {
        passage[start:end] for passage, spans in passages for _, start, end in spans
    }
    assert len(passages) == 10 and values == {"a@b.cc", "late@example.org", "10.0.0.7"}

    windows = dict(
        islice(generate_training_windows(passages, 64, random.Random(1)), 500)
    )
    original_windows = [
        window for window in windows if "write to late@example.org or" in window
    ]
    assert original_windows and all(
        (windows[window] == encode_bio_tags(64, list(reference_spans(window)))).all()
        for window in original_windows
    )


EDGE_CASE_SPANS = [
    ("email", 0, 6),
    None,
    ("name", 0, 1),
    ("ip", 5, 99),
    ("ip", None, 2),
]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a@b.cc x", EDGE_CASE_SPANS)]]
)
def test_training_handles_empty_input_and_malformed_labels(spark, rows):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    model = pii.fit_tagger(spark.createDataFrame(rows, schema), steps=3)
    assert all(np.isfinite(array).all() for array in model.arrays)


def test_sample_retains_all_regex_spans_and_clean_texts_have_no_spans(
    spark, sample_dir
):
    results_by_id = {
        row["doc_id"]: row for row in to_dicts(queries.personal_data(spark, sample_dir))
    }
    for document in read_stored_rows(sample_dir, "documents"):
        row, spans = results_by_id.pop(document["doc_id"]), list(
            reference_spans(document["text"])
        )
        span_keys = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(s[0] == k for s in spans) for k in PII_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_keys).encode()).hexdigest()
        )
        assert [key for key in row["spans"].split(",") if key in span_keys] == span_keys
        assert row["spans"] == "" or re.search(
            "[0-9]{3}|@|[0-9][.][0-9]+[.][0-9]", document["text"]
        )
    assert not results_by_id

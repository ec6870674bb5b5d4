import pytest

from scorebook.llm import queries
from scorebook.llm.definitions import load_sql_definition
from scorebook.llm.line_rules import STATISTIC_FIELDS, LineRules, clean_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_repetition_counts,
    generate_prose,
    run_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_dicts, read_stored_rows, to_tuples

ARTICLE = generate_prose(1, 200)
BASE_COLUMNS = ("doc_id", *STATISTIC_FIELDS, "base_failed")


def plain_base(doc_id, text):
    words, repeated_lines, repeated_words = reference_repetition_counts(
        text or "", width=3
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_lines,
        repeated_words,
    )
    return doc_id, *counts, len(words) < 50 or 100 * repeated_words > 50 * len(words)


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_dir):
    return to_dicts(queries.line_rule_verdicts(spark, sample_dir))


def test_sample_counts_match_sql_and_python_references(sample_verdicts, sample_dir):
    sql_expected = run_sql(sample_dir, load_sql_definition("line_rule_counts"))
    assert_same_rows(
        to_tuples(sample_verdicts, *sql_expected.column_names), to_tuples(sql_expected)
    )
    python_expected = [
        plain_base(row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert_same_rows(to_tuples(sample_verdicts, *BASE_COLUMNS), python_expected)


def test_sample_verdicts_match_quality_labels(sample_verdicts, sample_dir):
    labels = dict(
        to_tuples(read_stored_rows(sample_dir, "labels"), "doc_id", "quality")
    )
    evaluated_rows = [
        row
        for row in sample_verdicts
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in evaluated_rows
    ) >= 0.98 * len(evaluated_rows)
    assert not any(row["kept"] for row in sample_verdicts if row["base_failed"])


def test_edge_case_counts_match_sql_and_python_references(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b",
        "c a b c <&> a b c",
        generate_prose(3, 100_000),
        "w " * 5000,
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    sql_expected = run_sql(corpus_dir, load_sql_definition("line_rule_counts"))
    actual = to_dicts(queries.line_rule_verdicts(spark, corpus_dir))
    assert_same_rows(
        to_tuples(actual, *sql_expected.column_names), to_tuples(sql_expected)
    )
    assert_same_rows(
        to_tuples(actual, *BASE_COLUMNS), map(plain_base, *zip(*enumerate(texts)))
    )


def test_removes_failing_lines_and_keeps_article(spark):
    failing_lines = [
        "Home | News.",
        "Read more...",
        "BUY!! NOW!! $$$",
        "no end",
        "All Rights Reserved.",
    ]
    page = "\n".join(
        [*failing_lines[:2], ARTICLE, "", 'She said "stop!"', *failing_lines[2:]]
    )
    (row,) = to_dicts(
        clean_lines(
            with_conflicting_columns(
                create_documents_df(spark, [page]), "lines", "kept", "n_words"
            )
        )
    )
    assert row["clean_text"] == f'{ARTICLE}\n\nShe said "stop!"'
    assert [
        row[f"n_{name}_lines"] for name in ("punctuation", "navigation", "boilerplate")
    ] == [2, 2, 1]
    assert row["lost_share"] == pytest.approx(
        len("".join(failing_lines)) / len(page.replace("\n", ""))
    )
    assert row["kept"]


def test_rejects_document_exceeding_max_lost_share(spark):
    menu = " | ".join(generate_prose(2, 300).split())
    documents_df = create_documents_df(spark, [f"{ARTICLE}\n{menu}"])
    assert to_tuples(clean_lines(documents_df), "base_failed", "kept") == [
        (False, False)
    ]
    lenient_rules = LineRules(
        max_lost_share=0.9, navigation_phrases=(), boilerplate_phrases=()
    )
    assert to_tuples(
        clean_lines(documents_df, lenient_rules), "kept", "clean_text"
    ) == [(True, ARTICLE)]


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (1, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    actual = to_tuples(
        clean_lines(table(spark, "documents", rows)),
        "doc_id",
        "kept",
        "lost_share",
        "clean_text",
    )
    assert actual == [(doc_id, False, 0.0, "") for doc_id, _ in rows]

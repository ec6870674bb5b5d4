import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length, lit

from scorebook.llm import queries
from scorebook.llm.definitions import load_sql_definition
from scorebook.llm.filter_audit import audit_filters, build_text_filters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    run_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples


def failures(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def reference_audit(rows, labels):
    """Compute the expected audit by applying the filters sequentially in every possible order."""
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    for partition in {lang or "" for _, _, lang in rows}:
        partition_docs = [
            (n, failures(n, text, rows))
            for n, text, lang in rows
            if (lang or "") == partition
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = partition_docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in partition_docs) - len(
                    removed_ids
                )
                unique = sum(failed == {name} for _, failed in partition_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                steps.append(((partition, "".join(order), step, *counts), name))
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[name], name) for row, name in steps)


def numbered_words(count, distinct):
    return " ".join(f"w{i % distinct}" for i in range(count))


def assert_matches_reference(spark, rows, labels):
    conflicting_columns = (
        "part",
        "mask",
        "digest",
        "first",
        "good",
        "documents",
        "step",
        "kept",
    )
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), *conflicting_columns, "quality", "toxic"
    )
    labels_df = with_conflicting_columns(
        table(spark, "labels", labels), *conflicting_columns, "text", "lang"
    )
    assert_same_rows(
        audit_filters(docs_df, labels_df, build_text_filters(), "E"),
        reference_audit(rows, labels),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_all_failure_masks_match_sequential_filtering(spark):
    rng, rows = random.Random(1), []
    for doc_id in rng.sample(range(-50, 900), 300):
        word_count = rng.choice([40, 41, 42, 120, 121, 122])
        text = numbered_words(word_count, rng.choice([9, word_count])) + rng.choice(
            ["", "#"]
        )
        rows.append(
            (doc_id, rng.choice([text, text.upper()]), rng.choice(["en", "en", "de"]))
        )
    assert (
        len({frozenset(failures(doc_id, text, rows)) for doc_id, text, _ in rows}) == 32
    )
    labels = [(row[0], rng.randint(0, 1), rng.randint(0, 1)) for row in rows[::2]]
    assert_matches_reference(spark, rows, labels)


def test_handles_threshold_boundaries_edge_case_texts_and_duplicate_rows(spark):
    boundary_texts = [
        numbered_words(*sizes)
        for sizes in ((99, 99), (100, 80), (100, 79), (60_000, 47_999))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        "ÉÉÉ",
        "word " * 50_000 + "|",
    ]
    rows = [
        (doc_id, text, [None, "", "fr"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[3],
        (3, "one", "fr"),
        (3, "two", "fr"),
        (None, "one", ""),
        (90, "one", "fr"),
    ]
    labels = [
        (3, 1, 0),
        (3, 0, 1),
        (3, 1, 1),
        (None, 1, 1),
        (1, None, 1),
        (2, 2, None),
        (77, 1, 1),
    ]
    assert_matches_reference(spark, rows, labels)


def test_custom_filters_match_hand_computed_audit(spark):
    filters = {"short": length("text") < 3, "digit": col("text").rlike("[0-9]")}
    docs_df = create_documents_df(spark, ["a", "b", "1", "long 2", "long", None])
    audit_df = audit_filters(
        docs_df, table(spark, "labels", [(2, 1, 0)]), filters, separator=">"
    )
    assert sorted(to_tuples(audit_df.drop("part"))) == [
        ("digit>short", 1, 4, 2, 0, 1, 1, 0, 3, "digit"),
        ("digit>short", 2, 2, 2, 1, 2, 0, 0, 5, "short"),
        ("short>digit", 1, 3, 3, 0, 2, 1, 0, 5, "short"),
        ("short>digit", 2, 2, 1, 1, 1, 0, 0, 3, "digit"),
    ]


def test_sample_audit_matches_sql_definition(spark, sample_dir):
    expected = run_sql(sample_dir, load_sql_definition("filter_interactions"))
    actual = queries.filter_interactions(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.filter_interactions(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("names", "copies"), [("", None), ("AE", "E"), ("ABCDFG", "E")]
)
def test_rejects_empty_duplicate_or_too_many_filters(spark, names, copies):
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filters(None, None, dict.fromkeys(names, lit(True)), copies)

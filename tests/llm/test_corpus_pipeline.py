"""Corpus pipeline tests. All data is synthetic, including the junk text, benchmark leak and PII."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorebook.llm.tables import TABLE_COLUMNS
from scorebook.sources.storage import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    arrow_table,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash_after,
    read_stored_rows,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_applies_all_stages_and_resumes_after_crash(
    spark, tmp_path, out_dir, monkeypatch
):
    high_quality = {i: generate_prose(i, 40 + 9 * i) for i in range(30)}
    low_quality = {100 + i: generate_prose(i).replace(" ", "$$$ ") for i in range(30)}
    item = generate_prose(500, 30)
    pii_text = f"{generate_prose(501)} Write to jo@example.org now."
    special_cases = {
        200: high_quality[29],
        201: f"{high_quality[29]} More.",
        202: f"{generate_prose(502)} {item}",
        203: pii_text,
    }
    texts = high_quality | low_quality | special_cases | {204: None, 205: ""}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", None, text and len(text) or None)
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id not in low_quality)) for doc_id in texts],
        benchmark=[(1, item)],
    )
    crash_after(monkeypatch, corpus_pipeline, "write_note", calls=2)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, corpus_dir, out_dir)
    files_before_resume = set(tmp_path.glob("out/*/*.parquet"))
    packed_df = corpus_pipeline.run(spark, corpus_dir, out_dir)
    assert files_before_resume < set(tmp_path.glob("out/*/*.parquet"))

    expected_ids = set(texts)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {200, 201}, {202}, set()]
    ):
        rows = {row["doc_id"]: row for row in read_stored_rows(out_dir, name)}
        expected_ids -= dropped_ids
        assert (
            rows.keys() == expected_ids and tuple(rows[0]) == TABLE_COLUMNS["documents"]
        )
    redacted = pii_text.replace("jo@example.org", "[EMAIL]")
    assert (rows[203]["text"], rows[203]["n_chars"]) == (redacted, len(redacted))
    assert all(rows[doc_id]["text"] == texts[doc_id] for doc_id in expected_ids - {203})
    assert sorted(to_tuples(packed_df, "doc_id")) == [
        (doc_id,) for doc_id in sorted(expected_ids)
    ]


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(1, 30_000)),
        *[(21, generate_prose(2))] * 2,
        (None, generate_prose(2)),
    ]
    conflicting_columns = (
        "score",
        "kept",
        "component_id",
        "item_id",
        "spans",
        "start",
        "offset",
    )
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), *conflicting_columns
    )
    corpus_dir = write_corpus(
        tmp_path, labels=[(0, None), (21, 1)], benchmark=[(None, None)]
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = staged(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == [*TABLE_COLUMNS["documents"], *conflicting_columns]
    assert_same_rows(to_tuples(docs_df, "doc_id", "text"), set(rows))
    assert pack(spark, docs_df, corpus_dir).filter("start = 0").count() == len(
        set(rows)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_rerun_starts_at_first_stage_with_changed_input(
    spark, tmp_path, out_dir, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed = []
    stub_stages = [
        (name, lambda _, df, __, name=name: executed.append(name) or df)
        for name in stage_names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    corpus_dir = write_corpus(tmp_path)

    def run_pipeline(**updated_tables):
        for name, rows in updated_tables.items():
            pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
        executed.clear()
        return (
            to_tuples(corpus_pipeline.run(spark, corpus_dir, out_dir), "doc_id"),
            executed,
        )

    assert run_pipeline(documents=[(1, "a")]) == ([(1,)], stage_names)
    assert run_pipeline() == ([(1,)], [])
    assert run_pipeline(benchmark=[(1, "b")]) == ([(1,)], stage_names[2:])
    assert run_pipeline(labels=[(1, 1)]) == ([(1,)], stage_names)
    crash_after(monkeypatch, corpus_pipeline, "write_note", calls=2)
    with pytest.raises(SimulatedCrash):
        run_pipeline(documents=[(5, "one two")])
    assert run_pipeline() == ([(5,)], stage_names[1:])

    ((ids, lengths),) = to_tuples(
        corpus_pipeline.run(spark, corpus_dir, out_dir, True), "ids", "lengths"
    )
    assert (len(ids), ids[8:16], lengths) == (4 * 4096, (2).to_bytes(8, "little"), [3])


def test_redaction_does_not_require_n_chars_column(spark):
    docs_df = table(spark, "documents", [(1, "Mail jo@example.org now")]).select(
        "doc_id", "text"
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs_df, "")
    assert to_tuples(redacted_df) == [(1, "Mail [EMAIL] now")]

"""Tests for the LLM jobs. All conversations, URLs, email addresses and corruption are synthetic."""

import pytest

from scorebook import cli
from scorebook.llm import jobs, warc
from tests.llm.support import generate_prose, write_corpus
from tests.support import read_stored_rows, to_tuples

ARTICLE = f"{generate_prose(1)} Mail jo@example.org today."


@pytest.fixture
def run(spark, tmp_path, out_dir, monkeypatch):
    """Return a function that runs a CLI job on a small corpus and returns its output rows."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(1, f"Home | News\n{ARTICLE}"), (2, "Too short.")],
        conversations=[(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")],
        pages=[
            (1, "http://casino.example/a"),
            (2, "http://news.example/a"),
            (3, "http://a.net/b"),
        ],
        url_labels=[("http://casino.example/", True), ("http://news.example/", False)],
    )

    def run_job(name, *options):
        assert cli.main([name, corpus_dir, "--save", out_dir, *options], jobs.JOBS) == 0
        return read_stored_rows(out_dir, f"{name}_result")

    return run_job


def test_cleans_and_redacts_documents(run):
    assert to_tuples(run("cleaned_documents")) == [(1, ARTICLE)]
    texts = dict(to_tuples(run("redacted_documents"), "doc_id", "text"))
    assert texts[1].endswith("Mail [EMAIL] today.") and texts[2] == "Too short."


def test_filters_unlabelled_crawl_by_language_using_separate_training_corpus(
    spark, tmp_path_factory
):
    english = "They walked through the old town. "
    german = "Sie gingen durch die alte Stadt. "
    examples = [(1, english, "en"), (2, german, "de")]
    labelled_dir = write_corpus(tmp_path_factory.mktemp("labelled"), documents=examples)
    texts = [german * 9, english * 9, german * 6 + english * 4, None, "12"]
    crawl_dir = write_corpus(
        tmp_path_factory.mktemp("crawl"), documents=enumerate(texts)
    )

    def filter_by_language(languages, min_margin=0.0):
        return jobs.documents_in_languages(
            spark, crawl_dir, languages, labelled_dir, min_margin
        )

    filtered_df = filter_by_language("de,en")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(to_tuples(filtered_df, "doc_id", "lang")) == [
        (0, "de"),
        (1, "en"),
        (2, "de"),
    ]
    assert to_tuples(filter_by_language("de", min_margin=3)) == [
        (0, texts[0], "de", None, None)
    ]
    with pytest.raises(ValueError, match="is in fr"):
        filter_by_language("de,fr")


@pytest.mark.usefixtures("tokenizer_dir")
def test_tokenizes_documents_and_conversations(run):
    sequences = run("training_sequences", "--capacity", "64")
    assert len(sequences) > 2 and {len(row["ids"]) for row in sequences} == {4 * 64}
    (example,) = run("chat_examples", "--learn-turn-end")
    assert example["loss_mask"][-3:] == [False, True, True]


def test_classifies_urls_using_rules_file_and_labels_table(run, tmp_path):
    (tmp_path / "rules.txt").write_text("# Whole domains\n\nblock NET\n")
    results = run("judged_urls", "--rules-file", str(tmp_path / "rules.txt"))
    expected = [(None, "block"), (None, "allow"), ("net/", "block")]
    assert to_tuples(results, "rule", "verdict") == expected


def test_audits_replicas_in_subdirectories(run, tmp_path):
    record = warc.build_resource_record(
        "1", "http://example.org/", "2025-01-01T00:00:00Z", b"sound"
    )
    for name, content in (
        ("primary", record.replace(b"sound", b"s0und")),
        ("mirror", record),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(content)
    findings = to_tuples(
        run("damaged_records"), "archive", "replica", "finding", "repair_from"
    )
    assert findings == [("a.warc", "primary", "corrupt", "mirror")]

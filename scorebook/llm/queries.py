"""Corpus queries over stored tables, each taking a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from scorebook.llm.additive_model import AdditiveModel
from scorebook.llm.bilstm_crf import Tagger
from scorebook.llm.decontamination import detect_contamination
from scorebook.llm.filter_audit import audit_filters, build_text_filters
from scorebook.llm.language_id import fit_language_model, with_language
from scorebook.llm.line_rules import clean_lines
from scorebook.llm.main_text import with_main_text
from scorebook.llm.minhash import SimilarityConfig
from scorebook.llm.near_duplicates import cluster_near_duplicates
from scorebook.llm.packing import plan_sequences, tokenize_into_pieces
from scorebook.llm.pii import (
    MAX_TRAINING_PASSAGES,
    fit_tagger,
    label_by_patterns,
    detect_pii_spans,
)
from scorebook.llm.pii_patterns import PII_KINDS
from scorebook.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from scorebook.llm.sampling import is_in_fold, sample_by_id
from scorebook.llm.tables import read_table, read_text_table, resolve_vocabulary_path
from scorebook.sources.storage import staged_for_now

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
PAD_TOKEN_ID = 0
PACKING_VOCABULARY_FILE = "word_bpe_49k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document.

    The per-kind counts and ``base_sha256`` cover only strict pattern matches. ``spans`` lists both
    pattern and tagger spans as ``kind:start:end``, and ``n_added`` counts the tagger spans.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    documents = read_text_table(spark, data_dir)
    detections = documents.select(
        "doc_id", detect_pii_spans(train_corpus_tagger(documents)).alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        (size("found") - size(pattern_spans)).cast("long").alias("n_added"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = with_main_text(read_text_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(
        read_text_table(spark, data_dir), SimilarityConfig(threshold)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` documents."""
    documents = read_text_table(spark, data_dir)
    score = quality_score(train_corpus_quality_model(documents, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes line-level cleaning, with the underlying counts."""
    return clean_lines(read_text_table(spark, data_dir)).drop("clean_text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_text_table(spark, data_dir), tokenizer_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item in any order, or a long exact match."""
    return detect_contamination(
        read_text_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    documents = read_text_table(spark, data_dir).withColumn(
        "held_out", is_in_fold(2, folds=4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions = with_language(documents, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "margin"
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, part: str = "lang"
) -> DataFrame:
    """Report what five filters remove from each ``part`` group, for all 120 filter orderings.

    The filters reject texts that are short (A), are repetitive (B), are heavily uppercase (C),
    contain symbols (D), or duplicate an earlier document (E).
    """
    documents = read_text_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return audit_filters(
        documents, labels, build_text_filters(), copy_filter="E", part=part
    )


def train_corpus_quality_model(documents: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on the documents, using the non-held-out labels in ``data_dir``."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def train_corpus_tagger(
    documents: DataFrame, max_documents: int = MAX_TRAINING_PASSAGES
) -> Tagger:
    """Train a PII tagger on up to ``max_documents`` sampled ids, labelled by strict patterns."""
    sampled_ids = sample_by_id(documents.select("doc_id"), max_documents)
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    # Stage the labels: two Python operators in one task would double the number of Python workers
    # that each executor keeps alive afterwards.
    with staged_for_now(label_by_patterns(sample), "labelled") as labelled:
        return fit_tagger(labelled, max_documents)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit in one sequence."""
    tokenizer_path = resolve_vocabulary_path(PACKING_VOCABULARY_FILE, tokenizer_dir)
    return tokenize_into_pieces(
        documents, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per chunk with its sequence position and a checksum instead of token ids."""
    return plan_sequences(tokenize_and_chunk(documents, tokenizer_dir), SEQUENCE_LENGTH)

"""Jobs that produce the corpus operators' full outputs: cleaned text, token ids and reports."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from scorebook.llm import queries
from scorebook.llm.chat import ChatTemplate, format_conversations
from scorebook.llm.fixity import audit_replicas, build_merkle_forest
from scorebook.llm.hard_negatives import Mining, mine_hard_negatives
from scorebook.llm.language_id import fit_language_model, with_language
from scorebook.llm.line_rules import clean_lines
from scorebook.llm.packing import (
    assemble_sequences,
    assign_sequences,
    tokenize_into_pieces,
)
from scorebook.llm.pii import redact_pii
from scorebook.llm.tables import read_table, read_text_table, resolve_vocabulary_path
from scorebook.llm.url_filter import fit_url_model, classify_urls, parse_rules
from scorebook.llm.warc import read_replicas

CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass the line rules, with their failing lines removed."""
    cleaned_df = clean_lines(read_text_table(spark, data_dir))
    # Use explode because predicate pushdown on a filter would evaluate the rules twice.
    text_if_kept = when(col("kept"), array("clean_text"))
    return cleaned_df.select("doc_id", explode(text_if_kept).alias("text"))


def documents_in_languages(
    spark: SparkSession,
    data_dir: str,
    languages: str = "en",
    labelled_dir: str | None = None,
    min_margin: float = 0.0,
) -> DataFrame:
    """Return the documents in the comma-separated ``languages``, with the prediction as ``lang``.

    The model is trained on the documents in ``labelled_dir`` (default: ``data_dir``), so a crawl
    needs no labels of its own. ``min_margin`` filters out mixed-language texts. Texts that are null
    or contain no letters are always dropped. Raises ``ValueError`` if a requested language is
    missing from the training data.
    """
    model = fit_language_model(read_text_table(spark, labelled_dir or data_dir))
    target_languages = languages.split(",")
    if unknown := sorted(set(target_languages) - set(model.languages)):
        raise ValueError(f"No labelled document is in {', '.join(unknown)}")
    documents = read_text_table(spark, data_dir)
    is_match = col("lang_pred").isin(target_languages) & (col("margin") >= min_margin)
    # Use explode because predicate pushdown on a filter would score every text twice.
    matched_lang = explode(when(is_match, array("lang_pred")))
    return (
        with_language(documents, model)
        .withColumn("lang", matched_lang)
        .select(*documents.columns)
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by placeholders."""
    documents = read_text_table(spark, data_dir).drop("n_chars")
    return redact_pii(documents, queries.train_corpus_tagger(documents))


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = queries.SEQUENCE_LENGTH,
    end_id: int = queries.EOS_TOKEN_ID,
    pad_id: int = queries.PAD_TOKEN_ID,
) -> DataFrame:
    """Pack all documents into padded sequences of token ids, with the length of each piece."""
    tokenizer_file = tokenizer_file or resolve_vocabulary_path(
        queries.PACKING_VOCABULARY_FILE
    )
    pieces = tokenize_into_pieces(
        read_text_table(spark, data_dir), tokenizer_file, end_id, capacity
    )
    return assemble_sequences(assign_sequences(pieces, capacity), pad_id, capacity)


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    ranks_file: str | None = None,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Tokenize all conversations, with a loss mask that selects the assistant's tokens."""
    turns = read_table(spark, data_dir, "conversations")
    template = ChatTemplate(learn_turn_end=learn_turn_end)
    return format_conversations(
        turns, ranks_file or resolve_vocabulary_path(CHAT_VOCABULARY), template
    )


def judged_urls(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Classify each page's URL using rules and a model trained on the ``url_labels`` table.

    ``rules_file`` has one rule per line, such as ``block example.com/en/``.
    """
    rules = (
        parse_rules(Path(rules_file).read_text(encoding="utf-8")) if rules_file else []
    )
    model = fit_url_model(read_table(spark, data_dir, "url_labels"))
    return classify_urls(
        read_table(spark, data_dir, "pages").drop("html"), rules, model
    )


def damaged_records(
    spark: SparkSession, data_dir: str, replicas: str = "primary,mirror"
) -> DataFrame:
    """Return the records that differ between web archive replicas, with a repair source for each.

    ``replicas`` is a comma-separated list of subdirectories of ``data_dir``, most trusted first.
    """
    replica_names = replicas.split(",")
    archives = read_replicas(
        spark, {name: f"{data_dir}/{name}" for name in replica_names}
    )
    return audit_replicas(build_merkle_forest(archives), replica_names)


def training_triples(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 50,
    positives: int = Mining.positives,
    negatives: int = Mining.negatives,
) -> DataFrame:
    """Mine positives and hard negatives for embeddings whose id is a multiple of ``anchor_every``."""
    embeddings = read_text_table(spark, data_dir, "embeddings")
    is_anchor = col("vec_id") % anchor_every == 0
    return mine_hard_negatives(embeddings, is_anchor, Mining(positives, negatives))


JOBS = {
    job.__name__: job
    for job in (
        damaged_records,
        judged_urls,
        queries.page_articles,
        queries.document_languages,
        documents_in_languages,
        queries.filter_interactions,
        queries.line_rule_verdicts,
        cleaned_documents,
        queries.quality_scores,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.personal_data,
        redacted_documents,
        queries.packed_pieces,
        training_sequences,
        chat_examples,
        training_triples,
    )
}

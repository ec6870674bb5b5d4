"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the documents output by the previous stage, and the directory of
the corpus tables. Every stage except the last preserves its input columns, whatever their names.

Texts are never truncated. A null text is treated as empty and stays null, and nulls in other
columns pass through. Deduplication keeps the smallest ``doc_id`` among near duplicates, and the
minimum text among rows that share an id. Rows with a null id are never treated as duplicates.
Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR [--with-ids]
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from scorebook.llm.decontamination import drop_contaminated
from scorebook.llm.near_duplicates import drop_near_duplicates
from scorebook.llm.packing import assemble_sequences, assign_sequences
from scorebook.llm.pii import redact_pii
from scorebook.llm.quality import drop_low_quality
from scorebook.llm.queries import (
    PACKING_VOCABULARY_FILE,
    PAD_TOKEN_ID,
    SEQUENCE_LENGTH,
    tokenize_and_chunk,
    train_corpus_quality_model,
    train_corpus_tagger,
    build_packing_plan,
)
from scorebook.llm.tables import (
    read_table,
    get_table_fingerprint,
    resolve_vocabulary_path,
)
from scorebook.operators.partitioning import repartition_small_scan
from scorebook.session import build_session
from scorebook.sources.storage import (
    is_complete,
    read_progress_marker,
    new_scratch_path,
    write_note,
    write_parquet,
)
from scorebook.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    docs = repartition_small_scan(docs, "doc_id")
    return drop_low_quality(docs, train_corpus_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per cluster linked by five-word shingle similarity >= 0.8."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item, or a long quote from one."""
    return drop_contaminated(
        repartition_small_scan(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secret keys with placeholders, and recompute ``n_chars`` if present."""
    docs = repartition_small_scan(docs, "doc_id")
    redacted = redact_pii(docs, train_corpus_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return build_packing_plan(repartition_small_scan(docs, "doc_id"))


def assemble_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like :func:`pack_sequences`, but return each sequence's token ids, ready for training."""
    assigned_chunks = assign_sequences(
        tokenize_and_chunk(repartition_small_scan(docs, "doc_id")), SEQUENCE_LENGTH
    )
    return assemble_sequences(
        assigned_chunks, PAD_TOKEN_ID, SEQUENCE_LENGTH, keep_powers_of_two=True
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written to ``out_dir`` as ``<stage>.parquet`` and read back for the next stage.
    A rerun with the same ``out_dir`` resumes from the first stage whose output is incomplete, or
    whose input tables or vocabulary have changed. With ``with_ids``, the final stage writes the
    assembled ``sequences`` instead of the packing plan.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    stages = [*STAGES[:-1], ("sequences", assemble_token_ids)] if with_ids else STAGES
    docs = read_table(spark, sf_dir, "documents")
    marker_path = f"{out_dir}/_stages.json"
    saved_progress = read_progress_marker(spark, marker_path)
    completed_stages = {}
    for name, stage in stages:
        path = table_path(out_dir, name)
        fingerprints = _input_fingerprints(spark, sf_dir, name)
        if saved_progress.get(name) != fingerprints or not is_complete(spark, path):
            # Invalidate this stage and all downstream stages before writing any of them.
            saved_progress = {}
            write_note(spark, marker_path, completed_stages)
            write_parquet(stage(spark, docs, sf_dir), path)
            write_note(spark, marker_path, {**completed_stages, name: fingerprints})
        docs, completed_stages[name] = spark.read.parquet(path), fingerprints
    return docs


def _input_fingerprints(spark: SparkSession, sf_dir: str, stage: str) -> list:
    """Return fingerprints of a stage's inputs, excluding the previous stage's output."""
    if stage in ("packing", "sequences"):
        return [
            hashlib.sha256(
                Path(resolve_vocabulary_path(PACKING_VOCABULARY_FILE)).read_bytes()
            ).hexdigest()
        ]
    tables_by_stage = {
        "quality_classifier": ["documents", "labels"],
        "decontamination": ["benchmark"],
    }
    return [
        get_table_fingerprint(spark, sf_dir, table)
        for table in tables_by_stage.get(stage, [])
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="folder for each stage's result")
    parser.add_argument(
        "--with-ids", action="store_true", help="end with the sequences' token ids"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir, arguments.with_ids)

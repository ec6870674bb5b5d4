"""Readers for the text corpus tables, each stored as ``<name>.parquet`` in one directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from scorebook.operators.partitioning import repartition_small_scan
from scorebook.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "url_labels": ("url", "blocked"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting only the columns declared in ``TABLE_COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table that is expensive to process, repartitioning small inputs across all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name), TABLE_COLUMNS[name][0]
    )


def get_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> list[int | None]:
    """Return the file count and a hash of file paths, sizes and mtimes, without reading data."""
    files = spark.read.load(
        table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    return list(files.agg(count("*"), bit_xor(metadata_hash)).first())


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)

"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": "doc_id:int64 text:string lang:string source:string n_chars:int64",
    "labels": "doc_id:int64 quality:int32 toxic:int32",
    "benchmark": "item_id:int64 text:string",
    "embeddings": "vec_id:int64 embedding:vector label:int32",
    "pages": "page_id:int64 url:string html:string",
    "url_labels": "url:string blocked:bool",
    "conversations": "conv_id:int64 turn:int64 role:string text:string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï\u00a0CÖDE 😀 e\u0301 ΣΑΣ \u0301x\u2028y\x85z\x00 nul",
    "a a a a\n\n \n \na a a a\nb\r\nb\nb",
    "x" * 30_000,
]


def generate_prose(seed, words=120):
    """Generate deterministic text from pseudo-words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(words - 1):
        pseudo_word = "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "sha", "vo", "é"], k=4)
        )
        word = rng.choice(["the", "of", "and", pseudo_word, pseudo_word, pseudo_word])
        parts.append(
            word + rng.choice([" "] * 14 + [", ", ". ", ".\n"][: 2 + len(parts) % 2])
        )
    return "".join(parts).capitalize() + "end."


def reference_repetition_counts(text, width):
    """Return the words, the duplicate line count, and the number of words in repeated n-grams."""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(width)
    }
    return words, len(lines) - len(set(lines)), len(covered)


def arrow_table(name, rows):
    """Build an Arrow table from tuples using the named schema. Omitted trailing columns are null."""
    fields = (field.split(":") for field in SCHEMAS[name].split())
    schema = pa.schema(
        (column, pa.list_(pa.float32()) if type_name == "vector" else type_name)
        for column, type_name in fields
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def create_documents_df(spark, texts):
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df, *column_names):
    """Add dummy columns whose names collide with those used by the operator under test."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def write_corpus(corpus_dir, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            Path(corpus_dir, f"{name}.parquet"),
        )
    return str(corpus_dir)


def run_sql(corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))

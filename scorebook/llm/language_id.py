"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each text is lowercased and padded with spaces, and every run of characters other than letters and
combining marks is collapsed to one space. Tasks count the n-grams of all labelled texts by hash
bucket, and Spark sums the partial counts. The model is a single matrix of log probabilities whose
size is independent of the corpus size. It is broadcast, and each batch of texts is scored by
multiplying its sparse count matrix by the model matrix.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.texts import (
    lengths_to_offsets,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"

# Maximum model size to collect and broadcast. Fits 256 languages at the default bucket count.
MAX_MODEL_BYTES = 256 << 20

# Per-task memory limits: the approximate working array size and the maximum buffered counts.
_WORKING_CELLS = 1 << 18
_COUNTED_CELLS = 1 << 24

# Number of dense stripes the aggregated count matrix is split into for collection.
_STRIPES = 1 << 10

_PREDICTION_SCHEMA = pa.schema(
    dict(
        lang_pred=pa.string(),
        score=pa.float64(),
        runner_up=pa.string(),
        margin=pa.float64(),
    )
)

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A sparse text-by-bucket matrix. The ``buckets`` of text ``rows[i]`` begin at ``starts[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= 30:
            raise ValueError(
                "An n-gram needs at least one character, and a bucket 1 to 30 bits"
            )

    @property
    def buckets(self) -> int:
        """The number of buckets, also the sentinel index for n-grams that cross a text boundary."""
        return 1 << self.bits

    def of(
        self, texts: pa.Array, chunk_size: int = _WORKING_CELLS
    ) -> Iterator[SparseCounts]:
        """Yield matrices of at most ``chunk_size`` entries that sum to the texts' n-gram counts."""
        symbols, offsets = _encode_symbols(texts)
        symbols = np.pad(symbols, (0, self.longest))
        for chunk_start in range(0, offsets[-1], chunk_size):
            size = min(chunk_size, offsets[-1] - chunk_start)
            rows = np.flatnonzero(
                (offsets[1:] > chunk_start) & (offsets[:-1] < chunk_start + size)
            )
            starts = np.maximum(offsets[rows] - chunk_start, 0)
            ends = offsets[rows + 1] - chunk_start
            hashes = np.zeros(size, np.uint32)
            invalid_idx = np.empty(0, np.int64)
            for step in range(self.longest):
                hashes ^= hashes >> np.uint32(15)
                hashes += symbols[chunk_start + step : chunk_start + step + size]
                hashes *= _HASH_MULTIPLIER
                buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                buckets[invalid_idx] = self.buckets
                yield SparseCounts(rows, starts, buckets)
                last_idx = ends - step - 1
                invalid_idx = np.append(
                    invalid_idx, last_idx[(last_idx >= starts) & (last_idx < size)]
                )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: language priors and a row of log probabilities per n-gram bucket."""

    ngrams: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return the joint log probability of each (text, language) pair."""
        joint = np.tile(self.log_priors, (len(texts), 1))
        for counts in self.ngrams.of(
            texts, max(_WORKING_CELLS // len(self.languages), 1)
        ):
            ngram_log_probs = self.log_probabilities.take(counts.buckets, axis=0)
            joint[counts.rows] += np.add.reduceat(
                ngram_log_probs, counts.starts, dtype=np.float64
            )
        return joint

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the four prediction fields described in :func:`with_language` for each text."""
        top_langs, runner_ups = (
            np.full(len(texts), default, object) for default in (UNDETERMINED, None)
        )
        scores, margins = np.zeros((2, len(texts)))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_idx):
            valid_texts = texts.take(valid_idx)
            labels = np.array(self.languages, object)
            joint = self.log_joint(valid_texts)
            log_gaps = joint.max(axis=1, keepdims=True) - joint
            ranking = log_gaps.argsort(axis=1, kind="stable")
            top_langs[valid_idx], scores[valid_idx] = labels[ranking[:, 0]], 1 / np.exp(
                -log_gaps
            ).sum(axis=1)
            if len(labels) > 1:
                runner_up_gap = log_gaps[np.arange(len(valid_texts)), ranking[:, 1]]
                runner_ups[valid_idx] = labels[ranking[:, 1]]
                margins[valid_idx] = (
                    runner_up_gap / pc.utf8_length(valid_texts).to_numpy()
                )
        return pa.record_batch(
            [top_langs, scores, runner_ups, margins], schema=_PREDICTION_SCHEMA
        ).to_struct_array()


def fit_language_model(
    labelled_df: DataFrame,
    ngrams: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, without sampling.

    Rows are not deduplicated, a null or empty text contributes only to its language's prior, and
    other columns are ignored. N-grams unseen in every language do not affect predictions. Empty
    input gives a model with no languages. Raises ``ValueError`` before reading any text if the
    model would exceed ``max_model_bytes``; reduce ``bits`` to fit more languages.
    """
    training_df = labelled_df.where(col("lang").isNotNull()).select(
        sanitize_text("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    max_languages = max_model_bytes // (ngrams.buckets * np.dtype(np.float32).itemsize)
    docs_per_language = dict(
        training_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"{max_model_bytes} bytes hold only {max_languages} languages; use fewer bits"
        )
    languages = sorted(docs_per_language)

    matrix = _build_count_matrix(training_df, ngrams, languages)
    seen = matrix.any(axis=1)
    smoothed = matrix[seen] + np.float32(smoothing)
    matrix[seen] = np.log(smoothed / smoothed.sum(axis=0, dtype=np.float64))
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], np.float64
    )
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), matrix
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``runner_up`` and ``margin``, based only on the full ``text``.

    ``score`` is the posterior probability, so it is close to 1 for any long text. To detect texts
    in mixed or unknown languages, use ``margin``: the log probability difference from the
    ``runner_up`` per character, which does not grow with length. It is 0 without a runner-up.

    A text that is null or has no letters gets 'und', a score of 0 and no runner-up, as does every
    text if the model has no languages. Ties resolve to the language that sorts first. Rows are
    scored independently. Existing columns with these four names are overwritten, and all others
    pass through.
    """
    broadcast_matrix = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    model_without_matrix = replace(model, log_probabilities=None)

    def predict(texts: pa.Array) -> pa.Array:
        return replace(
            model_without_matrix, log_probabilities=broadcast_matrix.value
        ).predict(texts)

    prediction = make_text_udf(
        predict, from_arrow_schema(_PREDICTION_SCHEMA).simpleString()
    )("text")
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_SCHEMA.names}
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts and their boundary offsets."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").astype(
        np.intp
    )
    symbol_lookup = np.full(
        code_points.max(initial=0) + 1, _SPACE_CODE_POINT, np.uint32
    )
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_lookup[code_point] = code_point
    symbols = symbol_lookup[code_points]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded], np.int64))
    keep_mask = symbols != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _build_count_matrix(
    training_df: DataFrame, ngrams: NgramHasher, languages: list[str]
) -> np.ndarray:
    """Return n-gram counts by bucket and language, collecting no more data than the matrix holds."""
    num_stripes = min(_STRIPES, ngrams.buckets)

    def to_dense_stripe(counts: pa.Table) -> pa.Table:
        buckets, language_ids, totals = (
            counts[name].to_numpy() for name in ("bucket", "language", "n")
        )
        cells = np.zeros((ngrams.buckets // num_stripes, len(languages)), np.float32)
        cells[buckets // num_stripes, language_ids] = totals
        return pa.table({"stripe": counts["stripe"][:1], "cells": [cells.tobytes()]})

    stripes_df = (
        training_df.mapInArrow(
            partial(_count_ngrams, ngrams, languages),
            "language int, bucket int, n long",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumn("stripe", col("bucket") % num_stripes)
        .groupBy("stripe")
        .applyInArrow(to_dense_stripe, "stripe int, cells binary")
    )
    matrix = np.zeros((ngrams.buckets + 1, len(languages)), np.float32)
    for stripe, cells in stripes_df.collect():
        matrix[stripe:-1:num_stripes] = np.frombuffer(cells, np.float32).reshape(
            -1, len(languages)
        )
    return matrix


def _count_ngrams(
    ngrams: NgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts, flushing least recently used languages to bound memory."""
    counts_by_language: dict[int, np.ndarray] = {}

    def flush(language_id: int) -> pa.RecordBatch:
        counts = counts_by_language.pop(language_id)[: ngrams.buckets]
        buckets = np.flatnonzero(counts).astype(np.int32)
        return pa.record_batch(
            {
                "language": np.full_like(buckets, language_id),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )

    for batch in iter_text_slices(batches):
        language_ids = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        for language_id in np.unique(language_ids).tolist():
            if language_id in counts_by_language:
                counts = counts_by_language.pop(language_id)
            else:
                counts = np.zeros(ngrams.buckets + 1, np.int64)
            for chunk in ngrams.of(batch["text"].filter(language_ids == language_id)):
                np.add.at(counts, chunk.buckets, 1)
            counts_by_language[language_id] = counts
            if len(counts_by_language) * ngrams.buckets > _COUNTED_CELLS:
                yield flush(next(iter(counts_by_language)))
    yield from map(flush, list(counts_by_language))

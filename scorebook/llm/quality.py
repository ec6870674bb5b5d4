"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from scorebook.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from scorebook.llm.repetition import (
    duplicate_lines,
    split_lines,
    flag_duplicates,
    count_repeated_ngram_words,
)
from scorebook.llm.sampling import sample_by_id
from scorebook.llm.texts import Words, make_text_udf, segment_sums

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3

# Each feature is the fraction of a text's words that match the pattern.
_WORD_PATTERNS = {
    "words_with_symbols": r"[#*$%&|<>{}\\^~=_]",
    "words_with_digits": r"[0-9]",
    "words_without_letters": r"^\PL*$",
    "capitalised_words": r"^\p{Lu}",
    "upper_case_words": r"^\p{Lu}\p{Lu}",
    "sentence_ends": r"[.?。]$",
    "clause_ends": r"[,;:]$",
    "exclamations": r"!$",
}


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic features for each text, keyed by name. Empty texts get zeros."""
    words, lines = Words.of(texts), split_lines(texts)
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.counts, 1)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return segment_sums(values, words.offsets) / word_count

    lengths = pc.utf8_length(words.vocabulary)
    return {
        "words": words.counts,
        "words_per_line": words.counts / line_count,
        "word_length": mean_over_words(lengths),
        "short_words": mean_over_words(pc.less_equal(lengths, 3)),
        "words_seen_before": segment_sums(flag_duplicates(words), words.offsets)
        / word_count,
        "words_in_repeated_pairs": count_repeated_ngram_words(words, 2) / word_count,
        "duplicate_lines": duplicate_lines(lines) / line_count,
        **{
            name: mean_over_words(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from text features alone.

    Trains on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``. Labels other
    than 0 and 1 and labels with no matching document are ignored. Multiple labels for a document
    are averaged. With no labels, the model scores every text 0.5. Other columns in either table
    are ignored.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    features_udf = make_text_udf(
        lambda texts: _to_list_array(_build_feature_matrix(texts)), "array<double>"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sample_by_id(valid_labels, max_rows)), "doc_id")
        .select(
            xxhash64("doc_id").alias("lot"),
            features_udf("text").alias("values"),
            "label",
        )
        .orderBy("lot", "values")
        .limit(max_rows)
        .toArrow()
    )
    features = np.array(examples["values"].to_pylist(), ndmin=2)
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )
    return score_udf(text)


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving duplicates and all columns."""
    return documents.filter(quality_score(model) >= min_score)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the 20% holdout set used to evaluate accuracy."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix), pa.list_(pa.float64()))

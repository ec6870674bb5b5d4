"""Exact counts of repeated words and lines within each text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.texts import Words, byte_lengths, segment_sums


def count_repeated_ngram_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of ``width`` words."""
    ngram_ids, starts = words.windows(width)
    for offset in range(width):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(width):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.offsets)


def flag_duplicates(tokens: Words) -> np.ndarray:
    """Flag each word or line that duplicates an earlier one in the same text."""
    text_indices, _ = tokens.windows(1)
    return pd.Index(text_indices * len(tokens.vocabulary) + tokens.codes).duplicated()


def split_lines(texts: pa.Array) -> Words:
    """Split each text into its non-empty lines."""
    return Words.from_lists(pc.split_pattern(texts, "\n"))


def duplicate_lines(lines: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines.vocabulary)) > 0
    return segment_sums(flag_duplicates(lines) & has_word[lines.codes], lines.offsets)

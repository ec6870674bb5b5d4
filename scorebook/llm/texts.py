"""Vectorized text processing within a task, using Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Process texts in slices of about this many bytes to keep intermediate arrays small.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def iter_slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)])


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with a bounded amount of ``text``. Individual texts are never split."""
    for batch in batches:
        for start, end in iter_slice_bounds(byte_lengths(batch["text"]), limit):
            yield batch[start:end]
    # Python workers are reused across tasks and would otherwise retain Arrow's peak allocation.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap a function over an array of texts as an Arrow UDF on a sanitized text column."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(byte_lengths(texts), limit)
        return pa.concat_arrays([func(texts[start:end]) for start, end in bounds])

    return lambda column: apply_in_slices(sanitize_text(column))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of many texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``.

    A code is an index into ``vocabulary``, so equal codes mean equal words.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on spaces, tabs, line breaks, vertical tabs and form feeds."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        tokens = lists.flatten()
        non_empty = byte_lengths(tokens) > 0
        list_offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        encoded = tokens.dictionary_encode()
        return cls(
            lengths_to_offsets(non_empty)[list_offsets],
            encoded.indices.to_numpy()[non_empty],
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined = mix_hashes(combined + hashes[offset : offset + num_windows])
    return combined

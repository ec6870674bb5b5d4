"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes match well-formed values. A character-level BiLSTM-CRF also scans the full text and
adds what they miss, such as national phone numbers, mistyped card numbers and addresses written
with ``[at]``. The tagger runs on overlapping windows. Conflicting spans are then resolved over the
whole text, preferring the window with the most context on both sides.
"""

import random
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, size, when, xxhash64
from pyspark.sql.types import StructType

from scorebook.llm.bilstm_crf import Tagger, train
from scorebook.llm.pii_examples import (
    LabelledText,
    split_passages,
    generate_training_windows,
)
from scorebook.llm.pii_patterns import (
    PII_KINDS,
    SECRET_PATTERN,
    Span,
    is_plausible,
    find_regex_spans,
    find_secret_spans,
)
from scorebook.llm.texts import (
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    sanitize_text,
)
from scorebook.sources.row_batches import flat_map

MAX_TRAINING_PASSAGES = 2000
PASSAGE_CHARS = 2000

# Sampling weight of a passage that contains a span, relative to one that does not.
_SPAN_SAMPLING_WEIGHT = 100

# Inference runs on every character of the corpus, so keep the network as small as possible.
EMBEDDING_WIDTH = 5
HIDDEN_UNITS = 8

# Any value shorter than the overlap is fully contained in at least one window.
WINDOW_CHARS = 384
OVERLAP_CHARS = 48

_WINDOWS_PER_BATCH = 768
_TRAINING_WINDOW_CHARS = 64
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, (pa.string(), *[pa.int64()] * 2, pa.bool_())))
)

# Each character class maps to one input symbol. The rest map to "other letter" or "other".
_SYMBOL_CLASSES = (
    " \t",
    "\n\r",
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"@.+-_()[]:/,%",
    "\"'<>",
    "!?;",
)


def _build_symbol_table() -> np.ndarray:
    other = len(_SYMBOL_CLASSES)
    other_letter = len(_SYMBOL_CLASSES) + 1
    table = np.array(
        [other_letter if chr(code).isalpha() else other for code in range(0x3100)], "u1"
    )
    for symbol, characters in enumerate(_SYMBOL_CLASSES):
        table[[ord(character) for character in characters]] = symbol
    return table


_SYMBOL_TABLE = _build_symbol_table()


def label_by_patterns(documents: DataFrame) -> DataFrame:
    """Label each ``text`` with regex ``spans``, for use when no manual labels are available."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_batch_regex_spans(texts), _ARROW_SPANS_TYPE)

    return documents.select(
        "text", make_text_udf(label_batch, _SPANS_TYPE)("text").alias("spans")
    )


def fit_tagger(
    labelled: DataFrame,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = 300,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, each with ``kind``, ``start`` and ``end``.

    Training data comes from :func:`sample_training_passages`. If the input is empty, only
    synthetic surrogates are used.
    """
    return train_tagger(sample_training_passages(labelled, max_passages), steps, seed)


def sample_training_passages(
    labelled: DataFrame, max_passages: int, passage_chars: int = PASSAGE_CHARS
) -> list[LabelledText]:
    """Split the texts into passages and sample at most ``max_passages`` of them.

    Sampling is by hash, independent of position in the text, and oversamples passages with spans.
    Null or empty texts are ignored, as are spans that are null, out of bounds or of unknown kind.
    """

    def split_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            row_spans = [
                (span["kind"], span["start"], span["end"]) for span in row["spans"]
            ]
            for text, spans in split_passages(row["text"], row_spans, passage_chars):
                yield {"text": text, "spans": [Span(*span, False) for span in spans]}

    def is_valid_span(span: Column) -> Column:
        return span["kind"].isin(*PII_KINDS) & (span["start"] < span["end"])

    spans = coalesce(F.filter("spans", is_valid_span), array())
    rows = labelled.select(sanitize_text("text").alias("text"), spans.alias("spans"))
    passages = flat_map(
        rows, split_rows, StructType.fromDDL(f"text string, spans {_SPANS_TYPE}")
    )
    sample_key = (xxhash64("text") + 2.0**63) / when(
        size("spans") > 0, _SPAN_SAMPLING_WEIGHT
    ).otherwise(1)
    sample = passages.orderBy(sample_key, "spans").limit(max_passages).collect()
    return [(text, [span[:3] for span in spans]) for text, spans in sample]


def train_tagger(
    labelled: Sequence[LabelledText], steps: int = 300, seed: int = 0
) -> Tagger:
    """Train a tagger on in-memory texts and spans."""
    tags = np.arange(2 * len(PII_KINDS) + 1)
    prev_tag, next_tag = tags[:, None], tags[None, :]
    allowed_transitions = (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
    rng = np.random.default_rng(seed)
    tagger = Tagger.initial(
        _SYMBOL_TABLE.max() + 1, allowed_transitions, rng, EMBEDDING_WIDTH, HIDDEN_UNITS
    )
    windows = generate_training_windows(
        labelled, _TRAINING_WINDOW_CHARS, random.Random(seed)
    )

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            texts, labels = zip(*islice(windows, 32))
            yield _encode_chars("".join(texts)).reshape(len(texts), -1).T, np.stack(
                labels, axis=1
            )

    train(tagger, generate_batches(), steps)
    return tagger


def detect_pii_spans(tagger: Tagger, text: Column | str = "text") -> Column:
    """Return all PII spans in a text, sorted by kind and start. Null or empty text has no spans.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern``
    flag. Tagger spans never overlap regex spans or each other.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(tagger, texts), _ARROW_SPANS_TYPE)

    return make_text_udf(detect_batch, _SPANS_TYPE, limit=1 << 22)(text)


def redact_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with its kind, e.g. ``[EMAIL]``, and credentials with ``[SECRET]``.

    Overlapping spans are merged into one placeholder. Null texts stay null, rows are processed
    independently, and all other columns pass through.
    """
    redacted = make_text_udf(partial(_redact_batch, tagger), "string", limit=1 << 22)(
        "text"
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def find_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    """Return the spans of each text in a batch, as described in :func:`detect_pii_spans`."""
    spans_by_row = _batch_regex_spans(texts)
    strings = texts.to_pylist()
    for row, candidates in _candidate_spans(tagger, strings).items():
        regex_mask = np.zeros(len(strings[row]), bool)
        for span in spans_by_row[row]:
            regex_mask[span.start : span.end] = True
        valid_candidates = {
            span: weight
            for span, weight in candidates.items()
            if not regex_mask[span.start : span.end].any()
            and is_plausible(strings[row], span)
        }
        spans = spans_by_row[row] + resolve_overlapping_spans(valid_candidates)
        spans_by_row[row] = sorted(
            spans, key=lambda span: (PII_KINDS.index(span.kind), span.start)
        )
    return spans_by_row


def resolve_overlapping_spans(weights: dict[Span, float]) -> list[Span]:
    """Select non-overlapping spans with maximum total weight (weighted interval scheduling)."""
    spans = sorted(weights, key=lambda span: (span.end, span))
    ends = [span.end for span in spans]
    predecessors = [bisect_right(ends, span.start) for span in spans]
    best_weights = [0.0]
    for span, predecessor in zip(spans, predecessors):
        best_weights.append(
            max(best_weights[-1], best_weights[predecessor] + weights[span])
        )
    selected, i = [], len(spans)
    while i:
        if best_weights[i] > best_weights[i - 1]:
            selected.append(spans[i - 1])
            i = predecessors[i - 1]
        else:
            i -= 1
    return selected[::-1]


def _encode_chars(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


def _batch_regex_spans(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        find_regex_spans(text.as_py()) if may_match else []
        for text, may_match in zip(texts, prefilter_mask)
    ]


def _candidate_spans(tagger: Tagger, texts: list[str]) -> dict[int, dict[Span, float]]:
    """Decode candidate spans per text, weighted by length and distance from the window edge."""
    stride = WINDOW_CHARS - OVERLAP_CHARS
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = np.maximum(-((OVERLAP_CHARS - lengths) // stride), lengths > 0)
    padded_lengths = window_counts * stride + OVERLAP_CHARS
    symbols = _encode_chars(
        "".join(map(str.ljust, texts, padded_lengths.tolist())).ljust(WINDOW_CHARS)
    )
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    starts = lengths_to_offsets(padded_lengths)[row_indices] + window_offsets
    windows = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW_CHARS)

    candidates = defaultdict(lambda: defaultdict(float))
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = windows[starts[batch_start : batch_start + _WINDOWS_PER_BATCH]]
        tags = tagger.decode(np.ascontiguousarray(batch.T, np.intp)).T
        for window, kind, start, end in _decode_tags(tags):
            row = int(row_indices[batch_start + window])
            offset = int(window_offsets[batch_start + window])
            span = Span(kind, offset + start, min(offset + end, len(texts[row])), False)
            candidates[row][span] += (end - start) * (
                1 + min(start, WINDOW_CHARS - end)
            )
    return candidates


def _decode_tags(tags: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    for window in np.flatnonzero(tags.any(axis=1)).tolist():
        row = np.append(tags[window], 0)
        boundaries = np.flatnonzero((row == 0) | (row % 2 == 1))
        for i in np.flatnonzero(row[boundaries]).tolist():
            yield window, PII_KINDS[row[boundaries[i]] // 2], int(boundaries[i]), int(
                boundaries[i + 1]
            )


def _redact_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Redact each text, returning null for unchanged ones to avoid sending them back to the JVM."""

    def replace_spans(text: str, spans: list[Span]) -> str:
        parts, pos = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= pos:
                parts += [text[pos : span.start], f"[{span.kind.upper()}]"]
            pos = max(pos, span.end)
        return "".join(parts) + text[pos:]

    spans_by_row = find_spans(tagger, texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, SECRET_PATTERN)).tolist():
        spans_by_row[row] += find_secret_spans(texts[row].as_py())
    pairs = zip(texts, spans_by_row)
    redacted = [
        replace_spans(text.as_py(), spans) if spans else None for text, spans in pairs
    ]
    return pa.array(redacted, pa.string())

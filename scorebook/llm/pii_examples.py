"""Generate labelled text windows for training the PII tagger.

Real PII is rare and covers only a few formats, so the data is augmented with random surrogates in
many formats and with hard negatives. The labelled texts provide the surrounding context.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np

from scorebook.llm.pii_patterns import PII_KINDS

# Placeholders: 9 is a digit, N a number up to 255, X a hex digit, W a word and T a short word.
SURROGATE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W_W9@W-W.T",
        "W+W@W.T.T",
        "W[at]W.T",
        "W(at)W.T",
        "W [at] W.T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+99 999 999999",
        "(999) 999-9999",
        "999-999-9999",
        "+9-999-999-9999",
    ),
}

# Templates for dates, versions, amounts, hashes and handles, which are not PII.
HARD_NEGATIVE_TEMPLATES = (
    "9",
    "99",
    "9999",
    "999999",
    "9.9",
    "9.99.9",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "$9,999.99",
    "99%",
    "(9999)",
    "9999-9999",
    "+9",
    "W9",
    "W.T",
    "@W",
    "W-W",
    "[W]",
    "W###",
    "W%%%",
    "W!!",
    "|",
    "W W",
    'W = "' + "X" * 32 + '"',
    "X" * 12,
    "X" * 24,
)

_CONTEXT_AFFIXES = (("", ""),) * 8 + (
    ("", "."),
    ("", ","),
    ("", "!!"),
    ("", "***"),
    ("<", ">"),
    ('"', '"'),
    ("W:", ""),
    ("", "\n"),
)

# Approximate fraction of windows that contain a labelled span in its original context.
_REAL_VALUE_RATIO = 0.15

LabelledText = tuple[str, Sequence[tuple[str, int, int]]]


def encode_bio_tags(length: int, spans: Sequence[tuple[str, int, int]]) -> np.ndarray:
    """Return a BIO tag per character: 0 for O, an odd number for B, and the next number for I."""
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        if 0 <= start < end <= length and not tags[start:end].any():
            tags[start:end] = 2 * PII_KINDS.index(kind) + 2
            tags[start] -= 1
    return tags


def split_passages(
    text: str, spans: Sequence[tuple[str, int, int]], size: int
) -> Iterator[LabelledText]:
    """Split a text into passages of ``size`` characters, extended as needed to keep spans whole."""
    valid_spans = (span for span in spans if 0 <= span[1] < span[2] <= len(text))
    pending = sorted(valid_spans, key=lambda span: span[1], reverse=True)
    passage_start = 0
    while passage_start < len(text):
        passage_end = passage_start + size
        passage_spans = []
        while pending and pending[-1][1] < passage_end:
            kind, start, end = pending.pop()
            passage_spans.append((kind, start - passage_start, end - passage_start))
            passage_end = max(passage_end, end)
        yield text[passage_start:passage_end], passage_spans
        passage_start = passage_end


def generate_training_windows(
    labelled: Sequence[LabelledText], length: int, rng: random.Random
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield windows of ``length`` characters and their tags indefinitely, never truncating spans."""
    tagged_texts = [
        (text, encode_bio_tags(len(text), spans)) for text, spans in labelled if text
    ]
    labelled_spans = [
        (text, kind, start, end)
        for text, spans in labelled
        for kind, start, end in spans
    ]
    span_starts = [
        (tagged, pos)
        for tagged in tagged_texts
        for pos in np.flatnonzero(tagged[1] % 2)
    ]

    def sample_context() -> str:
        size = rng.randint(0, length // 2)
        if tagged_texts and rng.random() < 0.8:
            text, tags = rng.choice(tagged_texts)
            pos = rng.randrange(len(text))
            return "" if tags[pos : pos + size].any() else text[pos : pos + size]
        return " ".join(
            _fill_template(rng.choice(("W", "T", "W.", "W,")), rng)
            for _ in range(size // 6)
        )

    def sample_value() -> tuple[str | None, str]:
        draw = rng.random()
        if draw < 0.35:
            return None, _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
        if draw < 0.45 and labelled_spans:
            text, kind, start, end = rng.choice(labelled_spans)
            return kind, text[start:end]
        kind = rng.choice(PII_KINDS)
        return kind, _fill_template(rng.choice(SURROGATE_TEMPLATES[kind]), rng)

    def sample_real_window() -> tuple[str, np.ndarray] | None:
        (text, tags), start = rng.choice(span_starts)
        window_start = max(start - rng.randint(0, length // 2), 0)
        padded_tags = np.append(
            tags[window_start : window_start + length + 1], [0] * length
        )[: length + 1]
        truncates_span = any(tag and tag % 2 == 0 for tag in padded_tags[[0, -1]])
        window = text[window_start : window_start + length].ljust(length)
        return None if truncates_span else (window, padded_tags[:-1].astype(np.uint8))

    while True:
        if (
            span_starts
            and rng.random() < _REAL_VALUE_RATIO
            and (real_window := sample_real_window())
        ):
            yield real_window
        window, spans = "", []
        while len(window) < length:
            (kind, text), (prefix, suffix) = sample_value(), rng.choice(
                _CONTEXT_AFFIXES
            )
            window = f"{window}{sample_context()} {_fill_template(prefix, rng)}".lstrip(
                " "
            )
            if not kind or len(window) + len(text) <= length:
                spans += [(kind, len(window), len(window) + len(text))] if kind else []
                window += f"{text}{suffix} "
        uppercased = window.upper()
        window = (
            uppercased
            if rng.random() < 0.08 and len(uppercased) == len(window)
            else window
        )
        yield window[:length], encode_bio_tags(length, spans)


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "N":
            return str(rng.randint(0, rng.choice((20, 255, 255))))
        if match[0] in "WT":
            size = rng.randint(2, 8 if match[0] == "W" else 3)
            word = "".join(rng.choices(string.ascii_lowercase, k=size))
            return word.title() if rng.random() < 0.1 else word
        alphabet = string.digits if match[0][0] == "9" else string.hexdigits[:16]
        return "".join(rng.choices(alphabet, k=len(match[0])))

    return re.sub("9+|X+|[NWT]", fill_placeholder, template)

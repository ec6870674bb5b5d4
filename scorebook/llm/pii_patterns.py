"""PII kinds and the strict regexes that match their well-formed values."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind stops matches from starting inside a run of digits, which avoids quadratic time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Permissive patterns that a value of each kind must match, even if it is loosely formatted.
_LOOSE_PATTERNS = {
    "email": re.compile(r"\w\S* ?(?:@|\[at\]|\(at\)) ?\w.*\w", re.IGNORECASE),
    "ip": re.compile(r"[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ .-]?[0-9]){12,18}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){7,14}"),
}

# Credentials: long values assigned to names like "password", bearer tokens, keys with well-known
# prefixes, and private key bodies. Each alternative captures the secret in its only group.
SECRET_PATTERN = "|".join(
    (
        r"""(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)["']? ?[=:] ?"""
        r"""["']?([A-Za-z0-9+/_-]{16,}=*)""",
        r"\bBearer ([A-Za-z0-9._~+/-]{20,}[A-Za-z0-9=])",
        r"\b(AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{30,}|sk[-_](?:[a-z]+[-_])?[A-Za-z0-9]{20,})",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{64,})-----END",
    )
)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def find_regex_spans(text: str) -> list[Span]:
    """Find well-formed PII values in linear time, sorted by kind and start.

    Each kind's regex yields its leftmost non-overlapping matches, which are then validated: IP
    octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check,
    and phone numbers must have 8 to 15 digits.
    """
    spans = [Span("email", start, end, True) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, lambda value: 8 <= len(_digits(value)) <= 15),
    ):
        matches = (match for match in pattern.finditer(text) if is_valid(match[0]))
        spans += [Span(kind, *match.span(), True) for match in matches]
    return spans


def find_secret_spans(text: str) -> list[Span]:
    """Find credentials in a text. They are not PII, but must also be kept out of training data."""
    matches = re.finditer(SECRET_PATTERN, text, re.ASCII)
    return [Span("secret", *match.span(match.lastindex), True) for match in matches]


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span matches its kind's loose pattern without splitting a word or number."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    is_delimited = not any(char.isascii() and char.isalnum() for char in adjacent_chars)
    return is_delimited and bool(
        _LOOSE_PATTERNS[span.kind].fullmatch(text, span.start, span.end)
    )


def _find_emails(text: str) -> list[tuple[int, int]]:
    """Find email addresses by scanning backwards from each ``@`` to avoid rescanning long words."""
    spans, prev_end = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            spans.append((start, prev_end := domain.end()))
    return spans


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0

"""Executor-side streaming parser that splits a very large match document into fragments.

Spark can only parse JSON that fits in a single value. This module streams a document and emits its
header, each innings' team and each batch of overs as standalone documents, preserving the original
text. Schema validation is left to the same parser that handles all other documents.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator

from scorebook.sources.row_batches import MAX_VALUE_BYTES, batch_by_size

# Target size of a batch of overs, in characters.
FRAGMENT_CHARS = 1 << 20

REASON_INVALID_UTF8 = "not valid UTF-8"
REASON_EMPTY_FILE = "empty file"
REASON_NOT_AN_OBJECT = "not a JSON object"
REASON_MALFORMED_JSON = "malformed or cut-off JSON"
REASON_SCHEMA_MISMATCH = "a value does not fit the document schema"

# A number, literal (e.g. "false") or escape this close to the end of the buffer may be truncated.
_LOOKAHEAD_CHARS = 16

_WHITESPACE = re.compile(r"[ \t\r\n]*")


class _InvalidDocumentError(Exception):
    """Raised when a document is invalid. The message is the rejection reason."""


def split_document(
    chunks: Iterable[bytes], fragment_chars: int = FRAGMENT_CHARS
) -> Iterator[dict]:
    """Yield a document's fragments as records with a ``content`` key.

    Innings fragments also carry ``innings_before``, the zero-based innings index. The last record
    is the header, or an ``error`` record if the document is invalid.
    """
    reader = _Reader(chunks, fragment_chars)
    header = "null"
    try:
        if reader.peek() != "{":
            raise _InvalidDocumentError(
                REASON_NOT_AN_OBJECT if reader.peek() else REASON_EMPTY_FILE
            )
        for key in reader.fields("info", "innings"):
            if key == "info":
                header = reader.value()
                continue
            for innings_index in reader.elements():
                for field in _iter_innings_fields(reader, fragment_chars):
                    content = b'{"innings":[{%b}]}' % field.encode()
                    yield {"innings_before": innings_index, "content": content}
        reader.drain()
        yield {"content": b'{"info":%b}' % header.encode()}
    except _InvalidDocumentError as error:
        yield {"error": str(error)}
    except UnicodeDecodeError:
        yield {"error": REASON_INVALID_UTF8}
    except (ValueError, RecursionError):
        yield {"error": REASON_MALFORMED_JSON}


def _iter_innings_fields(reader: "_Reader", fragment_chars: int) -> Iterator[str]:
    for key in reader.fields("team", "overs"):
        if key == "team":
            yield f'"team":{reader.value()}'
        else:
            overs = (reader.value() for _ in reader.elements())
            yield from (
                f'"overs":[{",".join(batch)}]'
                for batch in batch_by_size(overs, len, fragment_chars)
            )


class _Reader:
    """Streaming reader for JSON objects and arrays. Uses ``json`` to find where each value ends."""

    def __init__(self, chunks: Iterable[bytes], step: int):
        slices = (
            chunk[start : start + step]
            for chunk in chunks
            for start in range(0, len(chunk), step)
        )
        self._more = codecs.iterdecode(slices, "utf-8")
        self._text = ""
        self._at = 0
        # ``len`` discards objects as soon as they are parsed, and ``int`` rejects NaN and Infinity.
        self._decoder = json.JSONDecoder(object_pairs_hook=len, parse_constant=int)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at end of input."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def fields(self, *keys: str) -> Iterator[str]:
        """Yield each requested key of the next object, positioned at its value. Skip other keys."""
        seen = set()
        for _ in self._members("{", "}"):
            if self.peek() != '"':
                raise _InvalidDocumentError(REASON_MALFORMED_JSON)
            key = json.loads(self.value())
            self._take(":")
            if key in seen:
                raise _InvalidDocumentError(f"the key {key!r} is repeated")
            if key in keys:
                seen.add(key)
                yield key
            else:
                self._skip()

    def elements(self) -> Iterator[int]:
        """Yield the index of each element of the next array, positioned at that element."""
        return self._members("[", "]")

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while (end := self._end_of_value()) is None:
            if not self._read_more():
                end = self._decoder.raw_decode(self._text, self._at)[1]
                break
        text, self._at = self._text[self._at : end], end
        return text

    def drain(self) -> None:
        """Consume any trailing input to verify that it is also valid UTF-8."""
        for _ in self._more:
            pass

    def _members(self, open_token: str, close_token: str) -> Iterator[int]:
        if self.peek() != open_token:
            if self.peek() != "n" or self.value() != "null":
                raise _InvalidDocumentError(
                    REASON_SCHEMA_MISMATCH if self.peek() else REASON_MALFORMED_JSON
                )
            return
        self._take(open_token)
        index = 0
        token = self._take(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield index
            index = index + 1
            token = self._take(",", close_token)

    def _skip(self) -> None:
        first_char = self.peek()
        if (end := self._end_of_value()) is not None:
            self._at = end
        elif first_char in ("{", "["):
            for _ in self.fields() if first_char == "{" else self.elements():
                self._skip()
        else:
            self.value()

    def _take(self, *expected_tokens: str) -> str:
        token = self.peek()
        if token not in expected_tokens:
            raise _InvalidDocumentError(REASON_MALFORMED_JSON)
        self._at += 1
        return token

    def _end_of_value(self) -> int | None:
        """Return the end offset of the next value, or None if more input is needed to find it."""
        safe_limit = len(self._text) - _LOOKAHEAD_CHARS
        try:
            end = self._decoder.raw_decode(self._text, self._at)[1]
        except json.JSONDecodeError as error:
            if error.pos < safe_limit and not error.msg.startswith(
                "Unterminated string"
            ):
                raise
            return None
        return end if end < safe_limit else None

    def _read_more(self) -> bool:
        """Refill the buffer, at least doubling the unread text to limit reparsing of long values."""
        parts, chars_read = [self._text[self._at :]], 0
        if 4 * len(parts[0]) > MAX_VALUE_BYTES:
            raise _InvalidDocumentError(
                f"a header, over or text has over {len(parts[0]):,} characters"
            )
        for text in self._more:
            parts.append(text)
            chars_read += len(text)
            if chars_read > len(parts[0]):
                break
        self._text, self._at = "".join(parts), 0
        return chars_read > 0

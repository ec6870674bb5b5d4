"""Extract anchor elements from static HTML.

The quantifiers are possessive, so the patterns neither backtrack nor recurse on large pages.
"""

import html
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from scorebook.functions.text import strip
from scorebook.schemas import STRING

_TAG_NAME_END = r"(?=[\s/>])"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+(?:>|\z)"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"<(script|style){_TAG_NAME_END}.*?(?:</\1\s*+>|\z)"
_ANCHOR_TAG = rf"</?a{_TAG_NAME_END}{_REST_OF_TAG}"
_OTHER_TAG = rf"<[/!?]?[a-z]{_REST_OF_TAG}"
_MARKUP = rf"(?is){_COMMENT}|{_SCRIPT}|({_ANCHOR_TAG})|{_OTHER_TAG}"

_OPENING_TAG = rf"<a{_TAG_NAME_END}{_REST_OF_TAG}"
_ANCHOR = rf"(?is){_OPENING_TAG}.*?(?=</?a{_TAG_NAME_END}|\z)"

_ATTRIBUTE_VALUE = rf"(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href[\s/=>])[^\s/=>]++{_ATTRIBUTE_VALUE}"
_HREF = rf"(?i)\A<a(?:{_OTHER_ATTRIBUTE})*+[\s/]*+(href{_ATTRIBUTE_VALUE})"
_HREF_VALUE = r"""(?is)\Ahref\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

_ENTITY = re.compile(r"&(?:#\w+;?|(?P<name>[A-Za-z0-9]+[;=]?))")


def anchors(page: Column | str) -> Column:
    """Return the anchors outside comments and scripts, each as its opening tag plus plain text."""
    text_and_anchor_tags = regexp_replace(page, _MARKUP, "$2")
    return regexp_extract_all(text_and_anchor_tags, lit(_ANCHOR), 0)


def anchor_text(anchor: Column | str) -> Column:
    """Return an anchor's visible text, with entities decoded and outer whitespace trimmed."""
    content = regexp_replace(anchor, rf"(?i)\A{_OPENING_TAG}", "")
    return strip(_decode_entities(content, html.unescape))


def extract_anchor_href(anchor: Column | str) -> Column:
    """Return an anchor's ``href`` with entities decoded, or null if the attribute is missing."""
    attribute = nullif(regexp_extract(anchor, _HREF, 1), lit(""))
    return strip(
        _decode_entities(
            regexp_replace(attribute, _HREF_VALUE, "$1$2$3"), _unescape_attribute
        )
    )


def _unescape_attribute(value: str) -> str:
    """Decode entities as a browser does in attributes, where ``?a=1&copy=2`` stays intact."""

    def decode(entity: re.Match) -> str:
        is_decodable = entity["name"] is None or entity["name"] in html.entities.html5
        return html.unescape(entity[0]) if is_decodable else entity[0]

    return _ENTITY.sub(decode, value)


def _decode_entities(text: Column, unescape: Callable[[str], str]) -> Column:
    """Decode HTML entities with a pandas UDF, since Spark has no built-in for them.

    Only the few strings that contain ``&`` are sent to Python.
    """

    @pandas_udf(STRING)
    def decode_entities(texts: pd.Series) -> pd.Series:
        return texts.map(unescape, na_action="ignore")

    return coalesce(decode_entities(when(text.contains("&"), text)), text)

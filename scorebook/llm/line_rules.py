"""Remove low-quality lines from documents, and reject documents that lose too much text.

Menus, notices and keyword lists usually occupy their own lines. Filtering by line preserves a good
page with a bad footer, which a document-level rule could only keep or drop as a whole.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from scorebook.llm.repetition import (
    duplicate_lines,
    split_lines,
    count_repeated_ngram_words,
)
from scorebook.llm.texts import Words, make_text_udf, segment_sums, sanitize_text

SYMBOLS = "[#*$%&|<>]"

# Lines that consist of one of these phrases are treated as site navigation links.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "log out",
    "sign in",
    "sign up",
    "register",
    "about us",
    "contact us",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "share",
    "print",
    "click here",
)

# Short lines that contain one of these phrases are treated as legal or technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_MENU_SEPARATOR = r"[|•·›]|\s[>/](?=\s)"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for line-level and document-level filtering."""

    max_symbol_share: float = 0.1
    max_menu_item_chars: int = 25
    max_notice_chars: int = 200
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def failures(self, line: Column) -> dict[str, Column]:
        """Return a boolean column per rule category that is true if the line violates it.

        - ``punctuation``: no sentence-ending punctuation, or too many symbols or exclamation marks.
        - ``navigation``: short items delimited by separators, or common link text.
        - ``boilerplate``: a short line that contains a boilerplate phrase.
        """
        length = F.length(line)
        is_noisy = (
            regexp_count(line, lit(f"[!{SYMBOLS}]"))
            > 1 + self.max_symbol_share * length
        )
        separator_count = regexp_count(line, lit(_MENU_SEPARATOR))
        is_short = length <= self.max_notice_chars
        link_pattern = rf"^\W*+{_build_alternation(self.navigation_phrases)}\W*+$"
        return {
            "punctuation": ~line.rlike(_SENTENCE_END) | is_noisy,
            "navigation": when(
                separator_count > 0,
                length <= self.max_menu_item_chars * (separator_count + 1),
            ).otherwise(is_short & lower(line).rlike(link_pattern)),
            "boilerplate": is_short
            & lower(line).rlike(_build_alternation(self.boilerplate_phrases)),
        }


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return each document's ``clean_text``, its ``kept`` flag and the underlying metrics.

    ``base_failed`` is true if a document has too few words or too many repeated words; see
    :func:`text_statistics`. Otherwise the document is kept unless failing lines account for more
    than ``max_lost_share`` of its characters. Blank lines are preserved, and ``n_<category>_lines``
    counts the lines that violate each rule category.

    A null or empty text has no words and is not kept. Rows are evaluated independently and are not
    deduplicated. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    categories = list(rules.failures(lit("")))

    def flag_line(line: Column) -> Column:
        violations = (
            (name, rule & line.rlike(r"\S"))
            for name, rule in rules.failures(line).items()
        )
        return struct(
            line.alias("text"), *(rule.alias(name) for name, rule in violations)
        )

    def passes_rules(line: Column) -> Column:
        return ~reduce(or_, (line[category] for category in categories))

    def count_chars(lines: Column) -> Column:
        return F.length(array_join(lines["text"], ""))

    flagged_df = documents.select(
        "doc_id",
        text_statistics("text").alias("statistics"),
        transform(split(sanitize_text("text"), "\n"), flag_line).alias("lines"),
    )
    lines = col("lines")
    valid_lines = F.filter("lines", passes_rules)
    metrics_df = flagged_df.select(
        "doc_id",
        "statistics.*",
        coalesce(
            1 - try_divide(count_chars(valid_lines), count_chars(lines)), lit(0.0)
        ).alias("lost_share"),
        *(
            size(array_remove(lines[name], False)).alias(f"n_{name}_lines")
            for name in categories
        ),
        array_join(valid_lines["text"], "\n").alias("clean_text"),
    )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    detail_cols = metrics_df.drop("doc_id", *STATISTIC_FIELDS).columns
    return metrics_df.select(
        "doc_id",
        *STATISTIC_FIELDS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        *detail_cols,
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of document-level counts, with words split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters matching
    ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated trigram, including its first
    occurrence.
    """
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTIC_FIELDS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def sum_per_text(vocabulary_values: pa.Array):
        return segment_sums(vocabulary_values.to_numpy()[words.codes], words.offsets)

    counts = [
        words.counts,
        sum_per_text(pc.utf8_length(words.vocabulary)),
        sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        duplicate_lines(split_lines(texts)),
        count_repeated_ngram_words(words, width=3),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()) for count in counts], STATISTIC_FIELDS
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"

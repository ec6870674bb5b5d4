"""Column expressions for plain text, paths and names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from scorebook.schemas import STRING


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings are not blank."""
    return coalesce(text, lit("")) == ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def last_segment(path: Column | str) -> Column:
    """Return the text after the last slash of a path or URL."""
    return substring_index(path, "/", -1)


def strip_extension(name: Column | str) -> Column:
    """Drop the last extension only: ``7.v2.json`` becomes ``7.v2``."""
    return regexp_replace(name, r"(?<=[^/])\.[^./]*\z", "")


def file_stem(path: Column | str) -> Column:
    """Return the file name without its directory or last extension."""
    return strip_extension(last_segment(path))


def top_folder(path: Column | str) -> Column:
    """Return the text before the first slash, or '' if the path has no directory."""
    return regexp_extract(path, r"\A([^/]*)/", 1)


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return " ".join(unaccented.lower().split())


@pandas_udf(STRING)
def folded_name(names: pd.Series) -> pd.Series:
    """Normalize names by removing accents, lowercasing and collapsing whitespace.

    Spark has no Unicode normalization, so this runs in Python. Deduplicate the names first.
    """
    return names.map(_normalize_name, na_action="ignore")

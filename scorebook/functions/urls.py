"""Resolve link targets against a base URL, as described in RFC 3986 section 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_URL_PARTS = rf"(?s)\A({_SCHEME}|)(//[^/?#]*|)([^?#]*)(.*)"
_DOT_SEGMENT = r"\A[^?#]*/\.\.?(?:[/?#]|\z)"


def _split_url(url: Column) -> list[Column]:
    """Split a URL into scheme, authority, path and suffix (query and fragment).

    Each part keeps its delimiter, and is '' if absent.
    """
    return [regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)]


def join_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against the ``base`` URL without re-encoding it."""
    scheme, authority, path, _ = _split_url(base)
    directory = when(path == "", "/").otherwise(regexp_extract(path, r"(?s)\A.*/", 0))
    prefix = (
        when(target.rlike(rf"\A{_SCHEME}"), "")
        .when(target.startswith("//"), scheme)
        .when(target.startswith("/"), concat(scheme, authority))
        .when(target.startswith("?"), concat(scheme, authority, path))
        .when(target.startswith("#") | (target == ""), substring_index(base, "#", 1))
        .otherwise(concat(scheme, authority, directory))
    )
    return concat(prefix, target)


def remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute URL's path."""
    scheme, authority, path, suffix = _split_url(url)
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    normalized_url = concat(
        scheme, authority, array_join(resolved_segments, "/"), suffix
    )
    return when(url.rlike(_DOT_SEGMENT), normalized_url).otherwise(url)

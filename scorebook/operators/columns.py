"""Transformations applied to every column of a given data type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, to_json

from scorebook.functions.nested import is_nested
from scorebook.schemas import STRING


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in top-level string columns. Array elements are unchanged."""
    string_cols = [field.name for field in rows.schema if field.dataType == STRING]
    return rows.withColumns({name: nullif(col(name), lit("")) for name in string_cols})


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialise nested columns to JSON strings, for sinks that only support flat schemas."""
    nested_cols = [field.name for field in rows.schema if is_nested(field.dataType)]
    return rows.withColumns({name: to_json(name) for name in nested_cols})

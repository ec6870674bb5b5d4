"""Column expressions for JSON strings and nested types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, inline, struct
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from scorebook.schemas import STRING

CORRUPT_RECORD_COLUMN = "_misfit"

# Setting any option also stops Spark from pruning the schema to the fields a query reads, which
# would let an invalid value in an unread field pass validation.
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is nested, so flat formats such as CSV must serialize it as JSON."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def coalesce_empty_array(array: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(array, F.array())


def parse_json_strict(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into ``schema``, plus a corrupt-record field that :func:`fits` checks."""
    return from_json(
        text,
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, STRING)]),
        _STRICT_JSON_OPTIONS,
    )


def fits(parsed: Column) -> Column:
    """Return whether a :func:`parse_json_strict` result matches the schema at every level."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def evaluate_once(**columns: Column) -> Column:
    """Select expensive columns so that each is evaluated once per row.

    Predicate pushdown copies a projected expression into every downstream filter that uses it.
    A generator acts as an optimization barrier, so the values come from a single-row generator.
    """
    return inline(
        F.array(struct(*(column.alias(name) for name, column in columns.items())))
    )

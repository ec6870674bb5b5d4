"""Column expressions that parse, sum and divide numbers without failing on dirty values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring_index, try_divide, when

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0++)?\z"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce_zero(F.sum(value))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round half up, using decimal instead of floating-point arithmetic."""
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, places).cast("double")


def truncated_numeral(text: Column) -> Column:
    """Parse the integer part of a string like ``04`` or ``3.5``; null for ``2nd`` or ``final``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double").try_cast("int"))


def whole_number(text: Column) -> Column:
    """Parse an integer written as ``50`` or ``50.0``; null for anything else, such as ``50.5``."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )

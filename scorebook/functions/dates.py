"""Column expressions for match dates and arrival timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    date_from_unix_date,
    floor,
    transform,
    unix_seconds,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 86_400


def _parse_iso_dates(dates: Column | str) -> Column:
    # The pattern is needed because a cast also accepts "2019" and "2019-1-5".
    return transform(
        dates, lambda x: when(x.rlike(_ISO_DATE_PATTERN), x.try_cast("date"))
    )


def earliest_date(dates: Column | str) -> Column:
    """Return the earliest valid yyyy-MM-dd date in an array of strings, or null."""
    return array_min(_parse_iso_dates(dates))


def latest_date(dates: Column | str) -> Column:
    """Return the latest valid yyyy-MM-dd date in an array of strings, or null."""
    return array_max(_parse_iso_dates(dates))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

"""Route flattened matches to a format and impute their missing header fields.

A *donor* is a match that can supply a missing value. Donors are ranked by format, then by match
id as a string, then by the value itself, so the result never depends on row order.
Donors are aggregated to one row per key before the join, so a frequent venue or fixture costs
no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from scorebook.functions.cricket import format_of, format_rank
from scorebook.functions.numbers import coalesce_zero, truncated_numeral
from scorebook.functions.text import is_blank
from scorebook.operators.columns import blank_to_null
from scorebook.operators.joins import join_lookup
from scorebook.operators.ordered import OrderedGroups

# Composite key of an event. Matches are numbered within each event.
EVENT_KEY = ("format", "season", "event_name")


def with_format(matches: DataFrame) -> DataFrame:
    """Prepend a ``format`` column, which is null for an unrecognised match type."""
    return matches.select(format_of("match_type").alias("format"), "*")


def route_by_format(matches: DataFrame) -> DataFrame:
    """Add ``format`` and drop the matches that have none."""
    return with_format(matches).filter(col("format").isNotNull())


def fill_cities(matches: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill blank cities from the top-ranked donor at the same venue, and add ``city_filled``."""
    donors_by_venue = (
        donors.filter(col("venue").isNotNull() & ~is_blank("city"))
        .groupBy("venue")
        .agg(F.min(_donor_struct("city")).alias("donor"))
    )
    joined = join_lookup(matches, donors_by_venue, ["venue"])
    return _fill_from_donor(joined, "city", col("donor")).drop("donor")


def fill_event_names(matches: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill blank event names from matches between the same teams, and add ``event_name_filled``.

    A match with a city prefers donors in that city. A match with a null city prefers donors whose
    city is not ''. If there is no preferred donor, it falls back to a donor from any city.
    """
    sorted_teams = sort_array("teams")
    donors_by_city = (
        donors.filter(col("teams").isNotNull() & ~is_blank("event_name"))
        .groupBy(sorted_teams.alias("sides"), "city")
        .agg(F.min(_donor_struct("event_name")).alias("in_city"))
    )
    donors_by_teams = donors_by_city.groupBy("sides").agg(
        F.min(when(~col("city").eqNullSafe(""), col("in_city"))).alias("not_empty"),
        F.min("in_city").alias("anywhere"),
    )
    joined = join_lookup(
        matches.withColumn("sides", sorted_teams), donors_by_city, ["sides", "city"]
    )
    joined = join_lookup(joined, donors_by_teams, ["sides"])
    city = col("city")
    preferred_donor = when(city.isNull(), col("not_empty")).when(
        city != "", col("in_city")
    )
    filled = _fill_from_donor(
        joined, "event_name", coalesce(preferred_donor, "anywhere")
    )
    return filled.select(*matches.columns, "event_name_filled")


def fill_results(matches: DataFrame) -> DataFrame:
    """Record a match that has a margin but no result as a win, and add ``result_filled``."""
    should_fill = is_blank("outcome_result") & col("outcome_type").isNotNull()
    result = when(should_fill, "win").otherwise(col("outcome_result"))
    return matches.withColumns({"result_filled": should_fill, "outcome_result": result})


def number_matches(
    matches: DataFrame, tie_break: Sequence[str] = (), keep_unkeyed: bool = False
) -> DataFrame:
    """Parse ``event_match_number`` as an integer, fill missing values, and add ``number_filled``.

    Matches without a numeric value continue from their event's highest number, ordered by match id
    as a string and then by the ``tie_break`` columns. Matches with a null season or event name
    belong to no event: they are dropped, or with ``keep_unkeyed`` kept without new numbers.
    """
    has_event_key = col("season").isNotNull() & col("event_name").isNotNull()
    match_number = col("event_match_number")
    parsed = (matches if keep_unkeyed else matches.filter(has_event_key)).withColumns(
        {
            "event_match_number": truncated_numeral(match_number),
            "number_filled": truncated_numeral(match_number).isNull() & has_event_key,
            # Final tie-breaker, so distinct rows that share an id are numbered deterministically.
            "row_hash": xxhash64(to_json(struct("*"))),
        }
    )
    event_groups = OrderedGroups(EVENT_KEY, ["match_id", *tie_break, "row_hash"])
    ranged_df = event_groups.split(parsed)
    max_numbers = ranged_df.groupBy(*EVENT_KEY).agg(
        F.max(match_number).alias("greatest")
    )
    with_missing_counts = event_groups.running_sums(
        ranged_df, gaps=col("number_filled").cast("int")
    )
    next_number = (coalesce_zero("greatest") + col("gaps")).try_cast("int")
    return (
        join_lookup(with_missing_counts, max_numbers, EVENT_KEY)
        .withColumn(
            "event_match_number",
            coalesce(match_number, when(has_event_key, next_number)),
        )
        .select(*matches.columns, "number_filled")
    )


def repair(
    raw_matches: DataFrame, tie_break: Sequence[str] = (), keep_unkeyed: bool = False
) -> DataFrame:
    """Route matches by format, fill event names, cities, results and numbers, and convert '' to null.

    Donors supply their original values, and event names are filled before cities, so no imputed
    value is used to impute another.
    """
    original = route_by_format(raw_matches)
    return (
        original.transform(fill_event_names, donors=original)
        .transform(fill_cities, donors=original)
        .transform(fill_results)
        .transform(number_matches, tie_break, keep_unkeyed)
        .select(*original.columns)
        .transform(blank_to_null)
    )


def get_dropped_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the matches that :func:`repair` drops, each with the first ``reason`` that applies."""
    filled = fill_event_names(
        with_format(raw_matches), donors=route_by_format(raw_matches)
    )
    reason = coalesce(*(when(col(name).isNull(), f"no_{name}") for name in EVENT_KEY))
    return filled.withColumn("reason", reason).filter(col("reason").isNotNull())


def _donor_struct(column: str) -> Column:
    """Build a struct of the donor's sort keys followed by its value, so ``min`` picks the top donor."""
    return struct(format_rank().alias("rank"), "match_id", col(column).alias("value"))


def _fill_from_donor(matches: DataFrame, column: str, donor: Column) -> DataFrame:
    should_fill = is_blank(column) & donor.isNotNull()
    value = when(should_fill, donor["value"]).otherwise(col(column))
    return matches.withColumns({f"{column}_filled": should_fill, column: value})

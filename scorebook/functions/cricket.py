"""Column expressions for match documents and the match and deliveries tables."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    map_entries,
    size,
    try_element_at,
    when,
)

from scorebook.functions.nested import coalesce_empty_array
from scorebook.functions.numbers import total
from scorebook.schemas import FORMATS


def outcome_margin(outcome_by: Column) -> Column:
    """Return the first entry's ``key`` and ``value``: an innings and 40 runs gives 1 innings."""
    return get(map_entries(outcome_by), 0)


def last_wicket(wickets: Column) -> Column:
    """Return the last wicket that fell on a delivery, or null if there was none."""
    return try_element_at(wickets, lit(-1))


def fielder_names(wicket: Column) -> Column:
    """Return a wicket's non-blank fielder names. The result is null only if the wicket is null."""
    names = array_remove(array_compact(wicket["fielders"]["name"]), "")
    return when(wicket.isNotNull(), coalesce_empty_array(names))


def format_of(match_type: Column | str) -> Column:
    """Return the first format whose name is in the match type (``IT20`` gives t20), or null."""
    lowercase_type = lower(match_type)
    return coalesce(*(when(lowercase_type.contains(name), name) for name in FORMATS))


def format_rank() -> Column:
    """Return the 1-based position of the row's format in the order test, odi, t20."""
    return array_position(lit(list(FORMATS)), col("format"))


def is_win() -> Column:
    """Return whether the result is recorded as a win. A named winner alone does not count."""
    return col("outcome_result") == "win"


def named_teams() -> Column:
    """Return a match's distinct, non-null team names."""
    return array_distinct(array_compact("teams"))


def has_two_sides() -> Column:
    """Return whether a match lists exactly two teams, both non-null and distinct."""
    return (size("teams") == 2) & (get("teams", 0) != get("teams", 1))


def is_wicket() -> Column:
    """Return whether a wicket of any kind fell on the delivery."""
    return col("wicket_kind").isNotNull()


def ball_totals(
    count_alias: str = "deliveries", runs_alias: str = "total_runs"
) -> list[Column]:
    """Return aggregate expressions for the delivery count, total runs and ``wickets``."""
    return [
        count("*").alias(count_alias),
        total("runs_total").alias(runs_alias),
        count("wicket_kind").alias("wickets"),
    ]

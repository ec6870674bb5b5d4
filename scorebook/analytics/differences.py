"""Diff incoming match revisions against the existing data. Comparisons are null-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    when,
)

from scorebook.functions.nested import coalesce_empty_array
from scorebook.functions.numbers import total
from scorebook.operators.balls import BALL_KEY
from scorebook.operators.columns import serialize_nested_columns
from scorebook.operators.joins import with_group_aggregates
from scorebook.operators.statistics import count_by
from scorebook.schemas import DELIVERIES_SCHEMA

# The match-level fields that a correction is expected to change.
COMPARED_FIELDS = (
    "match_type",
    "season",
    "venue",
    "city",
    "dates",
    "teams",
    "toss_winner",
    "toss_decision",
    "outcome_winner",
    "outcome_type",
    "outcome_by",
    "event_name",
    "player_of_match",
)
BALL_CHANGE_TYPES = ("added", "removed", "altered")


def changed_fields(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each changed match ``field`` with its ``old_value`` and ``new_value`` as strings."""

    def unpivot_fields(matches: DataFrame, value_column: str) -> DataFrame:
        serialized = serialize_nested_columns(
            matches.select("match_id", *COMPARED_FIELDS)
        )
        string_columns = [
            col(field).cast("string").alias(field) for field in COMPARED_FIELDS
        ]
        return serialized.select("match_id", *string_columns).unpivot(
            "match_id", None, "field", value_column
        )

    old = unpivot_fields(existing, "old_value").distinct()
    new = unpivot_fields(incoming, "new_value")
    return old.join(new, ["match_id", "field"]).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def count_ball_copies(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count each distinct ball's occurrences in both inputs as ``old_copies`` and ``new_copies``."""
    old = existing.select(*DELIVERIES_SCHEMA.names, lit(True).alias("is_old"))
    combined = old.union(incoming.select(*DELIVERIES_SCHEMA.names, lit(False)))
    is_old = col("is_old")
    return combined.groupBy(*DELIVERIES_SCHEMA.names).agg(
        count_if(is_old).alias("old_copies"), count_if(~is_old).alias("new_copies")
    )


def changed_balls(ball_counts: DataFrame) -> DataFrame:
    """Return all old and new rows for each changed ball key, labelled with the ``change`` type."""
    is_old = col("old_copies") > 0
    is_new = col("new_copies") > 0
    change_type = (
        when(~bool_or(is_old), "added")
        .when(~bool_or(is_new), "removed")
        .when(bool_or(is_old != is_new), "altered")
    )
    return with_group_aggregates(ball_counts, BALL_KEY, change=change_type).filter(
        col("change").isNotNull()
    )


def summarize_changes(
    revisions: DataFrame,
    existing: DataFrame,
    field_diffs: DataFrame,
    ball_counts: DataFrame,
    ball_diffs: DataFrame,
) -> DataFrame:
    """Return one summary row per revision, from its ``existing`` match rows and the diffs above."""

    def sum_runs(count_column: str) -> Column:
        return total(col("runs_total") * col(count_column))

    ordered_fields = array_intersect(lit(list(COMPARED_FIELDS)), collect_set("field"))
    changes_by_match = (
        ball_diffs.select(*BALL_KEY, "change").distinct().groupBy("match_id")
    )
    summary = revisions.select("match_id", "file_id")
    for metrics in (
        count_by(existing, "match_id", "match_rows"),
        field_diffs.groupBy("match_id").agg(ordered_fields.alias("changed_fields")),
        changes_by_match.agg(
            *(count_if(col("change") == kind).alias(kind) for kind in BALL_CHANGE_TYPES)
        ),
        ball_counts.groupBy("match_id").agg(
            sum_runs("old_copies").alias("runs_before"),
            sum_runs("new_copies").alias("runs_after"),
        ),
    ):
        summary = summary.join(metrics, "match_id", "left")
    return summary.fillna(0).withColumn(
        "changed_fields", coalesce_empty_array("changed_fields")
    )

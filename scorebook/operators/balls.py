"""Aggregate the deliveries table, by far the largest, with minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    grouping,
    inline,
    lit,
    shiftright,
    struct,
)

from scorebook.functions.dates import earliest_date
from scorebook.operators.joins import join_lookup

INNINGS_KEY = ("match_id", "innings")
BALL_KEY = (*INNINGS_KEY, "over_number", "delivery_in_over")


def bitmap_word_and_mask(position: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask for ``position`` in a bitmap."""
    one = lit(1).cast("long")
    offset = position.bitwiseAND(63).cast("int")
    return shiftright(position, 6), call_function("shiftleft", one, offset)


def sum_over_match_join(
    deliveries: DataFrame, matches: DataFrame, by: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Sum per-ball measures over the inner join of deliveries and matches on ``match_id``.

    ``by`` names columns of either table. Duplicate rows fan out as in a regular inner join, but
    the full join is never materialised: both sides are pre-aggregated per match, and each
    subtotal is weighted by the number of match rows.
    """
    group_cols = [name for name in by if name != "match_id"]
    ball_cols = [name for name in group_cols if name in deliveries.columns]
    match_cols = [name for name in group_cols if name not in ball_cols]
    subtotals = deliveries.groupBy("match_id", *ball_cols).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    weights = matches.groupBy("match_id", *match_cols).agg(count("*").alias("_weight"))
    return (
        join_lookup(subtotals, weights, ["match_id"], "inner")
        .groupBy(*by)
        .agg(*(F.sum(col(name) * col("_weight")).alias(name) for name in measures))
    )


def preaggregate_balls(deliveries: DataFrame) -> DataFrame:
    """Aggregate each match's balls by batter, and by bowler and wicket kind, in a single scan.

    Each row has the run totals and a ``balls`` count, and ``by_batter`` identifies its grouping
    set. Either set can replace the deliveries in an analysis at the same or a coarser grain.
    """
    batter_keys = ["match_id", "batter"]
    bowler_keys = ["match_id", "bowler", "wicket_kind"]
    return deliveries.groupingSets(
        [batter_keys, bowler_keys], "batter", *bowler_keys
    ).agg(
        (grouping("batter") == 0).alias("by_batter"),
        count("*").alias("balls"),
        *(F.sum(name).alias(name) for name in ("runs_batter", "runs_total")),
    )


def ball_weight(deliveries: DataFrame) -> Column:
    """Return the number of balls per row: ``balls`` if pre-aggregated, otherwise 1."""
    return col("balls") if "balls" in deliveries.columns else lit(1)


def unpivot_roles(df: DataFrame, *roles: str) -> DataFrame:
    """Unpivot the ``roles`` columns into ``role`` and ``player``.

    Unlike ``DataFrame.unpivot``, this keeps the input partitioning known to Spark.
    """
    role_structs = (
        struct(lit(role).alias("role"), col(role).alias("player")) for role in roles
    )
    return df.select(*df.drop(*roles).columns, inline(array(*role_structs)))


def with_match_labels(df: DataFrame, matches: DataFrame, *labels: str) -> DataFrame:
    """Join each row to the distinct values of the ``labels`` columns for its ``match_id``.

    Unlike in a plain join, a match that was loaded twice counts once. Unmatched rows are dropped.
    """
    return join_lookup(
        df, matches.select("match_id", *labels).distinct(), ["match_id"], "inner"
    )


def with_match_date(df: DataFrame, matches: DataFrame, *labels: str) -> DataFrame:
    """Like :func:`with_match_labels`, but add the earliest valid date and drop rows without one."""
    match_dates = matches.groupBy("match_id", *labels).agg(
        F.min(earliest_date("dates")).alias("match_date")
    )
    return join_lookup(
        df, match_dates.filter(col("match_date").isNotNull()), ["match_id"], "inner"
    )

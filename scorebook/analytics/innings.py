"""Innings analytics: scores by over, partnerships, milestones and first-innings totals.

Duplicate balls are counted once. To handle skewed matches that are too large for one task, windows
run on data pre-aggregated to one row per over, wicket or ball position of an innings, however
many rows share the match id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    median,
    sequence,
    sort_array,
    when,
)

from scorebook.functions.cricket import ball_totals, is_wicket
from scorebook.functions.numbers import coalesce_zero, total
from scorebook.operators.balls import INNINGS_KEY, with_match_date, with_match_labels
from scorebook.operators.gathering import deduplicate_balls, merge_duplicate_balls
from scorebook.operators.ordered import OrderedGroups
from scorebook.sources.storage import staged

# Overs are bucketed into phases, and a ball is only compared with the wickets in its own phase.
OVERS_PER_PHASE = 10


def compute_over_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate balls, runs and wickets per over."""
    balls = deduplicate_balls(_drop_null_overs(deliveries))
    return balls.groupBy(*INNINGS_KEY, "over_number").agg(*ball_totals("balls", "runs"))


def with_running_score(overs: DataFrame) -> DataFrame:
    """Add the innings' cumulative ``score`` and ``wickets_down`` after each over."""
    running_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_number")
    return overs.withColumns(
        {
            "score": F.sum("runs").over(running_window),
            "wickets_down": F.sum("wickets").over(running_window),
        }
    )


def compute_partnerships(deliveries: DataFrame) -> DataFrame:
    """Return one row per partnership. A wicket ball belongs to the partnership that it ends.

    Balls are pre-aggregated into segments, each ending at the next wicket or at the end of its
    phase. Only the segments are sorted, to count the wickets that precede them.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("balls", "runs", "wickets")]
    segment_keys = (*INNINGS_KEY, "phase", "piece")
    segment_batters = array_union(collect_set("batter"), collect_set("non_striker"))
    segments = (
        _with_segment(_drop_null_overs(deliveries))
        .groupBy(*segment_keys, "batter", "non_striker")
        .agg(*ball_totals("balls", "runs"))
        .groupBy(*segment_keys)
        .agg(segment_batters.alias("batters"), *sum_exprs)
    )

    preceding_window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy("phase", "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batters = sort_array(array_distinct(flatten(collect_list("batters"))))
    return (
        segments.withColumn(
            "stand",
            (1 + coalesce_zero(F.sum("wickets").over(preceding_window))).cast("int"),
        )
        .groupBy(*INNINGS_KEY, "stand")
        .agg(batters.alias("batters"), *sum_exprs)
        .withColumn("broken", col("wickets") > 0)
        .drop("wickets")
    )


def _with_segment(balls: DataFrame) -> DataFrame:
    """Deduplicate balls and add ``phase`` and ``piece``, the ball's rank among the phase's wickets."""
    phase = floor(col("over_number") / OVERS_PER_PHASE).alias("phase")
    position = col("over_number").cast("long") * 2**31 + col("delivery_in_over")
    wicket_positions = collect_set(when(is_wicket(), position))
    segment_index = array_position(
        sort_array(array_append("falls", position)), position
    )
    deduplicated = merge_duplicate_balls(
        balls.select("*", phase), [*INNINGS_KEY, "phase"], falls=wicket_positions
    )
    return deduplicated.withColumn("piece", segment_index).drop("falls", "copies")


def find_run_milestones(
    deliveries: DataFrame, matches: DataFrame, step: int
) -> DataFrame:
    """Find the ball on which each team's all-time runs reached each multiple of ``step``.

    The running total is first computed per innings. Only the innings that cross a milestone are
    then expanded to ball level. Balls with no runs are skipped, as they cannot cross a milestone.
    """
    team_innings_keys = ("batting_team", *INNINGS_KEY)
    order_columns = ("over_number", "delivery_in_over")
    steps_after = floor(col("running_total") / step)
    steps_before = floor((col("running_total") - col("runs")) / step)
    valid_balls = _drop_null_overs(deliveries).filter(col("batting_team").isNotNull())
    scoring_balls = deduplicate_balls(valid_balls.filter(col("runs_total") > 0))
    ball_runs = staged(
        scoring_balls.groupBy(*team_innings_keys, *order_columns).agg(
            F.sum("runs_total").alias("runs")
        ),
        "scoring-balls",
    )

    team_groups = OrderedGroups(["batting_team"], ["match_date", *INNINGS_KEY])
    innings_totals = with_match_date(
        ball_runs.groupBy(*team_innings_keys).agg(F.sum("runs").alias("runs")), matches
    )
    milestone_innings = (
        team_groups.running_sums(
            team_groups.split(innings_totals), running_total=col("runs")
        )
        .filter(steps_after > steps_before)
        .select(
            *team_innings_keys,
            "match_date",
            (col("running_total") - col("runs")).alias("at_start"),
        )
    )

    innings_window = Window.partitionBy(*team_innings_keys).orderBy(*order_columns)
    milestones = sequence((steps_before + 1) * step, steps_after * step, lit(step))
    # A shuffle hash join builds on just the milestone innings; sort-merge would sort all the balls.
    return (
        ball_runs.join(
            staged(milestone_innings, "milestone-innings").hint("shuffle_hash"),
            list(team_innings_keys),
        )
        .withColumn(
            "running_total", col("at_start") + F.sum("runs").over(innings_window)
        )
        .select(
            col("batting_team").alias("team"),
            explode(when(steps_after > steps_before, milestones)).alias("milestone"),
            "match_date",
            *INNINGS_KEY,
            "over_number",
            "delivery_in_over",
            "running_total",
        )
    )


def summarize_first_innings_by_venue(
    deliveries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the min, max, mean and exact median of first-innings totals per format and venue."""
    totals = (
        deduplicate_balls(deliveries.filter(col("innings") == 1))
        .groupBy("match_id")
        .agg(total("runs_total").alias("total"))
    )
    # The median's aggregation buffer holds one count per distinct total, not one entry per match.
    return (
        with_match_labels(totals, matches, "format", "venue")
        .groupBy("format", "venue")
        .agg(
            count("*").alias("matches"),
            F.min("total").alias("lowest"),
            F.max("total").alias("highest"),
            avg("total").alias("mean_total"),
            median("total").alias("median_total"),
        )
    )


def _drop_null_overs(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("over_number").isNotNull())

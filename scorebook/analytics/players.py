"""Player statistics. Duplicate balls and duplicate matches are counted once.

Balls are aggregated to one row per player and innings before joining to the match tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rank,
    size,
    struct,
    try_divide,
    when,
)

from scorebook.functions.cricket import ball_totals, is_wicket
from scorebook.functions.numbers import total
from scorebook.functions.text import is_blank
from scorebook.operators.balls import (
    INNINGS_KEY,
    unpivot_roles,
    with_match_date,
    with_match_labels,
)
from scorebook.operators.gathering import deduplicate_balls
from scorebook.operators.joins import with_group_aggregates
from scorebook.operators.ordered import OrderedGroups, with_moving_mean
from scorebook.sources.storage import staged


def compute_batting_scores(deliveries: DataFrame) -> DataFrame:
    """Sum the ``runs`` of each non-null ``player`` in each innings in which they faced a ball."""
    return (
        deduplicate_balls(deliveries)
        .filter(col("batter").isNotNull())
        .groupBy(*INNINGS_KEY, col("batter").alias("player"))
        .agg(total("runs_batter").alias("runs"))
    )


def batting_careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute innings, runs, best score, hundreds, average and strike rate per format and batter."""
    # A ball is attributed to both its batter and the dismissed player, who may be the non-striker.
    ball_aggregates = (
        deduplicate_balls(deliveries)
        .groupBy(*INNINGS_KEY, "batter", "wicket_player_out")
        .agg(count("*").alias("balls"), total("runs_batter").alias("runs"))
    )
    roles = unpivot_roles(ball_aggregates, "batter", "wicket_player_out").filter(
        col("player").isNotNull()
    )
    is_batter = col("role") == "batter"
    by_innings = roles.groupBy(*INNINGS_KEY, "player").agg(
        F.sum(when(is_batter, col("runs"))).alias("score"),
        F.sum(when(is_batter, col("balls"))).alias("faced"),
        F.sum(when(~is_batter, col("balls"))).alias("outs"),
    )
    return (
        with_match_labels(by_innings, matches, "format")
        .groupBy("format", "player")
        .agg(
            count("score").alias("innings"),
            F.sum("score").alias("runs"),
            F.sum("faced").alias("balls"),
            F.max("score").alias("highest"),
            count_if(col("score") >= 100).alias("hundreds"),
            total("outs").alias("dismissals"),
        )
        .filter(col("innings") > 0)
        .withColumn("batting_average", try_divide("runs", "dismissals"))
        .withColumn("strike_rate", _strike_rate(col("runs"), col("balls")))
    )


def bowling_careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute balls, runs, wickets, economy, average and best innings per format and bowler.

    The best innings is the one with the most wickets, with ties broken by the fewest runs.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("balls", "runs", "wickets")]
    valid_balls = deduplicate_balls(deliveries).filter(col("bowler").isNotNull())
    by_match = (
        valid_balls.groupBy(*INNINGS_KEY, col("bowler").alias("player"))
        .agg(*ball_totals("balls", "runs"))
        .groupBy("match_id", "player")
        .agg(
            *sum_exprs,
            F.max(struct("wickets", (-col("runs")).alias("saved"))).alias("best")
        )
    )
    return (
        with_match_labels(by_match, matches, "format")
        .groupBy("format", "player")
        .agg(count("*").alias("matches"), *sum_exprs, F.max("best").alias("best"))
        .withColumns(
            {
                "economy": col("runs") / col("balls"),
                "bowling_average": try_divide("runs", "wickets"),
                "best_wickets": col("best.wickets"),
                "best_runs": -col("best.saved"),
            }
        )
        .drop("best")
    )


def fielding_dismissals(deliveries: DataFrame) -> DataFrame:
    """Count dismissals per fielder. Every fielder listed on a ball is credited."""
    wicket_kind = col("wicket_kind")
    return (
        deduplicate_balls(deliveries.filter(size("wicket_fielders") > 0))
        .withColumn("player", explode(array_distinct("wicket_fielders")))
        .filter(~is_blank("player"))
        .groupBy("player")
        .agg(
            count("*").alias("dismissals"),
            count_if(wicket_kind == "caught").alias("catches"),
            count_if(wicket_kind == "stumped").alias("stumpings"),
            count_if(wicket_kind == "run out").alias("run_outs"),
            count_distinct("match_id").alias("matches"),
        )
    )


def compute_matchups(deliveries: DataFrame) -> DataFrame:
    """Compute statistics per batter-bowler pair, along with the batter's overall strike rate."""
    sum_exprs = [F.sum(name).alias(name) for name in ("balls", "runs", "dismissals")]
    matchups = (
        deduplicate_balls(deliveries)
        .dropna(subset=["batter", "bowler"])
        .groupBy("match_id", "batter", "bowler")
        .agg(
            count("*").alias("balls"),
            total("runs_batter").alias("runs"),
            count_if(col("wicket_player_out") == col("batter")).alias("dismissals"),
        )
        .groupBy("batter", "bowler")
        .agg(count("match_id").alias("matches"), *sum_exprs)
        .withColumn("strike_rate", _strike_rate(col("runs"), col("balls")))
    )
    overall_strike_rate = _strike_rate(F.sum("runs"), F.sum("balls"))
    return with_group_aggregates(
        staged(matchups, "matchups"), ["batter"], usual_strike_rate=overall_strike_rate
    )


def compute_batting_form(
    deliveries: DataFrame, matches: DataFrame, window_size: int
) -> DataFrame:
    """Return each score with the career total to date and the last ``window_size`` scores' mean."""
    career_groups = OrderedGroups(["format", "player"], ["match_date", *INNINGS_KEY])
    dated_scores = with_match_date(
        compute_batting_scores(deliveries), matches, "format"
    )
    # split() samples its input first, so materialize it to avoid aggregating the balls twice.
    scores = career_groups.split(staged(dated_scores, "scores"))
    running_totals = career_groups.running_sums(
        scores, number=lit(1), career_runs=col("runs")
    )
    return with_moving_mean(
        running_totals, career_groups.keys, "number", "runs", window_size, "form"
    ).select(
        "format", "player", *INNINGS_KEY, "match_date", "runs", "career_runs", "form"
    )


def season_leaders(
    deliveries: DataFrame, matches: DataFrame, max_rank: int
) -> DataFrame:
    """Return the top run scorers and wicket takers per format and season, including ties."""

    def build_measure_struct(
        measure: str, player_column: str, amount: Column
    ) -> Column:
        return struct(
            lit(measure).alias("measure"),
            col(player_column).alias("player"),
            amount.alias("total"),
        )

    measures = array(
        build_measure_struct("runs", "batter", col("runs_batter")),
        build_measure_struct("wickets", "bowler", is_wicket().cast("int")),
    )
    by_match = (
        deduplicate_balls(deliveries)
        .select("match_id", inline(measures))
        .filter(col("player").isNotNull() & (col("total") != 0))
        .groupBy("match_id", "measure", "player")
        .agg(F.sum("total").alias("total"))
    )
    # Spark applies the rank limit within each task before shuffling for the window.
    rank_window = Window.partitionBy("format", "season", "measure").orderBy(
        desc("total")
    )
    return (
        with_match_labels(by_match, matches, "format", "season")
        .groupBy("format", "season", "measure", "player")
        .agg(F.sum("total").alias("total"))
        .filter(col("total") > 0)
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= max_rank)
    )


def _strike_rate(runs: Column, balls: Column) -> Column:
    return 100 * runs / balls

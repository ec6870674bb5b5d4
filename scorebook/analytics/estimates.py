"""Sketch-based aggregations and sampling, for queries that do not need row-level detail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from scorebook.analytics.players import compute_batting_scores
from scorebook.operators.balls import with_match_labels
from scorebook.operators.joins import join_lookup
from scorebook.operators.ordered import OrderedGroups
from scorebook.operators.statistics import count_by

# 2^14 registers give a standard error of 0.8% at 8 KB per sketch.
HLL_LG_CONFIG_K = 14

# The reciprocal of the maximum relative rank error.
QUANTILE_ACCURACY = 10_000

STRATUM_COLUMNS = ("format", "season")


def estimate_distinct_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct players and batter-bowler pairs per format and season with HyperLogLog."""

    def hash_columns(*columns: str) -> Column:
        return when(concat(*columns).isNotNull(), xxhash64(*columns))

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(hash_columns(*columns), HLL_LG_CONFIG_K)

    # Sketches are mergeable, so only two small sketches per match need to be shuffled.
    player_sketch = hll_union(
        hll_union(build_sketch("batter"), build_sketch("bowler")),
        build_sketch("non_striker"),
    )
    by_match = deliveries.groupBy("match_id").agg(
        player_sketch.alias("players"),
        build_sketch("batter", "bowler").alias("matchups"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("players", "matchups")
    )
    return (
        with_match_labels(by_match, matches, *STRATUM_COLUMNS)
        .groupBy(*STRATUM_COLUMNS)
        .agg(*estimates)
    )


def estimate_score_quantiles(
    deliveries: DataFrame, matches: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles and the exact count of individual batting scores per format."""
    quantiles = percentile_approx(
        "runs", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    runs_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        with_match_labels(compute_batting_scores(deliveries), matches, "format")
        .groupBy("format")
        .agg(count("*").alias("scores"), quantiles.alias("quantiles"))
        .select(
            "format", "scores", explode(runs_by_percentile).alias("percentile", "runs")
        )
        .select("format", "percentile", "scores", "runs")
    )


def find_frequent_batters(deliveries: DataFrame, min_share: float) -> DataFrame:
    """Return the batters who faced at least ``min_share`` of all balls.

    Counts are partially aggregated in each task before the shuffle, so exact counts cost no more
    than a sketch would.
    """
    batters = deliveries.select(col("batter").alias("player")).dropna()
    counts = count_by(batters, "player", "balls")
    return counts.withColumn(
        "all_balls", counts.select(F.sum("balls")).scalar()
    ).filter(col("balls") / col("all_balls") >= min_share)


def stratified_sample(matches: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` match ids, rounded up, from each format and season.

    Ids are ranked by a seeded hash, so the sample is independent of row order and partitioning.
    """
    population = matches.select(*STRATUM_COLUMNS, "match_id").distinct()
    strata = OrderedGroups(STRATUM_COLUMNS, ["lot", "match_id"])
    partitioned = strata.split(
        population.withColumn("lot", xxhash64(lit(seed), *population.columns))
    )
    stratum_sizes = partitioned.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    return (
        join_lookup(
            strata.running_sums(partitioned, place=lit(1)),
            stratum_sizes,
            STRATUM_COLUMNS,
        )
        .filter((col("place") - 1) * one_in < col("stratum_size"))
        .select(*STRATUM_COLUMNS, "match_id", "stratum_size")
    )

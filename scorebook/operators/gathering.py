"""Repartition balls by match and deduplicate them in partitions of bounded size.

A ball takes about four bytes in Parquet and sixty times that in memory. A plain ``distinct()``
therefore loads a whole scan split into a hash table, spills it, and shuffles the balls in an order
that compresses poorly. Here they are shuffled once, in scan order, with a partition count based on
the row count. Later aggregations, windows and joins on ``match_id`` reuse that partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from scorebook.functions.numbers import total
from scorebook.operators.balls import INNINGS_KEY, bitmap_word_and_mask
from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.buckets import is_bucketed
from scorebook.sources.pruning import passes_sieve
from scorebook.sources.storage import cached, staged

BALLS_PER_TASK = 750_000
BALL_BYTES_IN_MEMORY = 256

_SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


class PartitionedBalls(NamedTuple):
    """Balls of matches that fit in one partition (``whole``) and of skewed ones (``crowded``)."""

    whole: DataFrame
    crowded: DataFrame | None = None


def repartition_by_match(balls: DataFrame) -> PartitionedBalls:
    """Repartition by ``match_id``, isolating skewed matches. Runs a count over the ids first."""
    if is_bucketed(balls):
        return PartitionedBalls(balls)
    spark = balls.sparkSession
    match_sizes = balls.groupBy("match_id").count()
    num_balls, max_match_size = (
        value or 0 for value in match_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = max(
        math.ceil(num_balls / BALLS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    skew_threshold = _max_balls_per_match(spark)
    if max_match_size <= skew_threshold:
        return PartitionedBalls(balls.repartition(num_partitions, "match_id"))
    skewed_ids = broadcast(
        match_sizes.filter(col("count") > skew_threshold).select("match_id")
    )
    return PartitionedBalls(
        join_lookup(balls, skewed_ids, ["match_id"], "left_anti").repartition(
            num_partitions, "match_id"
        ),
        join_lookup(balls, skewed_ids, ["match_id"], "left_semi"),
    )


def merge_duplicate_balls(
    balls: DataFrame, group_keys: Sequence[str] = (), /, **aggregates: Column
) -> DataFrame:
    """Return each distinct ball with its ``copies`` count and ``aggregates`` over ``group_keys``.

    A group must not span matches. Duplicates in a skewed match are combined map-side, and its
    balls are then distributed across all partitions.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*balls.columns).agg(count("*").alias("copies"))

    non_skewed, skewed = repartition_by_match(balls)
    window_cols = (
        agg.over(Window.partitionBy(*group_keys)).alias(name)
        for name, agg in aggregates.items()
    )
    result = count_copies(non_skewed).select("*", *window_cols)
    if skewed is None:
        return result
    skewed_counts = count_copies(skewed)
    return result.unionByName(
        with_group_aggregates(skewed_counts, group_keys, **aggregates)
        if aggregates
        else skewed_counts
    )


def deduplicate_balls(balls: DataFrame) -> DataFrame:
    """Return the same rows as ``balls.distinct()``, with memory use independent of table size."""
    return merge_duplicate_balls(balls).drop("copies")


def deduplicate_balls_locally(balls: DataFrame) -> DataFrame:
    """Return the same rows as :func:`deduplicate_balls`, for jobs that aggregate before shuffling.

    Duplicate balls share a position, so an innings with unique positions can skip the shuffle.
    This saves nothing if the input is bucketed, or if most balls are in innings that have duplicate
    positions or span partitions, so those cases fall back to :func:`deduplicate_balls`.
    """
    if is_bucketed(balls):
        return deduplicate_balls(balls)
    num_balls_to_shuffle = total(when(col("repeats") | col("scattered"), col("balls")))
    with cached(_profile_innings(balls)) as innings_stats:
        if innings_stats.agg(2 * num_balls_to_shuffle >= total("balls")).first()[0]:
            return deduplicate_balls(balls)
        innings_with_duplicates = staged(
            innings_stats.filter("repeats").select(*INNINGS_KEY), "repeats"
        )
    may_be_duplicate = passes_sieve(balls, innings_with_duplicates, INNINGS_KEY)
    return balls.filter(~may_be_duplicate).unionByName(
        deduplicate_balls(balls.filter(may_be_duplicate))
    )


def _profile_innings(balls: DataFrame) -> DataFrame:
    """Count each innings' ``balls`` and flag if it ``repeats`` a position or spans partitions."""
    word, mask = bitmap_word_and_mask(col("over_number"))
    # Balls with a null over number set no bit and form their own group, counted as one position.
    num_positions = coalesce(bit_count(bit_or(mask)), lit(1))
    flags = {
        "repeats": count("*") > num_positions,
        "scattered": F.min("task") != F.max("task"),
    }
    return (
        balls.withColumn("task", spark_partition_id())
        .groupBy(*INNINGS_KEY, "delivery_in_over", word)
        .agg(
            count("*").alias("balls"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .groupBy(*INNINGS_KEY)
        .agg(
            F.sum("balls").alias("balls"),
            *(bool_or(name).alias(name) for name in flags),
        )
    )


def _max_balls_per_match(spark: SparkSession) -> int:
    """Convert the session's AQE skew threshold to a ball count, about one million by default."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return (
        java_utils.byteStringAsBytes(spark.conf.get(_SKEW_THRESHOLD_KEY))
        // BALL_BYTES_IN_MEMORY
    )

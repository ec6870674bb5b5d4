"""Graph analytics on player dismissals and batting partnerships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from scorebook.operators.gathering import deduplicate_balls
from scorebook.operators.graph import connected_components, page_rank
from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.storage import checkpoint, staged


def compute_dismissal_pagerank(deliveries: DataFrame, damping: float) -> DataFrame:
    """Return each player's wickets and PageRank, using edges from dismissed player to bowler."""
    edges = staged(
        deduplicate_balls(deliveries.filter(col("wicket_player_out") != col("bowler")))
        .groupBy(
            col("wicket_player_out").alias("source"), col("bowler").alias("target")
        )
        .agg(count("*").alias("weight")),
        "dismissals",
    )
    wickets = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("wickets")
    )
    return (
        join_lookup(page_rank(edges, damping), wickets, ["node"])
        .fillna({"wickets": 0})
        .select(col("node").alias("player"), "wickets", "score")
    )


def find_partnership_components(deliveries: DataFrame) -> DataFrame:
    """Return each batter's partner count and connected component in the partnership graph."""
    # least() and greatest() skip nulls, so a batter without a partner becomes a self-loop.
    batter_columns = ("batter", "non_striker")
    batter_pairs = deliveries.select(
        least(*batter_columns).alias("source"),
        greatest(*batter_columns).alias("target"),
    )
    edges = staged(batter_pairs.distinct().dropna(), "partners")
    are_partners = col("source") != col("target")

    degrees = (
        edges.withColumn("node", explode(array("source", "target")))
        .groupBy("node")
        .agg(count_if(are_partners).alias("partners"))
    )
    components = connected_components(edges.filter(are_partners))
    player_components = (
        join_lookup(degrees, components, ["node"])
        .withColumn("component", coalesce("component", "node"))
        .withColumnRenamed("node", "player")
    )
    return with_group_aggregates(
        checkpoint(player_components),
        ["component"],
        group_name=F.min("player"),
        group_size=count("*"),
    ).drop("component")

"""Graph algorithms over a DataFrame of edges from ``source`` to ``target``.

Nodes and edges are never collected to the driver. Every step is a join followed by an aggregation
with a map-side combine, so the work for a high-degree node is spread across tasks.
"""

from collections.abc import Iterator
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.storage import checkpoint_with_metric, staged, staged_for_now

STEPS_PER_CHECKPOINT = 8

# Extrapolation nearly always helps, but only plain power iteration is guaranteed to converge.
EXTRAPOLATED_CYCLES = 12

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100

# One power iteration, which appends a column to those of the previous iterations.
_POWER_ITERATION_SQL = """
SELECT target AS node, {earlier}, 1 + sum(share * x{step}) AS x{next_step}
FROM {{flows}} JOIN ({before}) ON source <=> node
GROUP BY target
"""


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, to a relative error of ``tolerance``.

    ``edges`` must have a ``weight`` column and no self-loops. It is scanned several times.

    A dangling node distributes its score uniformly, as teleportation does. Both only scale the
    solution, so it is enough to solve ``x = 1 + damping * inflow`` and normalise. The largest
    change to any ``x`` in one iteration then bounds the relative error of all of them.
    """
    if not 0 <= damping < 1:
        raise ValueError("The scores only converge for a damping from 0 to below 1")
    transitions = staged(_build_transitions(edges, damping), "page-rank")
    ranks = transitions.where("is_loop").select(
        col("source").alias("node"), lit(1.0).alias("x0")
    )
    iterates = [col(f"x{step}") for step in range(STEPS_PER_CHECKPOINT + 1)]
    deltas = [current - previous for previous, current in pairwise(iterates)]
    inner_products = array(*(F.sum(a * b) for a in deltas for b in deltas))

    for cycle in count():
        ranks, gram = checkpoint_with_metric(
            _run_power_iterations(ranks, transitions), inner_products
        )
        weights = _extrapolation_weights(gram if cycle < EXTRAPOLATED_CYCLES else None)
        error = ranks.agg(F.max(F.abs(_weighted_sum(weights, deltas)))).first()[0]
        ranks = ranks.select("node", _weighted_sum(weights, iterates[1:]).alias("x0"))
        # Normalising can double the relative error.
        if (error or 0) <= tolerance / (2 + tolerance):
            break
    return ranks.select(
        "node", (col("x0") / ranks.select(F.sum("x0")).scalar()).alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability (``share``), plus zero-weight self-loops.

    The self-loop carries a node's previous values into the next iteration, avoiding a second join.
    """
    transitions = with_group_aggregates(
        edges, ["source"], outgoing=F.sum("weight")
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    self_loops = nodes.select(
        "source", col("source").alias("target"), lit(0.0).alias("share")
    )
    return transitions.unionByName(self_loops).withColumn(
        "is_loop", col("source") == col("target")
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one cycle of power iterations from ``x0``, adding columns ``x1``, ``x2`` and so on."""
    query = "SELECT * FROM {state}"
    for step in range(STEPS_PER_CHECKPOINT):
        previous_cols = ", ".join(
            f"max(if(is_loop, x{i}, NULL)) AS x{i}" for i in range(step + 1)
        )
        query = _POWER_ITERATION_SQL.format(
            before=query, earlier=previous_cols, step=step, next_step=step + 1
        )
    return ranks.sparkSession.sql(query, state=ranks, flows=transitions)


def _extrapolation_weights(gram: list[float] | None) -> np.ndarray:
    """Return the iterate weights that minimise the residual (reduced rank extrapolation).

    ``gram`` is the flattened Gram matrix of the deltas between a cycle's iterates. Extrapolating
    roughly halves the number of iterations.
    """
    size = STEPS_PER_CHECKPOINT
    if not gram or not gram[-1]:
        return np.eye(size)[-1]
    matrix = np.reshape(gram, (size, size))
    weights = np.linalg.solve(
        matrix / np.trace(matrix) + 1e-13 * np.eye(size), np.ones(size)
    )
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, values: list[Column]) -> Column:
    return sum(float(weight) * value for weight, value in zip(weights, values))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges with ``source < target``, dropping self-loops and null endpoints."""
    endpoints = ("source", "target")
    return (
        edges.where(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its connected ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each round gives every node a
    random priority and merges it into the lowest-priority node it is known to be connected to,
    considering at least its neighbours. The graph shrinks by a constant factor on average, so
    even a long chain takes a logarithmic number of rounds.
    """
    return _label_by_contraction(edges, seed=0)


def _label_by_contraction(edges: DataFrame, seed: int) -> DataFrame:
    representatives = staged(_find_representatives(edges, seed), "components")
    for endpoint in ("source", "target"):
        joined = join_lookup(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("merged", endpoint)
    with staged_for_now(to_undirected_edges(edges), "edges") as remaining_edges:
        if remaining_edges.isEmpty():
            return representatives.withColumnRenamed("merged", "component")
        labels = _label_by_contraction(remaining_edges, seed + 1)
    # Propagate labels back from the smallest graph, so no join is larger than its round's graph.
    labelled = join_lookup(
        representatives, labels.withColumnRenamed("node", "merged"), ["merged"]
    )
    return labelled.select("node", coalesce("component", "merged").alias("component"))


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.withColumns(priorities)
        .mapInPandas(
            _contract_chunks, f"node {node_type}, lot long, merged {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("lot", "merged"))["merged"].alias("merged"))
    )


def _contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the reachable node with the lowest priority (``lot``) in its edge chunk."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoint_codes, node_ids = pd.factorize(
            pd.concat([edges["source"], edges["target"]])
        )
        priorities = np.empty(len(node_ids), dtype="int64")
        priorities[endpoint_codes] = pd.concat(
            [edges["source_lot"], edges["target_lot"]]
        )
        nodes = pd.DataFrame({"lot": priorities, "merged": node_ids}).sort_values(
            ["lot", "merged"]
        )
        roots = pd.Series(union_find(*endpoint_codes.reshape(2, -1), len(node_ids)))
        yield nodes.groupby(roots).transform("first").assign(node=nodes["merged"])


def union_find(sources: np.ndarray, targets: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and path compression."""
    parent = np.arange(num_nodes)
    while (parent[sources] != parent[targets]).any():
        endpoint_roots = parent[sources], parent[targets]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent

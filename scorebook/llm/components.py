"""Find connected components of documents and label each with its minimum document id."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from scorebook.operators.graph import union_find
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import staged, staged_for_now

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component_id`` of every ``doc_id`` that is the ``source`` or ``target`` of an edge.

    Each task runs union-find on a bounded subset of the edges. When tasks assign different roots to
    a document, those roots are connected to form a much smaller graph, which is solved recursively.
    This is the pruning step of Cracker (Lulli et al., 2015). A high-degree node has one root per
    task rather than one per edge.
    """
    with staged_for_now(edges_df, "links") as staged_df:
        coalesced_df = staged_df.coalesce(
            max(math.ceil(staged_df.count() / links_per_task), 1)
        )
        local_roots_df = coalesced_df.mapInArrow(
            partial(_find_local_roots, links_per_task), "doc_id long, root long"
        )
        roots_df = local_roots_df.groupBy("doc_id").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        nodes_df = staged(roots_df, "roots").withColumn("root", col("roots")[0])
    multi_root_df = nodes_df.filter(size("roots") > 1)
    if multi_root_df.isEmpty():
        return nodes_df.select("doc_id", col("root").alias("component_id"))

    other_roots = explode(array_remove("roots", col("root")))
    # Sort by id so that a long chain of consecutive ids lands in few partitions and collapses.
    root_edges_df = (
        multi_root_df.select("root", other_roots)
        .toDF("source", "target")
        .distinct()
        .sort("source", "target")
    )
    root_components_df = find_connected_components(
        root_edges_df, links_per_task
    ).withColumnRenamed("doc_id", "root")
    component_id = coalesce("component_id", "root").alias("component_id")
    return join_lookup(nodes_df.drop("roots"), root_components_df, ["root"]).select(
        "doc_id", component_id
    )


def _find_local_roots(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk)]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = ids[union_find(*node_indices.reshape(2, -1), len(ids))]
        return pa.record_batch({"doc_id": ids, "root": roots})

    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= most_links:
            yield compute_roots(chunk)
            chunk = []
    if chunk:
        yield compute_roots(chunk)

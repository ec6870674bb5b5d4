"""Split large groups of similar documents, e.g. templated pages, keeping all near-duplicate pairs.

Shingle sets are sorted in one global order, rarest first. Every shingle before the first one that
two sets share lowers their similarity, so a near-duplicate pair must overlap within a short prefix.
This is prefix and positional filtering (Xiao et al., 2008). The prefix of a templated page comes
from its page-specific content, which only its true near duplicates share.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from scorebook.llm.components import find_connected_components
from scorebook.llm.minhash import ShingleSets, SimilarityConfig
from scorebook.llm.texts import iter_text_slices
from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.storage import staged_for_now

_SHINGLE_SET_COLUMNS = ("doc_id", "fingerprint", "size")


def assign_candidate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign near duplicates the same group id (``circle``). Other documents may be omitted."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    size, position = col("size"), col("position")
    schema = ", ".join(f"{name} long" for name in (*_SHINGLE_SET_COLUMNS, "shingle"))
    shingle_rows = documents.select("doc_id", "text").mapInArrow(
        partial(_generate_shingles, similarity), schema
    )
    with (
        staged_for_now(shingle_rows, "shingles") as shingles,
        staged_for_now(
            _prefix_filter_shingles(shingles, similarity), "prefixes"
        ) as prefixes,
    ):
        # The overlap must cover more than the threshold fraction of the smaller set in a pair.
        in_index_prefix = (size - position) * (
            numerator + denominator
        ) >= 2 * numerator * size
        postings = with_group_aggregates(
            prefixes,
            ["shingle"],
            hub=F.min(when(in_index_prefix, col("doc_id"))),
            earliest=F.min(position),
        )
        passes_position_filter = (size - position) * denominator >= numerator * (
            size + col("earliest")
        )
        edges = postings.filter(passes_position_filter & (col("doc_id") != col("hub")))
        components = find_connected_components(
            edges.select("hub", "doc_id").toDF("source", "target").distinct()
        )
    return components.withColumnRenamed("component_id", "circle")


def _prefix_filter_shingles(
    shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return shingles that could be a set's first overlap with a match, with their ``position``."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_set(struct("count", "shingle")))["shingle"]
    by_document = join_lookup(shingles, shared_shingles, ["shingle"], "inner").groupBy(
        *_SHINGLE_SET_COLUMNS
    )
    num_unshared = col("size") - F.size("shared")
    max_position = call_function(
        "div", col("size") * (denominator - numerator), lit(denominator)
    )
    prefix = F.slice(
        "shared", 1, greatest(max_position + 1 - num_unshared, lit(0)).cast("int")
    )
    return (
        by_document.agg(rarest_first.alias("shared"))
        .select(
            *_SHINGLE_SET_COLUMNS,
            num_unshared.alias("unshared"),
            posexplode(prefix).alias("index", "shingle"),
        )
        .select(
            "doc_id",
            "size",
            "shingle",
            (col("unshared") + col("index")).alias("position"),
        )
    )


def _generate_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        set_columns = batch["doc_id"].to_numpy(), sets.fingerprints()[0], sets.sizes
        columns = [np.repeat(values, sets.sizes) for values in set_columns]
        yield pa.record_batch(
            [*columns, sets.values.view(np.int64)], [*_SHINGLE_SET_COLUMNS, "shingle"]
        )

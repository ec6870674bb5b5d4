"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact comparison.

1. Sketch every text in one pass. Documents with a matching band fall into the same bucket.
2. If all members of a bucket have the same shingle set, link them directly and keep only the lowest
   ``doc_id`` for comparison. Merge the other buckets that have the same lowest ``doc_id`` into one
   *neighbourhood*, so a pair that collides in twenty bands is not shuffled twenty times.
3. Split each neighbourhood into size-bounded blocks and replicate its most central member to all of
   them. A task compares a block's candidates and returns a spanning forest of the confirmed links.
4. In neighbourhoods with several blocks, compare members outside the largest component with all
   others, one block pair at a time. A large group of near duplicates is already one component by
   then and needs no more internal comparisons. A large group that remains unlinked is first
   partitioned by its rarest shingles, which eliminates most members.

Candidate pairs are never materialized as rows, and a pair is skipped only if its documents are
already connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from scorebook.llm.components import find_connected_components
from scorebook.llm.minhash import ShingleSets, SimilarityConfig, prune_candidates
from scorebook.llm.rare_shingles import assign_candidate_groups
from scorebook.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    sanitize_text,
)
from scorebook.operators.joins import join_lookup
from scorebook.session import SHUFFLE_PARTITIONS_KEY
from scorebook.sources.storage import staged, staged_for_now

# Target block size. Each member counts as its text size plus a fixed overhead for its signature.
BLOCK_BYTES = 3_000_000
_SIGNATURE_BYTES = 3000

# Approximate number of members replicated to the next block, to connect clusters that span blocks.
_BLOCK_OVERLAP = 8

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint long, buckets array<long>"
_TILE_KEYS = ["leader", "left", "right"]


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    A component's id is its lowest ``doc_id``, and that document is kept. Texts that are null or
    have no words are never linked. Rows sharing a ``doc_id`` are treated as one document with the
    links of all its texts. Rows with a null id are never linked and always kept. Other columns are
    ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sketches = staged(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA),
        "sketches",
    )
    with staged_for_now(
        _find_bucket_collisions(sketches, texts), "colliding"
    ) as collisions:
        labels = _compute_components(collisions, similarity, block_bytes)
    clusters = _with_component_id(sketches.select("doc_id", "n_shingles"), labels)
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving all columns.

    If several rows share a kept ``doc_id``, the one whose text sorts first is retained. All rows
    with a null id are retained.
    """
    clusters = cluster_near_duplicates(documents, similarity).where(
        "doc_id IS NOT NULL"
    )
    id_counts = clusters.groupBy("doc_id").agg(
        first("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_ids = staged(id_counts.where("NOT kept OR n > 1"), "duplicates")
    packed_rows = documents.select("doc_id", struct("*").alias("row"))
    unique_rows = packed_rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    if duplicate_ids.where("kept").isEmpty():
        return unique_rows
    repeated_id_groups = packed_rows.join(
        duplicate_ids.where("kept"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    sort_key = struct(sanitize_text("row.text"), to_json("row"))
    return unique_rows.union(
        repeated_id_groups.agg(min_by("row", sort_key).alias("row")).select("row.*")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        fingerprints, whole_set_keys = shingle_sets.fingerprints()
        # Add a band keyed on the whole set, so exact duplicates always get a bucket of their own.
        keys = np.column_stack([similarity.band_keys(shingle_sets), whole_set_keys])
        columns = [
            batch["doc_id"],
            shingle_sets.sizes,
            fingerprints,
            pa.array(list(keys)),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "fingerprint", "buckets"]
        )


def _find_bucket_collisions(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the documents that share an LSH bucket.

    ``copy_of`` lists lower ids with an identical shingle set. ``places`` lists the ``leader``
    (lowest id) and ``band`` of each bucket shared with a different set. ``text`` is null for
    documents that need no further comparison, such as exact duplicates of a lower id.
    """
    bucket_entries = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").select(
        "doc_id", "fingerprint", posexplode("buckets").alias("band", "bucket")
    )
    has_single_fingerprint = F.min("fingerprint") == F.max("fingerprint")
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("leader"),
            has_single_fingerprint.alias("pure"),
            count("*").alias("size"),
        )
        .where("size > 1")
    )
    leader, is_pure = col("leader"), col("pure")
    per_document = (
        join_lookup(bucket_entries, shared_buckets, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_pure & (leader < col("doc_id")), leader)).alias(
                "copy_of"
            ),
            collect_set(when(~is_pure, struct("leader", "band"))).alias("places"),
            has_single_fingerprint.alias("one_text"),
        )
    )
    needs_comparison = (size("places") > 0) & ~(col("one_text") & (size("copy_of") > 0))
    text = when(needs_comparison, col("text")).alias("text")
    return (
        per_document.join(texts, "doc_id")
        .select("doc_id", "copy_of", "places", text)
        .distinct()
    )


def _compute_components(
    collisions: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute and materialize the ``component_id`` of every ``doc_id`` that is linked to another."""
    members = _explode_neighbourhood_members(collisions)
    # Edits reduce bucket collisions, so the member with the most is closest to the original text.
    hub = max_by("doc_id", struct("collisions", "doc_id")).alias("hub")
    totals = members.groupBy("leader").agg(F.sum("weight").alias("total"), hub)
    multi_block = staged(totals.where(col("total") > block_bytes), "neighbourhoods")

    exact_links = collisions.select(
        explode("copy_of").alias("source"), col("doc_id").alias("target")
    )
    blocks = _assign_blocks(members.join(multi_block, "leader", "left"), block_bytes)
    labels = find_connected_components(
        exact_links.union(_confirmed_links(blocks, similarity))
    )
    if multi_block.isEmpty():
        return labels
    pending_members = _with_component_id(
        members.join(multi_block, "leader", "left_semi"), labels
    )
    size_stats = staged(_summarize_neighbourhoods(pending_members), "extents")
    oversized = size_stats.where(col("outside") > block_bytes).select("leader")
    if not oversized.isEmpty():
        pending_members = _split_large_neighbourhoods(
            pending_members, oversized, collisions, similarity
        )
        size_stats = staged(_summarize_neighbourhoods(pending_members), "extents")
    tiles = _block_pairs(
        join_lookup(pending_members, size_stats, ["leader"], "inner"), block_bytes
    )
    return find_connected_components(_confirmed_links(tiles, similarity).union(labels))


def _explode_neighbourhood_members(collisions: DataFrame) -> DataFrame:
    """Return a row per ``leader`` and member, with its ``weight`` in bytes and colliding ``bands``."""
    leader_buckets = F.filter(
        "places", lambda bucket: bucket["leader"] == col("leader")
    )
    size_bytes = octet_length("text").cast("long") + _SIGNATURE_BYTES
    return (
        collisions.where(col("text").isNotNull())
        .withColumn("leader", explode(array_distinct("places.leader")))
        .withColumns(
            {
                "weight": size_bytes,
                "bands": leader_buckets.band,
                "collisions": size("places"),
            }
        )
        .drop("copy_of", "places")
    )


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), num_blocks)


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash members into blocks, replicating a sample to the next block and the hub to all blocks."""
    num_blocks = ceil(coalesce("total", lit(1)) / block_bytes)
    sample_hash = pmod(xxhash64("doc_id", "leader"), lit(block_bytes))
    is_replicated = (num_blocks > 1) & (sample_hash < _BLOCK_OVERLAP * col("weight"))
    block_ids = array(
        _block(num_blocks), when(is_replicated, (_block(num_blocks) + 1) % num_blocks)
    )
    hub_block_ids = when(col("doc_id") == col("hub"), sequence(lit(0), num_blocks - 1))
    assigned = members.withColumn(
        "left", explode(hub_block_ids.otherwise(array_compact(block_ids)))
    )
    return assigned.withColumns(
        {"right": col("left"), "home": col("left"), "component_id": col("doc_id")}
    )


def _summarize_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return each multi-component neighbourhood's largest component (``main``) and bytes ``outside`` it."""
    component_sizes = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "component_id"))
    outside_bytes = F.sum("weight") - F.max("weight")
    size_stats = component_sizes.groupBy("leader").agg(
        largest.alias("main"), outside_bytes.alias("outside")
    )
    return size_stats.where("outside > 0")


def _split_large_neighbourhoods(
    members: DataFrame,
    oversized: DataFrame,
    collisions: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split oversized neighbourhoods by candidate group, dropping ungrouped members (which cannot link)."""
    oversized_members, other_members = (
        members.join(oversized, "leader", how) for how in ("left_semi", "left_anti")
    )
    texts = collisions.join(oversized_members.select("doc_id"), "doc_id", "left_semi")
    grouped_members = oversized_members.join(
        assign_candidate_groups(texts, similarity), "doc_id"
    )
    rekeyed_members = grouped_members.withColumn(
        "leader", xxhash64("leader", "circle")
    ).drop("circle")
    return other_members.unionByName(rekeyed_members)


def _block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles so each member outside the largest component is paired with every other once.

    Members outside the largest component fill the first blocks, and those inside it fill the rest.
    A tile pairs one of the outside blocks with itself or with a later block.
    """
    num_outside_blocks = ceil(col("outside") / block_bytes)
    num_main_blocks = ceil(col("main.weight") / block_bytes)
    in_main = col("component_id") == col("main.component_id")
    partner_blocks = sequence(
        lit(0),
        when(in_main, num_outside_blocks).otherwise(
            num_outside_blocks + num_main_blocks
        )
        - 1,
    )
    home_block = when(in_main, num_outside_blocks + _block(num_main_blocks)).otherwise(
        _block(num_outside_blocks)
    )
    return (
        members.withColumn("home", home_block)
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {"left": least("home", "partner"), "right": greatest("home", "partner")}
        )
    )


def _confirmed_links(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    # Set the partition count explicitly: near duplicates compress so well that AQE would over-coalesce.
    num_partitions = int(placed.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        placed.select("doc_id", *_TILE_KEYS, "home", "component_id", "bands", "text")
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "home", "doc_id")
        .mapInArrow(partial(_link_tiles, similarity), "source long, target long")
    )


def _with_component_id(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = join_lookup(df, labels, ["doc_id"])
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    home: int
    component: int
    bands: list[int]
    buckets: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


def _members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TileMember]:
    for batch in iter_text_slices(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        members = map(
            _TileMember,
            zip(*(batch[name].to_pylist() for name in _TILE_KEYS)),
            *(batch[name].to_pylist() for name in ("home", "component_id", "bands")),
            similarity.band_keys(shingle_sets),
            similarity.signatures(shingle_sets),
            np.split(shingle_sets.values, shingle_sets.offsets[1:-1]),
        )
        yield from (member for member in members if len(member.shingles))


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    required = similarity.required_matches()
    tiles = groupby(_members(similarity, batches), lambda member: member.tile)
    links = (
        link
        for _, tile in tiles
        for link in _build_spanning_forest(list(tile), similarity, required)
    )
    while chunk := list(islice(links, 10_000)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), ["source", "target"])


def _build_spanning_forest(
    members: list[_TileMember], similarity: SimilarityConfig, required: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the links between components given by the tile's similar pairs."""
    _, left, right = members[0].tile
    labels = np.array([member.component for member in members])
    buckets = np.stack([member.buckets for member in members])
    signatures = np.stack([member.signature for member in members])
    shingle_sets = _TileShingleSets([member.shingles for member in members])
    left_count = sum(member.home == left for member in members)

    for pivot, member in enumerate(members[:left_count]):
        start = pivot + 1 if left == right else left_count
        candidates = start + np.flatnonzero(labels[start:] != labels[pivot])
        if not len(candidates):
            continue
        # Avoid repeated work: compare a pair only in the neighbourhood of its first matching band.
        band_matches = buckets[candidates] == buckets[pivot]
        is_local_band = np.zeros(buckets.shape[1], bool)
        is_local_band[member.bands] = True
        candidates = candidates[
            band_matches.any(axis=1) & is_local_band[band_matches.argmax(axis=1)]
        ]

        candidates = prune_candidates(signatures, pivot, candidates, required)
        if len(candidates):
            linked = candidates[
                similarity.is_reached(*shingle_sets.overlap(pivot, candidates))
            ]
            for label in set(labels[linked].tolist()):
                yield labels[pivot], label
                labels[labels == label] = labels[pivot]


class _TileShingleSets:
    """One tile's shingle sets, dictionary-encoded so that membership tests use a flat mask array."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._offsets = lengths_to_offsets(self._sizes)
        self._codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        self._marks = np.zeros(len(unique_shingles), np.int32)

    def overlap(
        self, pivot: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes between the pivot and each candidate."""
        pivot_codes = self._codes[self._offsets[pivot] : self._offsets[pivot + 1]]
        sizes = self._sizes[candidates]
        self._marks[pivot_codes] = 1
        in_pivot = self._marks[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marks[pivot_codes] = 0
        intersection_sizes = np.add.reduceat(in_pivot, lengths_to_offsets(sizes)[:-1])
        return intersection_sizes, sizes + len(pivot_codes) - intersection_sizes

"""Audit web archive replicas with Merkle trees and locate corrupt records.

A leaf is the SHA-256 of one record as stored. A level 1 node hashes, in order, the leaves that
start in one offset range, and each higher node hashes consecutive nodes of the level below, up to
one root per archive and replica. Archives are read once; after that only digests are shuffled. The
audit compares roots first, and checks a node only if its parent differs between replicas.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.warc import WarcRecord, scan_records
from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.file_access import open_file
from scorebook.sources.storage import staged

# All trees have the height needed for an archive of this size. Larger archives get a wider root.
_FULL_TREE_BYTES = 1 << 31
_ROOT_WIDTH = 1 << 62

_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "position": pa.int64(),
        "length": pa.int64(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.string(),
    }
)
_LEAVES_PER_BATCH = 10_000
_NODE_KEYS = ["archive", "position"]
_RECORD_METADATA_COLUMNS = ("length", "record_id", "target_uri")


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees, with the leaves in ``levels[0]`` and the roots in ``levels[-1]``.

    Every level has ``replica``, ``archive``, ``position`` and ``digest`` columns. A leaf's position
    is its byte offset. Floor-dividing a position by its level's entry in ``widths`` gives the
    parent's position.
    """

    levels: Sequence[DataFrame]
    widths: Sequence[int]

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``replica`` and ``archive``, for use as a manifest."""
        return self.levels[-1].drop("position")


def build_merkle_forest(
    archives: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 32
) -> MerkleForest:
    """Build a Merkle tree per ``replica`` and ``archive`` from ``content``, or else ``location``.

    Null names are treated as empty, and null or empty content produces one corrupt, zero-length
    leaf. Duplicate rows count once. Different contents under the same name are all hashed into one
    tree, which then matches no other. Other columns are ignored.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "A range needs at least one byte, and a node at least two children"
        )
    widths, covered_bytes = [range_bytes], range_bytes
    while covered_bytes < _FULL_TREE_BYTES:
        widths.append(fan_out)
        covered_bytes *= fan_out
    widths[-1] = _ROOT_WIDTH

    keys = (coalesce(name, lit("")).alias(name) for name in ("replica", "archive"))
    source = "content" if "content" in archives.columns else "location"
    leaves = archives.select(*keys, source).mapInArrow(
        _hash_leaves, from_arrow_schema(_LEAF_SCHEMA)
    )
    levels = [staged(leaves, "merkle-leaves")]
    for height, width in enumerate(widths, start=1):
        children = sort_array(collect_set(struct("position", "digest")))
        serialized_children = transform(
            children, lambda child: concat_ws(":", child.position, child.digest)
        )
        digest = sha2(concat_ws(" ", lit(f"level {height}"), serialized_children), 256)
        parents = levels[-1].groupBy(
            "replica", "archive", _parent_position(width).alias("parent")
        )
        nodes = parents.agg(digest.alias("digest")).withColumnRenamed(
            "parent", "position"
        )
        levels.append(staged(nodes, "merkle-nodes"))
    return MerkleForest(levels, widths)


def audit_replicas(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return one row per record and replica that differs from the expected version.

    The expected version at an ``offset`` is the intact one held by the most ``replicas``, with ties
    broken by their listed order. ``repair_from`` names a replica that has it. The ``finding`` is:

    - ``corrupt``: the bytes at the offset are not a valid record.
    - ``altered``: the record is valid but differs from the expected one.
    - ``missing``: the replica lacks the record, for example in a truncated or absent archive.
    - ``shifted``: records are valid but moved by ``shift`` bytes because earlier bytes were
      inserted or deleted. Records with the same shift collapse into one row, which identifies the
      first record and has their total ``length``.

    Replicas that agree produce no rows, even if they all share the same corruption; check for
    leaves that are not ``intact`` to detect that. Empty input returns no rows.
    """
    leaves = staged(find_suspect_leaves(forest, replicas), "suspect-records")
    displaced = staged(
        _find_displaced_leaves(_rank_record_versions(leaves, replicas)),
        "displaced-records",
    )
    if displaced.isEmpty():
        return _find_discrepancies(leaves, replicas)
    aligned = leaves.join(displaced, displaced.columns, "left_anti")
    return _collapse_shifted_records(
        staged(_find_discrepancies(aligned, replicas), "findings"), displaced
    )


def _rank_record_versions(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Build a ``version`` struct per intact record and offset. The most trusted one sorts first."""
    rank = F.min(array_position(lit(list(replicas)), col("replica"))).alias("rank")
    replica_set = sort_array(collect_set("replica"))
    version = struct(
        -size(replica_set),
        rank,
        "digest",
        *_RECORD_METADATA_COLUMNS,
        replica_set.alias("holders"),
    )
    records = leaves.where("intact").groupBy(
        *_NODE_KEYS, "digest", *_RECORD_METADATA_COLUMNS
    )
    return records.agg(version.alias("version"))


def _find_displaced_leaves(versions: DataFrame) -> DataFrame:
    """Find leaves whose record has a more trusted version at another offset in other replicas."""
    with_best = with_group_aggregates(
        versions, ["archive", "digest"], best=F.min("version")
    )
    displaced = with_best.where(~arrays_overlap("version.holders", "best.holders"))
    return displaced.select(
        *_NODE_KEYS, "digest", explode("version.holders").alias("replica")
    )


def _find_discrepancies(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    consensus = (
        _rank_record_versions(leaves, replicas)
        .groupBy(*_NODE_KEYS)
        .agg(F.min("version").alias("right"))
    )
    expected = consensus.withColumn("replica", explode(lit(list(replicas))))
    finding = when(col("digest").isNull(), "missing").when(col("intact"), "altered")
    return (
        expected.join(leaves, [*_NODE_KEYS, "replica"], "full")
        .where(~col("digest").eqNullSafe(col("right.digest")))
        .select(
            "archive",
            "replica",
            col("position").alias("offset"),
            *(
                coalesce(f"right.{name}", name).alias(name)
                for name in _RECORD_METADATA_COLUMNS
            ),
            finding.otherwise("corrupt").alias("finding"),
            col("right.digest").alias("expected_sha256"),
            col("digest").alias("found_sha256"),
            get(lit(list(replicas)), col("right.rank").cast("int") - 1).alias(
                "repair_from"
            ),
            lit(None).cast("long").alias("shift"),
        )
    )


def _collapse_shifted_records(findings: DataFrame, displaced: DataFrame) -> DataFrame:
    """Collapse missing records that a replica has at another offset into one finding per shift.

    A record that occurs more than once in the archive stays missing unless all copies are found.
    """
    record_keys = ["archive", "replica", "expected_sha256"]

    def summarize_offsets(df: DataFrame, alias: str) -> DataFrame:
        stats = struct(F.min("offset").alias("first"), count("*").alias("copies"))
        return df.groupBy(*record_keys).agg(stats.alias(alias))

    missing = findings.where("finding = 'missing'").drop("shift")
    actual = displaced.withColumnsRenamed(
        {"digest": "expected_sha256", "position": "offset"}
    )
    shifts = (
        summarize_offsets(missing, "due")
        .join(summarize_offsets(actual, "held"), record_keys)
        .where("held.copies >= due.copies")
        .select(*record_keys, (col("held.first") - col("due.first")).alias("shift"))
    )
    with_shifts = join_lookup(missing, shifts, record_keys)
    shifted = (
        with_shifts.where("shift IS NOT NULL")
        .groupBy("archive", "replica", "shift")
        .agg(
            min_by(struct("*"), "offset").alias("first"), F.sum("length").alias("total")
        )
        .select("first.*", "total")
        .withColumns({"length": col("total"), "finding": lit("shifted")})
        .drop("total")
    )
    other_findings = findings.where("finding != 'missing'")
    return other_findings.unionByName(with_shifts.where("shift IS NULL")).unionByName(
        shifted
    )


def find_suspect_leaves(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down and return the leaves in offset ranges where replicas differ."""
    *lower_levels, nodes = (
        level.where(col("replica").isin(*replicas)) for level in forest.levels
    )
    in_all_replicas = size(collect_set("replica")) == len(set(replicas))
    is_consistent = in_all_replicas & (F.min("digest") == F.max("digest"))
    for level, width in zip(reversed(lower_levels), reversed(forest.widths)):
        mismatched = (
            nodes.groupBy(*_NODE_KEYS)
            .agg(is_consistent.alias("agree"))
            .where("NOT agree")
        )
        parents = mismatched.select("archive", col("position").alias("parent"))
        children = level.withColumn("parent", _parent_position(width))
        nodes = join_lookup(children, parents, ["archive", "parent"], "left_semi").drop(
            "parent"
        )
    return nodes.distinct()


def _parent_position(width: int) -> Column:
    return floor(col("position") / width)


def _hash_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for replica, archive, raw_source in zip(*batch.columns):
            source, keys = raw_source.as_py() or b"", (replica.as_py(), archive.as_py())
            records = scan_records(
                open_file(source) if isinstance(source, str) else source
            )
            chunk = list(islice(records, _LEAVES_PER_BATCH)) or [
                WarcRecord(0, 0, False)
            ]
            while chunk:
                rows = [(*keys, *record) for record in chunk]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=_LEAF_SCHEMA
                )
                chunk = list(islice(records, _LEAVES_PER_BATCH))

"""Tokenize documents and pack them into training sequences by Karmarkar-Karp differencing.

Long documents are split into full sequences and a remainder. The pieces are hash-partitioned into
groups of bounded size, and each group is packed independently, so packing needs a single shuffle
regardless of corpus size. A document that fits in a sequence is not split, unless its group packs
so poorly that the least-filled sequences must be split to fill the others.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorebook.llm.encoding import ID_BYTES, TextEncoder, read_tokenizer
from scorebook.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    sanitize_text,
)
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import new_scratch_path, staged, write_parquet

# The last sequence of a group is half empty on average, so larger groups need less padding.
PIECES_PER_GROUP = 4096

# Maximum fraction of padding allowed before more documents are split.
MAX_PADDING = 0.02

# Small row groups limit writer memory, and zstd compresses the unused bits of the token ids.
_ID_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class ItemSlice(NamedTuple):
    """A slice of ``length`` token ids from ``item``, starting at offset ``skipped``."""

    item: int
    skipped: int
    length: int


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    ``start`` is the piece's token offset in the document, ``doc_tokens`` is the document's token
    count, and ``ids`` holds little-endian 32-bit integers. Null or empty text yields only
    ``end_id``. Every row is treated as a document, even if its ``doc_id`` is null or duplicated.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer_bc, end_id, capacity), _PIECE_SCHEMA
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int = 4096,
    pieces_per_group: int = PIECES_PER_GROUP,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A piece that is split to stay within ``max_padding`` becomes several rows, each with its own
    ``start``, ``length`` and, if present, ``ids``. Other columns pass through, and existing
    ``sequence_id`` and ``offset`` columns are overwritten. Ties in length are broken by ``doc_id``
    and ``start``, so the result is independent of partitioning, unless duplicate or null ids cause
    enough skew that pieces must be redistributed by row id. Empty input returns no rows.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(math.ceil(pieces.count() / pieces_per_group), 1)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        windows = fill_windows(rows["length"].to_pylist(), capacity, max_padding)
        items, slice_starts, lengths = np.array(
            [part for window in windows for part in window]
        ).T
        sizes = np.array([len(window) for window in windows])
        offsets = lengths_to_offsets(lengths)[:-1]
        window_indices = np.repeat(np.arange(len(windows)), sizes)
        columns = dict(zip(rows.column_names, rows.take(items).columns))
        columns |= {
            "start": columns["start"].to_numpy() + slice_starts,
            "length": lengths,
            "sequence_id": columns["sequence_id"].to_numpy()
            + window_indices * num_groups,
            "offset": offsets - offsets[lengths_to_offsets(sizes)[window_indices]],
        }
        if "ids" in columns and len(items) > len(rows):
            byte_slices = zip(
                columns["ids"].to_pylist(), slice_starts * ID_BYTES, lengths * ID_BYTES
            )
            columns["ids"] = [
                ids[start : start + size] for ids, start, size in byte_slices
            ]
        return pa.table(columns)

    bucketed = _dealt(pieces, num_groups, 2 * pieces_per_group)
    return bucketed.groupBy("sequence_id").applyInArrow(pack_group, schema)


def plan_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign :func:`tokenize_into_pieces` rows to sequences, replacing ``ids`` with ``ids_crc32``.

    The token ids are written to a scratch table and are only needed again for split pieces.
    """
    indexed = pieces.withColumns(
        {"ids_crc32": crc32("ids"), "piece": monotonically_increasing_id()}
    )
    scratch_path = new_scratch_path(pieces.sparkSession, "token-ids")
    stored = write_parquet(indexed, scratch_path, **_ID_FILE_OPTIONS)
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    metadata = stored.select(
        *metadata_cols, "piece", struct("start", "length").alias("given")
    )
    assigned = staged(assign_sequences(metadata, capacity), "places")

    is_unsplit = col("length") == col("given.length")
    byte_start = (col("start") - col("given.start")) * ID_BYTES + 1
    sliced_ids = substring(
        "ids", byte_start.cast("int"), (col("length") * ID_BYTES).cast("int")
    )
    split_pieces = staged(assigned.filter(~is_unsplit), "parts").join(
        stored.select("piece", "ids"), "piece"
    )
    checksummed = split_pieces.withColumn("ids_crc32", crc32(sliced_ids)).drop("ids")
    return (
        assigned.filter(is_unsplit)
        .unionByName(checksummed)
        .select(*metadata_cols, "sequence_id", "offset")
    )


def _dealt(pieces: DataFrame, num_groups: int, skew_threshold: int) -> DataFrame:
    """Hash pieces into groups, setting ``sequence_id`` to the id of the group's first sequence.

    Identical keys always hash to the same group, so pieces in skewed groups are rehashed by row id.
    """

    def hash_bucket(*keys: Column | str) -> Column:
        return pmod(xxhash64(*keys), lit(num_groups))

    bucketed = pieces.withColumn("sequence_id", hash_bucket("doc_id", "start"))
    skewed_groups = (
        bucketed.groupBy("sequence_id").count().filter(col("count") > skew_threshold)
    )
    if num_groups == 1 or skewed_groups.isEmpty():
        return bucketed
    skewed_pieces, balanced_pieces = (
        join_lookup(bucketed, skewed_groups.drop("count"), ["sequence_id"], how)
        for how in ("left_semi", "left_anti")
    )
    rebalanced = skewed_pieces.withColumn(
        "sequence_id", hash_bucket(monotonically_increasing_id())
    )
    # Row ids can change when a task is retried, so materialize the result before using it.
    return balanced_pieces.unionByName(staged(rebalanced, "crowded-pieces"))


def assemble_sequences(
    assigned_pieces: DataFrame,
    pad_id: int,
    capacity: int = 4096,
    keep_powers_of_two: bool = False,
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and its piece ``lengths`` in order.

    With ``keep_powers_of_two``, sequences whose length is a power of two are not padded.
    """
    skip_padding = lit(keep_powers_of_two) & (bit_count("size") == 1)
    padded_size = when(skip_padding, col("size").cast("int")).otherwise(capacity)
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("size"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, padded_size * ID_BYTES, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def fill_windows(
    lengths: Sequence[int], capacity: int, max_padding: float = MAX_PADDING
) -> list[list[ItemSlice]]:
    """Pack with :func:`pack_lengths`, removing the least-filled windows if padding is too high.

    Items from removed windows fill the largest gaps in the remaining ones and are split to fit.
    """
    packed = pack_lengths(lengths, capacity)
    packed.sort(key=lambda items: -sum(lengths[item] for item in items))
    windows = [
        [ItemSlice(item, 0, lengths[item]) for item in items] for items in packed
    ]
    min_windows = sum(lengths) / capacity
    max_windows = max(
        math.ceil(min_windows), math.floor(min_windows / (1 - max_padding))
    )
    windows, unassigned = windows[:max_windows], [
        part for window in windows[max_windows:] for part in window
    ]
    for window in reversed(windows):
        gap = capacity - sum(part.length for part in window)
        while gap and unassigned:
            item, offset, length = unassigned.pop()
            window.append(ItemSlice(item, offset, min(length, gap)))
            if length > gap:
                unassigned.append(ItemSlice(item, offset + gap, length - gap))
            gap -= window[-1].length
    return windows


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the indices of ``lengths`` into balanced windows of at most ``capacity`` each.

    Starts from a lower bound on the window count. While any window overflows, retries with enough
    extra windows to hold the overflow, and at least half as many as have been added so far.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    num_over_half = sum(2 * length > capacity for length in lengths)
    num_windows = min_windows = max(
        math.ceil(sum(lengths) / capacity), num_over_half, 1
    )
    while True:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return sorted(sorted(items) for _, items in windows)
        num_windows += max(
            math.ceil(overflow / capacity), (num_windows - min_windows) // 2
        )


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Return the load and items of up to ``num_windows`` windows, using multiway Karmarkar-Karp.

    Each item starts as a partial partition. The two with the largest load spread are merged,
    pairing the fullest windows of one with the emptiest of the other, until one remains. A
    partition stores only its non-empty windows, in a heap, so merge cost scales with the smaller.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, first_max_load, first = heapq.heappop(partitions)
        _, _, second_max_load, second = heapq.heappop(partitions)
        smaller, merged = sorted((first, second), key=len)

        # The fullest windows on each side pair with empty ones, so only the rest need combining.
        pair_indices = range(len(smaller) + len(merged) - num_windows)
        ascending = [heapq.heappop(merged) for _ in pair_indices]
        descending = [heapq.heappop(smaller) for _ in pair_indices][::-1]
        combined = [
            (a + b, items_a + items_b)
            for (a, items_a), (b, items_b) in zip(ascending, descending)
        ]
        for window in smaller + combined:
            heapq.heappush(merged, window)

        max_load = max(first_max_load, second_max_load, *(load for load, _ in combined))
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, merged))
    return partitions[0][-1] if partitions else []


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(*tokenizer.value)
    for batch in iter_text_slices(batches, limit=1 << 21):
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[row_indices] - starts, capacity)
        byte_offsets = (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.astype("<u4"))]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
        )

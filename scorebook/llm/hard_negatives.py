"""Mine (anchor, positive, hard negative) training triplets from labelled embeddings.

The search is exact. Vectors are quantized to integers and packed into bit planes once. Anchor
blocks are then paired with candidate blocks, and each pair (a tile) returns only its top-k rows per
anchor. A first search within each label finds the positives. Their scores bound a second search
over all rows, which finds the negatives. Rows are assigned to blocks by row id rather than content,
so hot labels and duplicate vectors do not cause skew. No vector is collected or broadcast.

Each anchor block needs a copy of the candidates, so anchors are processed in *waves* of a few
blocks, each written before the next starts. This limits every shuffle to a few times the size of
the packed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.bit_planes import (
    PlaneLayout,
    compute_inner_products,
    compute_subset_sums,
)
from scorebook.llm.texts import iter_slice_bounds
from scorebook.operators.joins import join_lookup
from scorebook.schemas import INT, LONG, record
from scorebook.session import SHUFFLE_PARTITIONS_KEY
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.storage import new_scratch_path, staged, staged_for_now

# Target block size, and the per-row overhead for the id and label on top of the vector.
BLOCK_BYTES = 8 << 20
_ROW_BYTES = 56

# Number of anchor blocks processed per wave.
BLOCKS_PER_WAVE = 4

# Approximate number of scores, subset sums or unpacked components a task holds in memory at once.
_WORKING_CELLS = 1 << 21

TRIPLET_SCHEMA = record(
    anchor_id=LONG,
    positive_id=LONG,
    rank=INT,
    negative_id=LONG,
    positive_score=LONG,
    negative_score=LONG,
)
_TILE_KEYS = ("shard", "anchor_block", "candidate_block")
_HIT_SCHEMA = pa.schema(dict.fromkeys(("row", "band", "found_id", "score"), pa.int64()))


@dataclass(frozen=True)
class Mining:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score band.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score.
    Lower scores give little training signal, and higher ones are likely mislabelled positives.
    Each component ``x`` is quantized to the integer ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: float = 256

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("An anchor needs at least one positive and one negative")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("The percentages must rise, and lie between 0 and 100")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: Mining = Mining(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return triplets for rows matching ``is_anchor``, with both scores and the negative's ``rank``.

    Candidates are ranked by descending inner product with the anchor, with ties broken by ascending
    ``vec_id``. The positives are the top rows with the anchor's ``label``. For each positive, the
    negatives are the top rows with a different label whose score falls within its band. A positive
    without such a row produces no triplet, and empty input produces an empty result.

    A row is dropped if its id, label, ``embedding`` or any component is null or not finite, or if
    its squared norm overflows 64 bits. Short or empty vectors are zero-padded. Rows with duplicate
    ids are all retained, but are never paired with each other. Other columns are used only to
    evaluate ``is_anchor``.
    """
    vectors = _quantize_embeddings(embeddings, is_anchor, config.scale)
    row_count, anchor_count, layout = _profile_vectors(vectors)
    spark = embeddings.sparkSession
    rows_per_task = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    candidates_per_block = max(
        min(block_bytes // (layout.vector_bytes + _ROW_BYTES), rows_per_task), 1
    )
    # Each anchor also needs memory for its search hits.
    hit_bytes = config.positives * config.negatives * 8 * len(_HIT_SCHEMA)
    blocks = _BlockLayout(
        layout,
        max(block_bytes // (layout.vector_bytes + hit_bytes), 1),
        candidates_per_block,
    )
    num_waves = math.ceil(anchor_count / (BLOCKS_PER_WAVE * blocks.anchors))

    triplets = BatchedTable(spark, new_scratch_path(spark, "triples"), TRIPLET_SCHEMA)
    packed_df = _pack_vectors(vectors, layout).withColumn(
        "row", monotonically_increasing_id()
    )
    # Row ids can change when a task is retried, so materialize them before anything depends on them.
    with staged_for_now(packed_df, "bit-planes") as staged_df:
        for wave in range(num_waves):
            in_wave = pmod(F.hash("row"), lit(num_waves)) == wave
            wave_df = staged_df.withColumn("is_anchor", col("is_anchor") & in_wave)
            grid = blocks.grid(lit(anchor_count / num_waves), lit(row_count))
            with staged_for_now(
                _with_positives(wave_df, row_count, blocks, config), "pairs"
            ) as anchors:
                triplets.write(
                    wave, _with_negatives(anchors, wave_df, grid, blocks, config)
                )
    return triplets.read()


@dataclass(frozen=True)
class _BlockLayout:
    """The vector packing layout and the number of ``anchors`` and ``candidates`` per block."""

    layout: PlaneLayout
    anchors: int
    candidates: int

    def grid(self, anchor_count: Column, candidate_count: Column) -> dict[str, Column]:
        return {
            "anchor_blocks": ceil(anchor_count / self.anchors),
            "candidate_blocks": ceil(candidate_count / self.candidates),
        }


def _with_positives(
    vectors: DataFrame, row_count: int, blocks: _BlockLayout, config: Mining
) -> DataFrame:
    """Return the anchors with their ``positives``. Rare labels share a shard, and therefore a tile."""
    num_shards = lit(row_count // blocks.candidates + 1)
    sharded_df = vectors.withColumn("shard", pmod(xxhash64("label"), num_shards))
    grid = blocks.grid(count_if("is_anchor"), count("*"))
    shard_grids = sharded_df.groupBy("shard").agg(
        *(size.alias(name) for name, size in grid.items())
    )
    # Stage the lookup table so Spark knows it is small and can avoid shuffling a skewed shard.
    with_grid_df = join_lookup(
        sharded_df, staged(shard_grids, "grids"), ["shard"], "inner"
    )

    unbounded_bands = array(_score_band(lit(-(2**63) + 1), lit(2**63 - 1)))
    search = _TopKSearch(blocks.layout, config.positives, bands=1, same_label=True)
    hits = search.best(
        with_grid_df.where("is_anchor").withColumn("bands", unbounded_bands),
        with_grid_df,
    )
    ranked_positives = sort_array(
        collect_list(struct("rank", "found_id", "score"))
    ).alias("positives")
    return vectors.where("is_anchor").join(
        hits.groupBy("row").agg(ranked_positives), "row"
    )


def _with_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    grid: dict[str, Column],
    blocks: _BlockLayout,
    config: Mining,
) -> DataFrame:
    def negative_score_band(positive: Column) -> Column:
        one_percent = positive["score"].cast("decimal(19,0)") / 100
        return _score_band(
            ceil(one_percent * config.least_percent),
            floor(one_percent * config.most_percent),
        )

    single_shard_cols = {"shard": lit(0), **grid}
    banded_anchors = anchors.withColumns(
        {**single_shard_cols, "bands": transform("positives", negative_score_band)}
    )
    search = _TopKSearch(
        blocks.layout, config.negatives, config.positives, same_label=False
    )
    positive = get("positives", col("band").cast("int"))
    return (
        search.best(banded_anchors, candidates.withColumns(single_shard_cols))
        .join(anchors.select("row", "vec_id", "positives"), "row")
        .select(
            col("vec_id").alias("anchor_id"),
            positive["found_id"].alias("positive_id"),
            "rank",
            col("found_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            col("score").alias("negative_score"),
        )
    )


def _score_band(min_score: Column, max_score: Column) -> Column:
    return struct(
        min_score.cast("long").alias("lowest"), max_score.cast("long").alias("highest")
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows and quantize each embedding to an integer ``vector``."""
    components = col("embedding").cast("array<double>")
    # Nulls propagate through the sum and Spark orders NaN above all numbers, so both fail the
    # overflow check. Rounding adds at most 1 to a component's magnitude.
    squared_norm_bound = aggregate(
        components, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x * scale) + 1, 2)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm_bound < 2.0**63)
    )
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"),
        "label",
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def _profile_vectors(vectors: DataFrame) -> tuple[int, int, PlaneLayout]:
    """Return the row count, the anchor count and a layout that fits every vector."""
    range_aggs = (
        F.max(F.size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    row_count, anchor_count, *stats = vectors.agg(
        count("*"), count_if("is_anchor"), *range_aggs
    ).first()
    return row_count, anchor_count, PlaneLayout.holding(*(stat or 0 for stat in stats))


def _pack_vectors(vectors: DataFrame, layout: PlaneLayout) -> DataFrame:
    def pack_slice(batch: pa.ListArray) -> pa.Array:
        has_value = (
            np.arange(layout.dimensions)
            < pc.list_value_length(batch).to_numpy()[:, None]
        )
        dense = np.zeros(has_value.shape, np.int64)
        dense[has_value] = batch.flatten().to_numpy()
        buffers = [None, pa.py_buffer(layout.pack(dense))]
        return pa.Array.from_buffers(
            pa.binary(layout.vector_bytes), len(batch), buffers
        )

    @arrow_udf("binary")
    def pack_bit_planes(batch: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(
            np.full(len(batch), layout.dimensions), _WORKING_CELLS
        )
        return pa.concat_arrays(
            [pack_slice(batch[start:end]) for start, end in bounds]
        ).cast(pa.binary())

    return vectors.withColumn("vector", pack_bit_planes("vector"))


@dataclass(frozen=True)
class _TopKSearch:
    """Search for the top ``keep`` rows per anchor in each of up to ``bands`` score ranges."""

    layout: PlaneLayout
    keep: int
    bands: int
    same_label: bool

    def best(self, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each hit's ``rank``, ``found_id`` and ``score`` per anchor ``row`` and ``band``.

        An anchor is compared with the candidates in its ``shard``. Every row must have that shard's
        :meth:`_BlockLayout.grid` columns.
        """
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE coalescing them.
        num_partitions = int(anchors.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))

        def partition_by_tile(
            df: DataFrame, block_col: str, other_block_col: str, *extra_cols: str
        ) -> DataFrame:
            # Both sides derive from one table, so alias the columns to avoid self-join ambiguity.
            columns = (
                col(c).alias(c)
                for c in (*_TILE_KEYS, "vec_id", "label", "vector", *extra_cols)
            )
            return (
                df.where("anchor_blocks > 0")
                .withColumn(block_col, pmod(xxhash64("row"), col(f"{block_col}s")))
                .withColumn(
                    other_block_col,
                    explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
                )
                .select(*columns)
                .repartition(num_partitions, *_TILE_KEYS)
            )

        def search_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                self._in_tile(anchor_block, candidate_block), _HIT_SCHEMA
            )

        left = partition_by_tile(
            anchors, "anchor_block", "candidate_block", "row", "bands"
        )
        right = partition_by_tile(candidates, "candidate_block", "anchor_block")
        tiles = left.groupBy(*_TILE_KEYS).cogroup(right.groupBy(*_TILE_KEYS))
        rank_window = Window.partitionBy("row", "band").orderBy(
            desc("score"), "found_id"
        )
        return (
            tiles.applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= self.keep)
        )

    def _in_tile(
        self, anchors: pa.Table, candidates: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if not len(anchors) or not len(candidates):
            return
        # Sort by id so that score ties resolve to the lowest id.
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        packed = self._planes(candidates)
        distinct_labels = candidates["label"].unique()
        candidate_labels = pc.index_in(candidates["label"], distinct_labels).to_numpy()

        batch_size = max(
            _WORKING_CELLS // max(len(candidates), 256 * self.layout.groups), 1
        )
        for batch in anchors.combine_chunks().to_batches(batch_size):
            scores = compute_inner_products(
                compute_subset_sums(self.layout.unpack(self._planes(batch))), packed
            )
            anchor_labels = (
                pc.index_in(batch["label"], distinct_labels).fill_null(-1).to_numpy()
            )
            eligible = (anchor_labels[:, None] == candidate_labels) == self.same_label
            eligible &= batch["vec_id"].to_numpy()[:, None] != ids
            for band, (min_score, max_score) in enumerate(self._bounds(batch["bands"])):
                in_band = eligible & (scores >= min_score) & (scores <= max_score)
                anchor_idx, hit_idx = _top_k_indices(scores, in_band, self.keep)
                keys = [batch["row"].take(anchor_idx), np.full(len(anchor_idx), band)]
                yield pa.record_batch(
                    [*keys, ids[hit_idx], scores[anchor_idx, hit_idx]],
                    schema=_HIT_SCHEMA,
                )

    def _planes(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        packed_bytes = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.uint8)
        return packed_bytes.reshape(len(batch), self.layout.planes, self.layout.groups)

    def _bounds(self, bands: pa.ListArray) -> np.ndarray:
        """Return each anchor's min and max score by band. Missing bands get an empty range."""
        bounds = np.tile([1, 0], (len(bands), self.bands, 1))
        has_band = (
            np.arange(self.bands) < pc.list_value_length(bands).to_numpy()[:, None]
        )
        bounds[has_band] = np.column_stack(bands.flatten().flatten())
        return bounds.transpose(1, 2, 0)[..., None]


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores where ``mask`` is true.

    Ties resolve to the lowest column index.
    """
    sentinel = np.iinfo(scores.dtype).min
    remaining = np.where(mask, scores, sentinel)
    rows = np.arange(len(scores))
    indices = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        indices.append(
            np.stack([rows, columns])[:, remaining[rows, columns] > sentinel]
        )
        remaining[rows, columns] = sentinel
    return tuple(np.concatenate(indices, axis=1))

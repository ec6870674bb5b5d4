"""Find documents that contain benchmark items, even with their sentences reordered.

Documents and items are matched on shared token n-grams (*seeds*). Pairs whose seeds could cover
enough of the item are verified with greedy string tiling, which measures the actual coverage.
The benchmark is broadcast in blocks of bounded size, so documents are never shuffled and passages
that are common in the corpus cause no data skew. Only one block is held at a time: its results
are materialized, and its broadcast is destroyed, before the next block is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_distinct, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.texts import (
    Words,
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    iter_slice_bounds,
    iter_text_slices,
    sanitize_text,
)
from scorebook.llm.tiling import Tile, greedy_string_tiling
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import staged
from scorebook.sources.tables import create_empty_df, union_all

# Target size of each benchmark broadcast, in characters. The corpus is scanned once per block.
BLOCK_CHARS = 16_000_000

_FILTER_BITS = 22
_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_OVERLAP_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        item_id=pa.int64(),
        coverage=pa.float64(),
        tiles=pa.list_(_TILE_TYPE),
    )
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a text contains a benchmark item.

    A text matches if tiles cover at least ``min_coverage`` of the item's tokens. A single tile of
    at least ``telltale_match`` tokens also matches, so that a quotation from a long item is
    detected despite its low coverage.

    Tokens are lowercased runs of letters and digits, and a tile has at least ``min_match`` tokens.
    A text or item with fewer tokens, such as a null or empty one, never matches.
    """

    min_coverage: float = 0.5
    min_match: int = 4
    telltale_match: int = 13

    def __post_init__(self):
        if self.min_coverage <= 0 or self.min_match < 1:
            raise ValueError("min_coverage and min_match must be positive")


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    block_chars: int = BLOCK_CHARS,
    **criteria,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs that meet the :class:`ContaminationCriteria`.

    Each pair includes its ``coverage`` and ``tiles``. Duplicate rows produce duplicate overlaps,
    null ids pass through, and other columns are ignored.
    """
    spark = documents.sparkSession
    schema = from_arrow_schema(_OVERLAP_SCHEMA)
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    thresholds = ContaminationCriteria(**criteria)
    results = []
    broadcast = None
    for block in _split_benchmark(benchmark, block_chars):
        if broadcast:
            results[-1] = _materialize_and_release(broadcast, results[-1])
        broadcast = spark.sparkContext.broadcast(block)
        results.append(
            texts.mapInArrow(partial(_find_overlaps, thresholds, broadcast), schema)
        )
    return union_all(results) if results else create_empty_df(spark, schema)


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count and highest-coverage item.

    Ties are broken by the lowest ``item_id``. A clean row has a ``coverage`` of 0 and a null item.
    Rows with the same ``doc_id``, including null, share one result. See :func:`benchmark_overlaps`.
    """
    overlaps = benchmark_overlaps(documents, benchmark, **options)
    per_document = overlaps.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
    )
    return join_lookup(documents.select("doc_id"), per_document, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    block_chars: int = BLOCK_CHARS,
    **criteria,
) -> DataFrame:
    """Drop rows that match an item under the :class:`ContaminationCriteria`, keeping all columns.

    Each row is filtered on its own text, so there is no shuffle, and a clean row is kept even if
    its id is null or shared with a contaminated row.
    """
    thresholds = ContaminationCriteria(**criteria)
    clean_df = documents
    broadcast = None
    for block in _split_benchmark(benchmark, block_chars):
        if broadcast:
            clean_df = _materialize_and_release(broadcast, clean_df)
        broadcast = documents.sparkSession.sparkContext.broadcast(block)
        clean_df = clean_df.where(~_contains_benchmark_item(thresholds, broadcast))
    return clean_df


def tokens(texts: pa.Array) -> Words:
    """Tokenize into lowercased alphanumeric runs, applying the regex once per distinct word."""
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    parts = Words.of(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " "))
    lengths = parts.counts[words.codes]
    codes = parts.codes[concat_ranges(parts.offsets[words.codes], lengths)]
    return Words(lengths_to_offsets(lengths)[words.offsets], codes, parts.vocabulary)


def _split_benchmark(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    block, num_chars = [], 0
    for item_id, text in items.where("text != ''").toLocalIterator():
        block.append((item_id, text))
        num_chars += len(text)
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def _materialize_and_release(block: Broadcast, df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that task retries do not need the broadcast, then destroy it."""
    staged_df = staged(df, "benchmark-block")
    block.destroy()
    return staged_df


def _find_overlaps(
    criteria: ContaminationCriteria, block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = _BenchmarkMatcher(block.value, criteria)
    for batch in iter_text_slices(batches):
        matches = [
            dict(zip(_OVERLAP_SCHEMA.names, (batch["doc_id"][row].as_py(), *overlap)))
            for row, *overlap in matcher.overlaps(batch["text"])
        ]
        if matches:
            yield pa.RecordBatch.from_pylist(matches, _OVERLAP_SCHEMA)


def _contains_benchmark_item(
    criteria: ContaminationCriteria, block: Broadcast
) -> Column:
    @arrow_udf("boolean")
    def is_contaminated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(block.value, criteria)
        for texts in batches:
            has_match = np.zeros(len(texts), bool)
            for start, end in iter_slice_bounds(byte_lengths(texts)):
                has_match[
                    [start + row for row, *_ in matcher.overlaps(texts[start:end])]
                ] = True
            yield pa.array(has_match)

    return is_contaminated(sanitize_text("text"))


class _BenchmarkMatcher:
    """Indexes one block of benchmark items and matches texts against it."""

    def __init__(self, block: list[tuple[int, str]], criteria: ContaminationCriteria):
        self._item_ids, item_texts = zip(*block)
        items = tokens(pa.array(item_texts))
        self._criteria = criteria
        self._tokens = np.split(items.hashes(), items.offsets[1:-1])
        self._seeds = _SeedIndex(items, criteria.min_match)
        self._enough = criteria.min_coverage * items.counts
        self._least_touched = np.minimum(self._enough, criteria.telltale_match)

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield the row index, item id, coverage and tiles of each pair that meets the criteria."""
        words = tokens(texts)
        hashes = words.hashes()
        for row, item in self._seeds.promising_pairs(
            words, hashes, self._least_touched
        ):
            text_tokens = hashes[words.offsets[row] : words.offsets[row + 1]]
            tiles = greedy_string_tiling(
                self._tokens[item], text_tokens, self._criteria.min_match
            )
            num_covered = sum(tile.length for tile in tiles)
            has_long_match = any(
                tile.length >= self._criteria.telltale_match for tile in tiles
            )
            if num_covered >= self._enough[item] or has_long_match:
                yield row, self._item_ids[item], num_covered / len(
                    self._tokens[item]
                ), tiles


class _SeedIndex:
    """Sorted index of a block's seed hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, items: Words, width: int):
        item_indices, starts = items.windows(width)
        seeds = rolling_hashes(items.hashes(), width)[starts]
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._owners = item_indices[order]
        self._starts = starts[order]
        self._width = width
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._slots(seeds)] = True

    @staticmethod
    def _slots(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def promising_pairs(
        self, words: Words, hashes: np.ndarray, min_covered: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (text, item) pairs whose shared seeds cover ``min_covered`` item tokens.

        Every token of a tile lies in a shared seed, so this step has no false negatives.
        """
        rows, starts = words.windows(self._width)
        seeds = rolling_hashes(hashes, self._width)[starts]
        passes_filter = self._filter[self._slots(seeds)]
        rows, seeds = rows[passes_filter], seeds[passes_filter]
        lower, upper = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        rows, lower, upper = np.unique(
            np.stack([rows, lower, upper])[:, lower < upper], axis=1
        )

        for row, offset, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            hits = slice(offset, offset + count)
            entries = concat_ranges(lower[hits], upper[hits] - lower[hits])
            entries = entries[np.argsort(self._starts[entries])]
            gaps = np.diff(self._starts[entries], prepend=-self._width)
            items, item_offsets = np.unique(self._owners[entries], return_index=True)
            num_covered = np.add.reduceat(np.minimum(gaps, self._width), item_offsets)
            for item in items[num_covered >= min_covered[items]]:
                yield int(row), int(item)

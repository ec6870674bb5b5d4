"""Apply Python functions to rows with potentially large ``content``, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task flushes its buffered rows to Spark when they reach either limit.
BATCH_BYTES = 16 * 1024 * 1024
BATCH_ROWS = 10_000

# Files and archive members larger than this are split into chunks of this size.
CHUNK_BYTES = 16 * 1024 * 1024

# Spark's size limit for a single value, minus headroom for the rest of the row.
MAX_VALUE_BYTES = 2_000_000_000


def flat_map(
    df: DataFrame,
    transform_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform_fn`` to each partition's rows. Fields missing from its output are null."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform_fn(
            row for batch in batches for row in batch.to_pylist()
        )
        for output_batch in batch_by_size(
            output_rows, lambda row: len(row.get("content", b"")), BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def batch_by_size(
    items: Iterable, size_fn: Callable, target_bytes: int
) -> Iterator[list]:
    """Batch consecutive items, flushing on reaching ``target_bytes`` or ``BATCH_ROWS`` items."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= target_bytes or len(batch) == BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

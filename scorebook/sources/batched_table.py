"""A Parquet table appended to in numbered batches, each stored in a ``batch=n`` partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from scorebook.schemas import LONG
from scorebook.sources.storage import is_complete, list_partition_values
from scorebook.sources.tables import create_empty_df

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchedTable:
    """A table with idempotent batch writes, so retrying after a crash creates no duplicates."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the given batch's partition with ``df``."""
        df.select(*self.schema.names).write.parquet(
            self.folder(batch_id), mode="overwrite"
        )

    def folder(self, batch_id: int) -> str:
        """Return a batch's partition path. The batch is committed once it is marked complete."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def next_folder(self) -> str:
        """Return the partition path of the batch after the last complete one."""
        return self.folder(self._next_batch())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return is_complete(self.spark, self.folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all complete batches or, if ``before`` is given, the batches with a lower ID."""
        if not list_partition_values(self.spark, self.path, BATCH_COLUMN):
            return create_empty_df(self.spark, self.schema)
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LONG)])
        end_batch_id = self._next_batch() if before is None else before
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.filter(col(BATCH_COLUMN) < end_batch_id).drop(BATCH_COLUMN)

    def _next_batch(self) -> int:
        """Return the next batch ID. Batches are written in order, so only the last can be incomplete."""
        last_batch_id = max(
            list_partition_values(self.spark, self.path, BATCH_COLUMN), default=0
        )
        return last_batch_id + 1 if self.has(last_batch_id) else last_batch_id

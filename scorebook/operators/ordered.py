"""Skew-resistant window calculations over ordered groups of any size.

A plain window sorts a whole group in one task, which fails when one team, event or player holds
a third of the rows. Here the rows are first range-partitioned by group key and sort order, so a
large group spans many ranges. A window then runs within each range, and one small carry-over row
per range supplies the aggregates of the group's preceding ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from scorebook.functions.numbers import coalesce_zero
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import checkpoint

RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carry"
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations grouped by ``keys`` and sorted by ``order``. Tie order is undefined.

    Call :meth:`split` once. The other methods take its result, which may be filtered or given
    more columns in between.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add each row's range id."""
        # The source partition id breaks ties, so even a large run of duplicates is split up.
        ranged_df = df.repartitionByRange(*self.keys, *self.order, spark_partition_id())
        # Range boundaries are sampled, so checkpoint to fix them before the result is read twice.
        return checkpoint(ranged_df.withColumn(RANGE_COLUMN, spark_partition_id()))

    def running_sums(self, ranged_df: DataFrame, **amounts: Column) -> DataFrame:
        """Add each amount's cumulative sum within the group, including the current row."""
        df = ranged_df.withColumns(
            {name: coalesce_zero(value) for name, value in amounts.items()}
        )
        subtotals = df.groupBy(*self.keys, RANGE_COLUMN).agg(
            *(F.sum(n).alias(n) for n in amounts)
        )
        preceding_ranges = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = struct(
            *(F.sum(name).over(preceding_ranges).alias(name) for name in amounts)
        )
        has_previous_range = lag(RANGE_COLUMN).over(self._across_ranges()).isNotNull()

        window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(name).over(window) + coalesce_zero(col(_CARRY_COLUMN)[name])
            for name in amounts
        }
        joined = self._with_carry(df, subtotals, when(has_previous_range, carry))
        return joined.withColumns(sums).drop(_CARRY_COLUMN)

    def with_previous(
        self, ranged_df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add ``column`` from the group's previous row (lag), or null for the first row."""
        return self._with_adjacent(ranged_df, column, output_col, offset=1)

    def with_next(
        self, ranged_df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add ``column`` from the group's next row (lead), or null for the last row."""
        return self._with_adjacent(ranged_df, column, output_col, offset=-1)

    def _with_adjacent(
        self, ranged_df: DataFrame, column: str, output_col: str, offset: int
    ) -> DataFrame:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(column)
        boundary_value = (max_by if offset > 0 else min_by)(
            wrapped, struct(*self.order)
        )
        boundaries = ranged_df.groupBy(*self.keys, RANGE_COLUMN).agg(
            boundary_value.alias("edge")
        )
        joined = self._with_carry(
            ranged_df, boundaries, lag("edge", offset).over(self._across_ranges())
        )
        adjacent = coalesce(
            lag(wrapped, offset).over(self._within_range()), _CARRY_COLUMN
        )
        return joined.withColumn(output_col, adjacent[column]).drop(_CARRY_COLUMN)

    def _with_carry(
        self, df: DataFrame, range_aggregates: DataFrame, carry: Column
    ) -> DataFrame:
        carry_df = range_aggregates.select(
            *self.keys, RANGE_COLUMN, carry.alias(_CARRY_COLUMN)
        )
        # Safe to broadcast: only one group can cross each range boundary, so there are fewer
        # carry-over rows than partitions.
        carry_lookup = broadcast(carry_df.filter(col(_CARRY_COLUMN).isNotNull()))
        return join_lookup(df, carry_lookup, [*self.keys, RANGE_COLUMN])

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(RANGE_COLUMN)

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, RANGE_COLUMN).orderBy(*self.order)


def with_index(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a global zero-based row ``index``, in the given sort order."""
    global_group = OrderedGroups(["_all"], order_cols)
    numbered = global_group.running_sums(
        global_group.split(df.withColumn("_all", lit(0))), index=lit(1)
    )
    return numbered.select(*df.columns, (col("index") - 1).cast("int").alias("index"))


def with_moving_mean(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add the moving average of ``value_col`` over each row and the ``window_size - 1`` before it.

    ``position_col`` must number the rows of a group consecutively. Groups are split into blocks of
    bounded size, and each block's trailing rows are replicated into the next to fill its windows.
    """
    block_size = max(BLOCK_ROWS, window_size)
    own_block = floor(col(position_col) / block_size)
    last_block = floor((col(position_col) + window_size - 1) / block_size)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(output_col, avg(value_col).over(window))
        .filter(col("_block") == own_block)
        .drop("_block")
    )

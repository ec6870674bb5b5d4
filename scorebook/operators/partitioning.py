"""Partition a table's rows across tasks, or across the commits of a long-running job."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, percentile_approx, size

# By default Spark does not split a scan into partitions smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files, which Spark gets from the file listing."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(scan_df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition a scan by ``columns`` if it is too small for Spark to split across all cores.

    These tables compress so well that one small file can take a lot of work to parse or write.
    Larger tables are returned unchanged, without a shuffle.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = get_scan_bytes(scan_df) < num_cores * MIN_SPLIT_BYTES
    return scan_df.repartition(num_cores, *columns) if is_small else scan_df


def repartition_deliveries(deliveries: DataFrame) -> DataFrame:
    """Repartition a small deliveries scan by over, so that consecutive balls still compress well."""
    return repartition_small_scan(deliveries, "match_id", "innings", "over_number")


def range_partition_id(df: DataFrame, column: str, num_partitions: int) -> Column:
    """Return each row's zero-based id among ``num_partitions`` ascending ranges of an integer column.

    The boundaries are approximate quantiles, so the ranges hold similar numbers of rows.
    """
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    quantiles = (
        df.agg(percentile_approx(column, probabilities)).first()[0]
        if probabilities
        else None
    )
    boundaries = from_json(lit(json.dumps(sorted(set(quantiles or [])))), "array<long>")
    return size(F.filter(boundaries, lambda boundary: boundary < col(column)))

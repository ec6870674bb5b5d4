"""Catalog tables bucketed by ``match_id``, so per-match operations do not shuffle deliveries.

Shuffling once at write time avoids a shuffle in every later join on ``match_id``, and in every
aggregation or ``distinct()`` whose keys include it.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from scorebook.sources.storage import qualify_path

log = logging.getLogger(__name__)

BUCKET_KEY = "match_id"

# Each bucket is read by a single task. Spark rejects tables with more than ``maxBuckets`` buckets.
ROWS_PER_BUCKET = 4_000_000
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


def compute_num_buckets(df: DataFrame) -> int:
    """Compute a bucket count from the row count and default parallelism, capped at Spark's limit."""
    spark = df.sparkSession
    num_buckets = max(
        math.ceil(df.count() / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(num_buckets, int(spark.conf.get(_MAX_BUCKETS_KEY)))


def is_bucketed(df: DataFrame) -> bool:
    """Return whether Spark can group ``df`` by ``match_id`` without a shuffle."""
    plan = df.groupBy(BUCKET_KEY).count()._jdf.queryExecution().executedPlan()
    return "Exchange" not in plan.toString()


def write_bucketed_table(
    df: DataFrame, table_name: str, path: str, num_buckets: int
) -> None:
    """Overwrite a catalog table with ``df``, stored at ``path`` as one file per bucket.

    Spark cannot split a skewed bucket the way it splits a skewed shuffle partition, so the table
    is written unbucketed if one match would make its bucket far larger than the others.
    """
    bucket_sizes_df = df.groupBy(pmod(F.hash(BUCKET_KEY), lit(num_buckets))).count()
    excess_rows = (
        bucket_sizes_df.agg(F.max("count") - 2 * F.sum("count") / num_buckets).first()[
            0
        ]
        or 0
    )
    if excess_rows > ROWS_PER_BUCKET:
        log.warning(
            "%s is not bucketed, because one bucket would hold too many rows",
            table_name,
        )
        writer = df.write
    else:
        writer = df.repartition(num_buckets, BUCKET_KEY).write.bucketBy(
            num_buckets, BUCKET_KEY
        )
    writer.saveAsTable(
        table_name, "parquet", "overwrite", path=qualify_path(df.sparkSession, path)
    )

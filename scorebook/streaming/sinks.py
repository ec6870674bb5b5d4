"""Sinks that write streaming queries to tables.

After a restart, Spark replays the last micro-batch with the same batch ID, so every sink here is
idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from scorebook.session import session_settings
from scorebook.sources.merge_target import ChangeSet, MergeTarget, create_empty_table
from scorebook.sources.storage import cached

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``.

    Runs indefinitely with ``follow``; otherwise stops once all available data is processed.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    with session_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame, out_dir: str, name: str, keys: Sequence[str], follow: bool
) -> DataFrame:
    """Upsert a streaming aggregation into the named table and return that table."""
    spark = aggregated_df.sparkSession
    target = MergeTarget(
        spark, out_dir, {name: create_empty_table(spark, aggregated_df.schema, keys)}
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            target.merge({name: ChangeSet(updates_df, updates_df)})

    run_stream(aggregated_df, out_dir, upsert_batch, follow)
    return target.read(name)

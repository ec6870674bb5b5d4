"""Deterministic sampling and fold assignment for model training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64


def sample_by_id(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``doc_id`` hash, under any partitioning.

    A limit alone would send ``sample_size`` rows from every partition to a single task. To avoid
    that, rows are first filtered to a hash range expected to hold well over ``sample_size`` rows.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(sample_size)
    )


def is_in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``folds``. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)

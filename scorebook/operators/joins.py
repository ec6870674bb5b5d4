"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from scorebook.sources.storage import checkpoint

# Approximate maximum join fan-out per row. Keys that exceed it are salted.
ROWS_PER_SALT = 256

# Maximum number of keys to broadcast. This many short keys take a few tens of MB per executor.
BROADCAST_KEYS = 200_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are few keys, regardless of the session's broadcast threshold.

    This avoids shuffling the rows they filter. The keys should be short and already materialised.
    """
    return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table grouped by ``keys``, using null-safe equality as grouping does.

    The null-safe condition also matters for keys that are never null. Adaptive execution only
    splits a hot key if both sides are shuffled for the join itself, and with plain equality the
    lookup would keep the partitioning of its aggregation. Whether the lookup is small enough to
    broadcast is left to Spark, which knows its size.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates via a join, since a window would move each group to one partition."""
    aggregated = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_lookup(df, aggregated, keys)


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting the keys that are skewed in ``right``.

    Adaptive execution balances a join's input but not its fan-out. The ``right`` rows of a skewed
    key are therefore spread across salts, and its ``left`` rows are replicated for each salt.
    Falls back to a plain join if no key is skewed.
    """
    required_salts = ceil(count("*") / ROWS_PER_SALT)
    skewed_keys = (
        right.groupBy(key).agg(required_salts.alias("_salts")).filter(col("_salts") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, key)

    num_salts = coalesce("_salts", lit(1))
    # Salt by row id to spread even duplicate rows, and checkpoint so retries see the same salts.
    salted_right = checkpoint(
        join_lookup(right, skewed_keys, [key]).select(
            *right.columns,
            pmod(monotonically_increasing_id(), num_salts).alias("_salt"),
        )
    )
    replicated_left = join_lookup(left, skewed_keys, [key]).select(
        *left.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    # Force a sort-merge join: a broadcast would keep all salts of a row in the task that read it.
    return replicated_left.join(salted_right.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )

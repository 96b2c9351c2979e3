"""Broadcast and partitioning decisions based on DataFrame size, estimated from plan statistics without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# File scan estimates are in compressed bytes, so keep this limit well below executor memory.
BROADCAST_LIMIT_BYTES = 10 * 2**20

# Typical size of a Parquet row group, which Spark cannot split across tasks.
ROW_GROUP_BYTES = 128 * 2**20

# Below this many bytes per core, a file scan uses fewer tasks than half the cores, regardless of file layout.
TINY_BYTES = 2 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    limit = df.sparkSession.conf.get(
        "spark.lakeloom.broadcastLimitBytes", str(BROADCAST_LIMIT_BYTES)
    )
    return estimated_bytes(df) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to be small; otherwise return it unchanged for a shuffle join."""
    return df.hint("broadcast") if can_broadcast(df) else df


def can_saturate_cluster(df: DataFrame, bytes_per_core: int = ROW_GROUP_BYTES) -> bool:
    """Return whether ``df`` is large enough to keep every core busy."""
    return (
        estimated_bytes(df)
        >= df.sparkSession.sparkContext.defaultParallelism * bytes_per_core
    )


def spread(
    df: DataFrame, *keys: str, bytes_per_core: int = ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are already parallel.

    Pass ``keys`` if a later step groups by them, to avoid a second shuffle. The keys must not be skewed.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if can_saturate_cluster(df, bytes_per_core)
        else df.repartition(num_cores, *keys)
    )


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed, before a step that fans out rows and groups by those keys.

    The partition count is explicit because AQE would base it on input size and ignore the downstream work.
    """
    return (
        df.repartition(get_shuffle_partitions(df), *keys)
        if can_saturate_cluster(df)
        else spread(df, *keys)
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Reduce the partition count of a tiny shuffle result, since AQE does not coalesce cached results."""
    has_excess_partitions = (
        get_shuffle_partitions(df) > df.sparkSession.sparkContext.defaultParallelism
    )
    return spread(df, bytes_per_core=TINY_BYTES) if has_excess_partitions else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

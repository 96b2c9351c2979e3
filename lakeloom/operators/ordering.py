"""Top-k selection, ranking and row numbering without sending a hot key or a whole table through a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)

from lakeloom.operators.joins import join_skewed
from lakeloom.plans.sizing import get_shuffle_partitions
from lakeloom.plans.staging import checkpoint_dataframe, stage_to_parquet
from lakeloom.sources.schema import BIGINT, create_local_dataframe, build_schema

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys are treated as equal."""
    return top_k_per_key(df, keys, order, 1, "__rank").drop("__rank")


def rank_selected_rows(
    df: DataFrame,
    selected: DataFrame,
    key: str,
    order: Column,
    max_per_key: int,
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col`` to ``selected``, giving each row's rank among all rows of ``df`` with the same key.

    ``selected`` must have at most ``max_per_key`` rows per key, and ``order`` must be ascending with no ties. To
    avoid sorting or shuffling ``df``, a binary search assigns each row to a gap between selected rows, and only the
    counts per gap are shuffled.
    """
    gap_index = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    selected = stage_to_parquet(selected.withColumn("__gap", gap_index))
    boundaries = selected.groupBy(key).agg(
        sort_array(collect_list(order)).alias("__marks")
    )
    bucketed = join_skewed(
        df.select(key, order.alias("__own"), lit(0).alias("__gap")),
        boundaries,
        [key],
        "inner",
    )
    for power in reversed(range(max_per_key.bit_length())):
        next_gap = f"__gap + {2**power}"
        bucketed = bucketed.withColumn(
            "__gap",
            expr(f"if(get(__marks, {next_gap} - 1) <= __own, {next_gap}, __gap)"),
        )
    # Add one extra row to the gap before each selected row so that empty gaps also appear in the counts.
    gap_counts = (
        bucketed.select(key, "__gap")
        .union(selected.select(key, "__gap"))
        .groupBy(key, "__gap")
        .count()
    )
    preceding_count = F.sum(col("count") - 1).over(
        Window.partitionBy(key).orderBy("__gap")
    )
    return selected.join(
        gap_counts.select(key, "__gap", (preceding_count + 1).alias(rank_col)),
        [key, "__gap"],
    ).drop("__gap")


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result is sorted within and across partitions.

    Each task numbers one range partition and offsets it by the row count of the preceding partitions. Rows that tie
    on ``order`` share a partition, so add a tie-breaker if there can be many of them.

    Duplicate rows compress extremely well, so AQE is allowed to coalesce small partitions only if ``distinct`` is set.
    """
    partition_args = [] if distinct else [get_shuffle_partitions(df)]
    sorted_df = df.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    sorted_df = checkpoint_dataframe(
        sorted_df.withColumn("__slot", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("__range", shiftright("__slot", _ROW_BITS))

    # Collects only one row per shuffle partition, regardless of table size.
    partition_sizes = sorted(sorted_df.groupBy("__range").count().collect())
    preceding_counts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (index, count + 1 - (index << _ROW_BITS))
        for (index, _), count in zip(partition_sizes, preceding_counts)
    ]
    offsets = create_local_dataframe(
        df.sparkSession, offsets, build_schema(__range=BIGINT, __shift=BIGINT)
    )

    row_number = (col("__slot") + col("__shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets), "__range").select(row_number, *df.columns)


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return boundaries that split a numeric column into about ``num_buckets`` ranges with similar row counts."""
    return sorted(
        set(
            df.approxQuantile(
                column,
                [i / num_buckets for i in range(1, num_buckets)],
                0.25 / num_buckets,
            )
        )
    )


def with_range_bucket(
    df: DataFrame, column: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Bucket ``column`` by ``boundaries`` and add the bucket index. Nulls get -1, so they sort first.

    Windowing by key and bucket preserves the order of ``column`` while distributing a hot key across many tasks.
    """
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=output_col, handleInvalid="keep"
    ).transform(df)
    return bucketed.withColumn(
        output_col, coalesce(col(output_col).cast("int"), lit(-1))
    )

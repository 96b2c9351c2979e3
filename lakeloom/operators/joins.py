"""Lookup joins, semi and anti joins, salted joins and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeloom.plans.sizing import (
    broadcast_if_small,
    can_broadcast,
    get_shuffle_partitions,
)

_MAX_HOT_KEYS = 1000


def lookup_join(
    rows: DataFrame, value: Column | str, table: DataFrame, key: str, /, **columns: str
) -> DataFrame:
    """Add columns from the ``table`` row whose unique ``key`` equals ``value``, or nulls if there is no match.

    ``columns`` maps output names to columns of ``table``, so the same table can be joined in several roles. A small
    table is broadcast; a large one uses a shuffle join, salting the hot keys of ``rows``.
    """
    value = col(value) if isinstance(value, str) else value
    lookup = table.selectExpr(
        f"`{key}` AS __key",
        *(f"`{source}` AS `{name}`" for name, source in columns.items()),
    )
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), value == col("__key"), "left").drop("__key")
    return join_skewed(
        rows.withColumn("__key", value),
        lookup.dropna(subset="__key"),
        ["__key"],
        "left",
    ).drop("__key")


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. ``other`` is broadcast if it is small."""
    key_aliases = {key: f"__{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        broadcast_if_small(other.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())


def approx_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return an aggregate expression that finds the hashes of the most frequent keys using a bounded-size sketch."""
    max_keys = min(4 * get_shuffle_partitions(rows), _MAX_HOT_KEYS)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    return expr(
        f"filter(approx_top_k({key_hash}, {max_keys}, {8 * max_keys}), key -> key.count > 1).item"
    )


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Perform an inner or left ``join_null_safe`` that handles arbitrary key skew in ``rows``.

    If ``other`` is too large to broadcast, a first pass runs ``approx_hot_keys`` unless ``hot_key_hashes`` is given.
    Rows with a hot key are salted round-robin, and their few matches in ``other`` are replicated for every salt.
    Adaptive query execution (AQE) can miss this skew: it measures bytes, and duplicate rows compress extremely well.
    """
    if can_broadcast(other):
        return join_null_safe(rows, other, keys, how)
    hot_key_hashes = (
        rows.select(approx_hot_keys(rows, keys)).first()[0]
        if hot_key_hashes is None
        else hot_key_hashes
    )
    if not hot_key_hashes:
        return join_null_safe(rows, other, keys, how)
    num_salts = when(
        xxhash64(*keys).isin(hot_key_hashes), get_shuffle_partitions(rows)
    ).otherwise(1)
    # Sort by content hash so that rows get the same salts when a task is retried.
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    rows = rows.sortWithinPartitions(when(num_salts > 1, xxhash64(*hashable_cols)))
    rows = rows.withColumn(
        "__salt", pmod(monotonically_increasing_id() + spark_partition_id(), num_salts)
    )
    other = other.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    other = other.withColumn("__salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(rows, other, [*keys, "__salt"], how).drop("__salt")


def with_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe semi join."""
    return join_null_safe(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using a null-safe anti join."""
    return join_null_safe(rows, other.select(*keys), keys, "left_anti")


def asof_join(
    spine: DataFrame,
    views: Sequence[DataFrame],
    keys: Sequence[str],
    spine_time_col: str,
    view_time_col: str,
    *,
    unique_spine: bool = False,
) -> DataFrame:
    """Add the value columns of each view's latest row at or before each spine row's timestamp.

    Each view must have one row per key and timestamp. The matching row is used as is: nulls are never filled from
    older rows. Unmatched spine rows are kept. All inputs are unioned and sorted into one timeline per key, which
    takes a single shuffle regardless of the number of views and avoids the row explosion of a range join.

    Only the spine's distinct keys and timestamps enter the timeline, so a hot key adds at most one spine row per
    timestamp. Set ``unique_spine`` if they are already distinct, to skip joining the results back to the spine.
    """
    if not unique_spine:
        distinct_spine = spine.select(*keys, spine_time_col).dropna().distinct()
        asof_values = asof_join(
            distinct_spine,
            views,
            keys,
            spine_time_col,
            view_time_col,
            unique_spine=True,
        )
        return join_skewed(spine, asof_values, [*keys, spine_time_col], "left")

    timeline = spine.withColumns(
        {"__time": col(spine_time_col), "__is_spine": lit(True)}
    )
    payload_cols = [f"__view_{index}" for index in range(len(views))]
    for payload_col, view in zip(payload_cols, views):
        values = struct(
            *(name for name in view.columns if name not in (*keys, view_time_col))
        )
        view_rows = view.dropna(subset=[*keys, view_time_col]).select(
            *keys,
            col(view_time_col).alias("__time"),
            lit(False).alias("__is_spine"),
            values.alias(payload_col),
        )
        timeline = timeline.unionByName(view_rows, allowMissingColumns=True)

    window = (
        Window.partitionBy(*keys)
        .orderBy("__time", "__is_spine")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in payload_cols}
    )
    return forward_filled.filter("__is_spine").select(
        *spine.columns, *(f"{name}.*" for name in payload_cols)
    )

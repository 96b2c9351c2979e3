"""Insert, merge, update and delete operations on stored tables, which Spark does not provide for Parquet.

Each function reads only the partitions that its source can match, rewrites only those in which an existing row
changes, and commits once. Merge keys must determine the table's partition. A call with a ``mark`` that the table
has already reached is a no-op, which makes replaying streaming batches idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, when

from lakeloom.functions.times import utc_now, timestamp_ntz_literal
from lakeloom.operators.joins import approx_hot_keys, join_skewed, with_keys, anti_join
from lakeloom.operators.ordering import first_per_key
from lakeloom.operators.quality import enforce_rules, get_schema_rules
from lakeloom.plans.sizing import coalesce_if_tiny
from lakeloom.plans.staging import cached
from lakeloom.sources.schema import RUN_CLOCK
from lakeloom.sources.tables import ProgressMarker, Table


def insert_into(table: Table, rows: DataFrame, now: datetime | None = None) -> None:
    """Append rows, filling omitted columns with their declared default or null.

    A null in a required column fails the whole insert. Strings are not truncated to their declared maximum length.
    """
    schema = table.schema
    unknown_cols = sorted(set(rows.columns) - set(schema.names))
    if unknown_cols:
        raise ValueError(f"{table.spec.name} has no columns {unknown_cols}.")
    for field in schema:
        if field.name not in rows.columns:
            default = field.metadata.get("default")
            value = (
                timestamp_ntz_literal(now or utc_now())
                if default == RUN_CLOCK
                else lit(default)
            )
            rows = rows.withColumn(field.name, value.cast(field.dataType))
    table.append(
        enforce_rules(
            rows, [rule for rule in get_schema_rules(schema) if rule.name == "not_null"]
        )
    )


def insert_missing(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    mark: ProgressMarker | None = None,
) -> None:
    """Append the rows whose key is not yet in the table. ``rows`` itself is not deduplicated.

    As in SQL, a key containing a null never matches and is inserted on every run, unless ``null_safe`` is set.
    """
    if table.reached(mark):
        return
    candidate_partitions, hot_key_hashes = set(), None
    if table.partitions:
        source_partitions, hot_key_hashes = rows.select(
            collect_set(table.partition_of_row()), approx_hot_keys(rows, keys)
        ).first()
        candidate_partitions = table.partitions.intersection(source_partitions)
    if candidate_partitions:
        existing_keys = table.read(candidate_partitions).select(*keys)
        rows = join_skewed(
            rows,
            (existing_keys if null_safe else existing_keys.dropna()).distinct(),
            keys,
            "left_anti",
            hot_key_hashes,
        )
    table.append(rows, mark=mark)


def replace_keys(
    table: Table,
    changed_keys: DataFrame,
    keys: Sequence[str],
    rows: DataFrame,
    mark: ProgressMarker | None = None,
    *,
    stale: Collection[int] | None = None,
) -> None:
    """Delete the existing rows matching ``changed_keys``, which must have one row per key, and insert ``rows``.

    Pass ``stale`` if the partitions containing the rows to delete are already known.
    """
    if table.reached(mark):
        return
    if stale is None:
        stale = table.partitions_of(changed_keys)
        changed_keys = changed_keys.filter(table.partition_of_row().isin(stale))
        stale = stale and table.partitions_of(
            with_keys(table.read(stale), changed_keys, keys)
        )
    stale = table.partitions.intersection(stale)
    if stale:
        rows = anti_join(table.read(stale), changed_keys, keys).unionByName(
            rows.select(*table.schema.names)
        )
    table.append(rows, replacing=stale, mark=mark)


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    mark: ProgressMarker | None = None,
) -> None:
    """Upsert ``rows``, which must have one row per key. Matched rows are fully overwritten, even by null values."""
    if not table.partitions:
        table.append(rows, mark=mark)
        return
    with cached(coalesce_if_tiny(rows)) as rows:
        replace_keys(table, rows, keys, rows, mark)


def upsert_first(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    mark: ProgressMarker | None = None,
) -> None:
    """Upsert ``rows``, keeping each key's first row by ``order`` across both existing and incoming rows.

    The result does not depend on arrival order. Ties keep the existing row, and a partition is rewritten only if
    one of its rows is replaced. Rows in new partitions cannot match an existing row, so they skip the comparison.
    """
    if table.reached(mark):
        return
    rows = first_per_key(rows, keys, order)
    if not table.partitions:
        table.append(rows, mark=mark)
        return
    with cached(coalesce_if_tiny(rows)) as rows:
        source_partitions = set(table.count_by_partition(rows))
        candidate_partitions = source_partitions & table.partitions
        in_existing_partition = table.partition_of_row().isin(candidate_partitions)
        incoming = rows.filter(in_existing_partition)
        existing = with_keys(table.read(candidate_partitions), incoming, keys)
        combined = existing.withColumn("__is_new", lit(False)).unionByName(
            incoming.withColumn("__is_new", lit(True))
        )
        combined = combined.withColumn(
            "__has_rival", count("*").over(Window.partitionBy(*keys)) > 1
        )
        with cached(
            coalesce_if_tiny(
                first_per_key(combined, keys, [*order, "__is_new"]).filter("__is_new")
            )
        ) as upserts:
            stale_by_partition = dict(
                upserts.groupBy(table.partition_of_row())
                .agg(bool_or("__has_rival"))
                .collect()
            )
            if stale_by_partition or source_partitions != candidate_partitions or mark:
                stale = [
                    partition
                    for partition, is_stale in stale_by_partition.items()
                    if is_stale
                ]
                rows_to_write = upserts.drop("__is_new", "__has_rival").unionByName(
                    rows.filter(~in_existing_partition)
                )
                replace_keys(
                    table,
                    upserts.filter("__has_rival"),
                    keys,
                    rows_to_write,
                    mark,
                    stale=stale,
                )


def merge_aggregates(
    table: Table,
    totals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    mark: ProgressMarker | None = None,
) -> None:
    """Merge a batch's ``totals``, one row per key, into the stored totals by re-aggregating with ``agg_exprs``."""
    if table.reached(mark):
        return
    if not table.partitions:
        table.append(totals, mark=mark)
        return
    with cached(coalesce_if_tiny(totals)) as totals:
        source_partitions = table.partitions_of(totals)
        combined = (
            table.read(source_partitions)
            .unionByName(totals)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )
        table.append(combined, replacing=source_partitions, mark=mark)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update rows matching ``condition`` and return their count. Assignments are evaluated on pre-update values."""
    match_counts = table.count_by_partition(table.read().filter(condition))
    if match_counts:
        values = {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
        table.append(
            table.read(match_counts).withColumns(values),
            replacing=match_counts,
            clustered=True,
        )
    return sum(match_counts.values())


def delete_where(
    table: Table,
    condition: Column,
    partitions: Collection[int] | None = None,
    mark: ProgressMarker | None = None,
) -> int:
    """Delete rows matching ``condition`` and return their count. Rows where it evaluates to null are kept.

    Pass ``partitions`` to prune the scan if matches can only occur in those partitions.
    """
    match_counts = table.count_by_partition(table.read(partitions).filter(condition))
    if match_counts:
        remaining_rows = table.read(match_counts).filter(~condition.eqNullSafe(True))
        table.append(remaining_rows, replacing=match_counts, mark=mark, clustered=True)
    return sum(match_counts.values())


def restore_from(table: Table, copy: Table) -> None:
    """Overwrite ``table`` with the contents of ``copy``, then drop ``copy``.

    The data is rewritten so that no table depends on another table's files.
    """
    table.replace(copy.read(), clustered=True)
    copy.drop()

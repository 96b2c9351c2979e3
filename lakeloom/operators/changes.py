"""Change data capture (CDC) for keyed tables.

A change row is a row image with ``change_action`` (INSERT or DELETE) and ``is_update``; an update is a DELETE of
the old image plus an INSERT of the new one. A change log adds ``commit_seq``, which orders the commits, and
``commit_ts``. Log rows may be out of order or duplicated. Other actions are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lakeloom.operators.mutations import replace_keys
from lakeloom.operators.ordering import (
    first_per_key,
    compute_quantile_boundaries,
    with_range_bucket,
)
from lakeloom.plans.sizing import get_shuffle_partitions
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.tables import Table

INSERT = "INSERT"
DELETE = "DELETE"
_CHANGE_COLUMNS = ("change_action", "is_update", "commit_seq", "commit_ts")


class MergeOutcome(NamedTuple):
    """Result of a merge: the ``effect`` per changed key and the inserted, updated and deleted row counts."""

    effects: DataFrame
    inserted: int
    updated: int
    deleted: int


def _get_attribute_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, *_CHANGE_COLUMNS)]


def _is_insert() -> Column:
    return col("change_action") == INSERT


def _is_plain_delete() -> Column:
    return (col("change_action") == DELETE) & ~col("is_update")


def _build_change_rows(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build change rows from each key's ``old`` and ``new`` image, either of which may be null."""
    unpivoted_images = expr(
        f"stack(2, '{DELETE}', old, '{INSERT}', new) AS (change_action, image)"
    )
    is_update = expr("old IS NOT NULL AND new IS NOT NULL").alias("is_update")
    changes = (
        images.filter("NOT old <=> new")
        .select(*keys, is_update, unpivoted_images)
        .filter("image IS NOT NULL")
    )
    return changes.select(*keys, "change_action", "is_update", "image.*")


def capture_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change rows that turn ``old`` into ``new``. Both inputs must have one row per key."""
    image = struct(*_get_attribute_columns(old, keys))
    images = old.select(*keys, image.alias("old")).join(
        new.select(*keys, image.alias("new")), list(keys), "full"
    )
    return _build_change_rows(images, keys)


def compute_net_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact a change log to at most one net change per key.

    A key existed before the log if its first row is a DELETE, and exists afterwards if its last row is an INSERT.
    An insert followed by a delete therefore cancels out, and a delete followed by an insert becomes an update. Both
    images support partial aggregation, so hot keys are reduced before the shuffle.
    """
    image = struct(*_get_attribute_columns(log, keys))
    sort_key = struct("commit_seq", _is_insert())
    net_images = (
        log.filter(col("change_action").isin(INSERT, DELETE))
        .groupBy(*keys)
        .agg(
            min_by(when(~_is_insert(), image), sort_key).alias("old"),
            max_by(when(_is_insert(), image), sort_key).alias("new"),
        )
    )
    return _build_change_rows(net_images, keys)


def classify_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the net ``changes`` that apply to ``target``, each labeled with its ``effect``.

    The effect is ``inserted``, ``updated`` or ``deleted``, or ``insert_ignored`` when a plain insert matches an
    existing row. The merge is not an upsert, so a replica that has drifted keeps its existing row.
    """
    target_keys = target.select(*keys, lit(True).alias("__stored"))
    exists_in_target = isnotnull("__stored")
    effect = (
        when(_is_plain_delete(), when(exists_in_target, "deleted"))
        .when(~exists_in_target, "inserted")
        .when(col("is_update"), "updated")
        .otherwise("insert_ignored")
    )
    joined = changes.filter(_is_insert() | _is_plain_delete()).join(
        target_keys, list(keys), "left"
    )
    return joined.select(
        *keys, *_get_attribute_columns(changes, keys), effect.alias("effect")
    ).dropna(subset="effect")


def merge_changes(
    table: Table, changes: DataFrame, keys: Sequence[str]
) -> MergeOutcome:
    """Apply one batch of net changes to a stored table."""
    effects = stage_to_parquet(classify_changes(table.read(), changes, keys))
    counts = dict(effects.groupBy("effect").count().collect())
    rows_to_remove = effects.filter("effect IN ('updated', 'deleted')")
    replace_keys(
        table, rows_to_remove, keys, effects.filter("effect IN ('updated', 'inserted')")
    )
    return MergeOutcome(
        effects.select(*keys, "effect"),
        *(counts.get(name, 0) for name in MergeOutcome._fields[1:]),
    )


def log_to_events(log: DataFrame) -> DataFrame:
    """Convert log rows to events, replacing the action with ``is_deleted`` and dropping the old images of updates."""
    events = log.filter(_is_insert() | _is_plain_delete())
    return events.withColumn("is_deleted", ~_is_insert()).drop(
        "change_action", "is_update"
    )


def snapshot_to_events(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to insert events that precede every commit."""
    return snapshot.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS commit_seq",
        "CAST(NULL AS timestamp_ntz) AS commit_ts",
        "false AS is_deleted",
    )


def latest_event_first() -> list[Column]:
    """Return a sort order with the latest commit first and, within a commit, inserts before deletes."""
    return [desc_nulls_last("commit_seq"), asc("is_deleted")]


def get_table_as_of(
    snapshot: DataFrame, log: DataFrame, keys: Sequence[str], as_of_ts: Column
) -> DataFrame:
    """Reconstruct the table at ``as_of_ts`` from a snapshot and the log of subsequent changes."""
    events = snapshot_to_events(snapshot).unionByName(
        log_to_events(log.filter(col("commit_ts") <= as_of_ts))
    )
    return (
        first_per_key(events, keys, latest_event_first())
        .filter("NOT is_deleted")
        .select(*snapshot.columns)
    )


def build_version_history(
    snapshot: DataFrame, log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of each key: version_no, the attributes, valid_from, valid_to and closed_by.

    Each insert opens a version and the key's next event closes it. To avoid sorting a hot key in a single task,
    events are bucketed by ranges of ``commit_seq``. Per-bucket aggregates then provide the number of versions in
    earlier buckets and the first event of the next bucket.
    """
    events = stage_to_parquet(
        snapshot_to_events(snapshot).unionByName(log_to_events(log)).distinct()
    )
    events = with_range_bucket(
        events,
        "commit_seq",
        compute_quantile_boundaries(log, "commit_seq", get_shuffle_partitions(log)),
        "slice",
    )
    # Within a commit, the delete sorts before the insert.
    events = events.withColumn(
        "event", struct("commit_seq", (~col("is_deleted")).alias("opens"), "commit_ts")
    )

    bucket_stats = events.groupBy(*keys, "slice").agg(
        count_if("event.opens").alias("opened"), F.min("event").alias("first")
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    bucket_context = bucket_stats.select(
        *keys,
        "slice",
        (F.sum("opened").over(key_window) - col("opened")).alias("opened_earlier"),
        lead("first").over(key_window).alias("first_of_next_slice"),
    )

    bucket_window = Window.partitionBy(*keys, "slice").orderBy("event")
    versioned_events = events.join(bucket_context, [*keys, "slice"]).withColumns(
        {
            "version_no": (
                col("opened_earlier") + count_if("event.opens").over(bucket_window)
            ).cast("int"),
            "next": coalesce(lead("event").over(bucket_window), "first_of_next_slice"),
        }
    )
    return versioned_events.filter("event.opens").select(
        *keys,
        "version_no",
        *_get_attribute_columns(snapshot, keys),
        col("commit_ts").alias("valid_from"),
        col("next.commit_ts").alias("valid_to"),
        when(col("next.opens"), "update")
        .when(~col("next.opens"), "delete")
        .alias("closed_by"),
    )

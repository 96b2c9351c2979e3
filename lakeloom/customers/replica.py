"""Silver replica of the customer table, kept in sync with the change log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from lakeloom.customers.inputs import CUSTOMER_KEY, CUSTOMER_SCHEMA
from lakeloom.operators.changes import (
    DELETE,
    INSERT,
    latest_event_first,
    log_to_events,
    snapshot_to_events,
)
from lakeloom.operators.mutations import upsert_first
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.schema import BIGINT, BOOLEAN, TIMESTAMP, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.streaming.history import RUN_SCHEMA, recorded_run
from lakeloom.streaming.maintenance import start_maintenance_stream

REPLICATION_JOB = "customer_replication"

# Rows carry commit metadata and deletes are kept as tombstones, so late-arriving changes cannot overwrite newer state.
REPLICA = TableSpec(
    "silver.customers",
    build_schema(
        *CUSTOMER_SCHEMA, commit_seq=BIGINT, commit_ts=TIMESTAMP, is_deleted=BOOLEAN
    ),
    bucket_by="customer_id",
)
REPLICATION_RUNS = TableSpec(
    "audit.replication_runs",
    build_schema(
        *RUN_SCHEMA,
        change_rows=BIGINT,
        commits=BIGINT,
        inserts=BIGINT,
        updates=BIGINT,
        deletes=BIGINT,
    ),
)


def seed_replica(lake: Lakehouse, snapshot: DataFrame) -> None:
    """Initialize the replica from a snapshot that predates the change log. No-op if the replica already exists."""
    replica = lake.table(REPLICA)
    if not replica.exists():
        replica.replace(snapshot_to_events(snapshot))


def read_replica_customers(lake: Lakehouse) -> DataFrame:
    """Return the current customers in the replica, excluding tombstones."""
    return lake.read(REPLICA).filter("NOT is_deleted").select(*CUSTOMER_SCHEMA.names)


def summarize_changes(changes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate change log rows and return the counts: change_rows, commits, inserts, updates and deletes."""
    action = col("change_action")
    is_update = col("is_update")
    deduped_df = changes.select(
        *group_cols, *CUSTOMER_KEY, "commit_seq", action, is_update
    ).distinct()
    return deduped_df.groupBy(*group_cols).agg(
        count("*").alias("change_rows"),
        count_distinct("commit_seq").alias("commits"),
        count_if((action == INSERT) & ~is_update).alias("inserts"),
        count_if((action == INSERT) & is_update).alias("updates"),
        count_if((action == DELETE) & ~is_update).alias("deletes"),
    )


def replicate(
    lake: Lakehouse, changes: DataFrame, *, once: bool = False
) -> StreamingQuery:
    """Upsert each micro-batch of the change log stream into the replica and record the run in the audit table.

    The result is independent of row order and batch boundaries. Nothing is written when there are no new rows.
    """
    replica = lake.table(REPLICA)
    run_history = lake.table(REPLICATION_RUNS)
    replica.create()

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        if not replica.reached(marker):
            merge = partial(
                upsert_first,
                replica,
                log_to_events(batch_df),
                CUSTOMER_KEY,
                latest_event_first(),
                marker,
            )
            with recorded_run(run_history, REPLICATION_JOB) as run:
                counts, _ = run_concurrently(
                    lake.spark, [summarize_changes(batch_df).first, merge]
                )
                run.update(counts.asDict())

    return start_maintenance_stream(
        replica, REPLICATION_JOB, changes, process_batch, once=once
    )

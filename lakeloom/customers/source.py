"""Bulk cleanup and change log publishing for the source customer table."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, trim

from lakeloom.customers.inputs import CUSTOMER_CHANGE_LOG, CUSTOMER_KEY, CUSTOMER_SCHEMA
from lakeloom.functions.times import utc_now, timestamp_ntz_literal
from lakeloom.operators.changes import capture_changes
from lakeloom.operators.mutations import delete_where, update_where
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.commits import CommitLog
from lakeloom.sources.tables import Lakehouse, TableSpec

log = logging.getLogger(__name__)

CUSTOMERS = TableSpec("bronze.customers", CUSTOMER_SCHEMA, bucket_by="customer_id")


class CleanupResult(NamedTuple):
    updated: int
    deleted: int


def clean_up_customers(lake: Lakehouse, now: datetime | None = None) -> CleanupResult:
    """Lowercase emails and trim cities, setting ``updated_at`` on changed rows, then delete inactive customers."""
    customers = lake.table(CUSTOMERS)
    normalized = {"email": lower("email"), "city": trim("city")}
    needs_update = (col("email") != normalized["email"]) | (
        col("city") != normalized["city"]
    )
    result = CleanupResult(
        updated=update_where(
            customers,
            needs_update,
            {**normalized, "updated_at": timestamp_ntz_literal(now or utc_now())},
        ),
        deleted=delete_where(customers, ~col("is_active")),
    )
    log.info("Updated %d customers and deleted %d.", *result)
    return result


def get_change_log(lake: Lakehouse) -> CommitLog:
    """Return the source table's change log. Partial commits are never visible to readers."""
    return CommitLog(
        lake.spark, f"{lake.root}/bronze/customer_changes", CUSTOMER_CHANGE_LOG.schema
    )


def commit_changes(
    lake: Lakehouse, changes: DataFrame, now: datetime | None = None
) -> None:
    """Append rows to the change log as a new commit."""
    change_log = get_change_log(lake)
    commit_seq = change_log.last_number() + 1
    commit_metadata = {
        "commit_seq": lit(commit_seq),
        "commit_ts": timestamp_ntz_literal(now or utc_now()),
    }
    change_log.commit(commit_seq, changes.withColumns(commit_metadata))


def publish_changes(lake: Lakehouse, now: datetime | None = None) -> None:
    """Diff the customer table against the last commit's snapshot and commit any changes.

    Writes alternate between two snapshot tables, so the previous snapshot stays intact until the next commit succeeds.
    """
    last_seq = get_change_log(lake).last_number()
    current_df = lake.read(CUSTOMERS)
    prev_snapshot, next_snapshot = (
        lake.table(f"bronze.customer_snapshot_{seq % 2}")
        for seq in (last_seq, last_seq + 1)
    )
    changes = stage_to_parquet(
        capture_changes(
            prev_snapshot.read() if last_seq else current_df.limit(0),
            current_df,
            CUSTOMER_KEY,
        )
    )
    if not changes.isEmpty():
        next_snapshot.replace(current_df)
        commit_changes(lake, changes, now)

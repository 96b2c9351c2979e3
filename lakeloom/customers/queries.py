"""Ready-to-run customer queries. Each takes a session and the raw table directory, and returns a DataFrame."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeloom.customers import history, replica, source
from lakeloom.customers.inputs import (
    CUSTOMER_CHANGE_LOG,
    CUSTOMER_KEY,
    CUSTOMER_SCHEMA,
    CUSTOMER_SNAPSHOTS,
    get_earliest_snapshot,
    get_latest_snapshot,
)
from lakeloom.functions.times import timestamp_ntz_literal
from lakeloom.operators.changes import (
    capture_changes,
    merge_changes,
    compute_net_changes,
    get_table_as_of,
)
from lakeloom.operators.mutations import insert_into
from lakeloom.operators.quality import count_violations, get_schema_rules
from lakeloom.sources.tables import Lakehouse

log = logging.getLogger(__name__)

# Fixed run timestamp for the queries below: the morning after the latest snapshot.
RUN_TIME = datetime(2026, 3, 1)


def customer_append_with_defaults(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append the latest snapshot's new customers with default ``is_active`` and ``updated_at``; return the table."""
    snapshots = CUSTOMER_SNAPSHOTS.read(spark, data_dir)
    customers = Lakehouse.scratch(spark).table(source.CUSTOMERS)
    customers.replace(get_earliest_snapshot(snapshots))
    new_customers = get_latest_snapshot(snapshots).join(
        customers.read(), "customer_id", "left_anti"
    )
    insert_into(customers, new_customers.drop("is_active", "updated_at"), now)
    return customers.read()


def customer_bulk_update_delete(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the customer table after normalizing emails and cities and deleting inactive customers."""
    lake = Lakehouse.scratch(spark)
    lake.table(source.CUSTOMERS).replace(
        get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, data_dir))
    )
    source.clean_up_customers(lake, now)
    return lake.read(source.CUSTOMERS)


def customer_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the diff between the earliest and latest snapshots to the change log and return the logged rows."""
    lake = Lakehouse.scratch(spark)
    snapshots = CUSTOMER_SNAPSHOTS.read(spark, data_dir)
    changes = capture_changes(
        get_earliest_snapshot(snapshots), get_latest_snapshot(snapshots), CUSTOMER_KEY
    )
    source.commit_changes(lake, changes, RUN_TIME)
    change_log_df = source.get_change_log(lake).read()
    return change_log_df.select(
        "customer_id", "change_action", "is_update", *CUSTOMER_SCHEMA.names[1:]
    )


def customer_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending net change for each customer without consuming the change log."""
    return compute_net_changes(CUSTOMER_CHANGE_LOG.read(spark, data_dir), CUSTOMER_KEY)


def customer_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge net changes into a replica that is a month behind, and return it with each row's outcome in ``effect``."""
    customers = Lakehouse.scratch(spark).table(source.CUSTOMERS)
    customers.replace(get_earliest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, data_dir)))
    result = merge_changes(
        customers, customer_net_changes(spark, data_dir), CUSTOMER_KEY
    )
    log.info(
        "Inserted %d customers, updated %d and deleted %d.",
        result.inserted,
        result.updated,
        result.deleted,
    )
    return (
        customers.read()
        .join(result.effects, "customer_id", "left")
        .fillna("untouched", "effect")
    )


def customer_cdc_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica after seeding it from the latest snapshot and applying the change log stream."""
    lake = Lakehouse.scratch(spark)
    replica.seed_replica(
        lake, get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, data_dir))
    )
    replica.replicate(lake, CUSTOMER_CHANGE_LOG.stream(spark, data_dir), once=True)
    return replica.read_replica_customers(lake)


def customer_column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change log row images that violate each not-null and length constraint of the customer schema."""
    return count_violations(
        CUSTOMER_CHANGE_LOG.read(spark, data_dir), get_schema_rules(CUSTOMER_SCHEMA)
    )


def customer_table_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_time: datetime = datetime(2026, 3, 16),
    offset: timedelta = timedelta(seconds=150),
) -> DataFrame:
    """Return the customer table at two points in time: ``as_of_time``, and ``offset`` before the last commit."""
    snapshot = get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, data_dir))
    changes = CUSTOMER_CHANGE_LOG.read(spark, data_dir)

    def get_state(label: str, timestamp: Column) -> DataFrame:
        return get_table_as_of(snapshot, changes, CUSTOMER_KEY, timestamp).select(
            lit(label).alias("as_of"), "*"
        )

    before_last_commit = changes.select(F.max("commit_ts") - lit(offset)).scalar()
    return get_state("fixed", timestamp_ntz_literal(as_of_time)).unionByName(
        get_state("offset", before_last_commit)
    )


def customer_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer version history, starting from the latest snapshot."""
    lake = Lakehouse.scratch(spark)
    snapshot = get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, data_dir))
    history.write_history(lake, snapshot, CUSTOMER_CHANGE_LOG.read(spark, data_dir))
    return lake.read(history.CUSTOMER_HISTORY)


def customer_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with gap-free surrogate keys, after merging all snapshots."""
    lake = Lakehouse.scratch(spark)
    history.merge_customer_dimension(lake, CUSTOMER_SNAPSHOTS.read(spark, data_dir))
    return lake.read(history.DIM_CUSTOMER)

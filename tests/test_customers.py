"""Test customer CDC replication across batches and failures, and the customer history tables."""

import random
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from lakeloom.customers import expected_sql, history, replica, source
from lakeloom.customers.inputs import (
    CUSTOMER_CHANGE_LOG,
    CUSTOMER_SCHEMA,
    CUSTOMER_SNAPSHOTS,
    get_latest_snapshot,
)
from lakeloom.functions.times import utc_now
from lakeloom.operators.mutations import delete_where, insert_into, update_where
from lakeloom.sources.folders import Folder
from lakeloom.streaming.history import get_recent_runs
from tests.odd_tables import CHANGES, EXPORTS
from tests.rows import customer, day
from tests.support import (
    assert_matches_sql,
    assert_rows,
    row_multiset,
    append_raw_file,
    list_paths_recursive,
    make_df,
    stopped_before_publishing,
)

SNAPSHOTS = [
    (*row, day(snapshot_date))
    for snapshot_date, rows in EXPORTS.items()
    for row in rows
]


def test_source_changes_are_replicated(spark, lake):
    customers = lake.table(source.CUSTOMERS)
    customers.create()

    def sync_and_verify():
        source.publish_changes(lake)
        replica.replicate(lake, source.get_change_log(lake).stream(), once=True)
        assert row_multiset(replica.read_replica_customers(lake)) == row_multiset(
            customers.read()
        )

    insert_into(
        customers, make_df(spark, CUSTOMER_SCHEMA, *map(customer, range(1, 11)))
    )
    sync_and_verify()
    paths_before_rerun = list_paths_recursive(lake.root)
    sync_and_verify()
    assert list_paths_recursive(lake.root) == paths_before_rerun

    update_where(
        customers,
        col("customer_id") == 1,
        {"city": lit(None), "email": lit("ada@example.test")},
    )
    delete_where(customers, col("customer_id") == 9)
    insert_into(customers, make_df(spark, CUSTOMER_SCHEMA, customer(11)))
    sync_and_verify()

    runs = get_recent_runs(lake.read(replica.REPLICATION_RUNS), replica.REPLICATION_JOB)
    metrics = runs.select(
        "recency", "state", "change_rows", "inserts", "updates", "deletes"
    )
    assert_rows(metrics, (1, "SUCCEEDED", 4, 1, 1, 1), (2, "SUCCEEDED", 10, 10, 0, 0))
    tomorrow = utc_now() + timedelta(days=1)
    assert get_recent_runs(
        lake.read(replica.REPLICATION_RUNS), replica.REPLICATION_JOB, tomorrow
    ).isEmpty()


def test_failed_commit_is_never_replicated(spark, lake):
    customers = lake.table(source.CUSTOMERS)
    original_publish = Folder.publish
    customers.replace(make_df(spark, CUSTOMER_SCHEMA, customer(1)))
    source.publish_changes(lake)

    def publish_or_fail(folder, staged_file, name):
        if name.startswith("commits/"):
            raise RuntimeError("stopped for the test")
        original_publish(folder, staged_file, name)

    insert_into(customers, make_df(spark, CUSTOMER_SCHEMA, customer(2)))
    with mock.patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        RuntimeError
    ):
        source.publish_changes(lake)
    replica.replicate(lake, source.get_change_log(lake).stream(), once=True)
    assert_rows(replica.read_replica_customers(lake), customer(1))

    customers.replace(make_df(spark, CUSTOMER_SCHEMA, customer(3)))
    source.publish_changes(lake)
    replica.replicate(lake, source.get_change_log(lake).stream(), once=True)
    assert_rows(replica.read_replica_customers(lake), customer(3))


def test_replica_converges_despite_out_of_order_changes_and_failures(
    spark, lake, tmp_path
):
    folder = append_raw_file(tmp_path, CUSTOMER_SNAPSHOTS, *SNAPSHOTS)
    replica.seed_replica(
        lake, get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, folder))
    )
    changes_desc = sorted(CHANGES, key=lambda row: row[-2], reverse=True)

    def replicate_batch(rows):
        append_raw_file(tmp_path, CUSTOMER_CHANGE_LOG, *rows)
        replica.replicate(lake, CUSTOMER_CHANGE_LOG.stream(spark, folder), once=True)

    replicate_batch(changes_desc[:45])
    with stopped_before_publishing(replica.REPLICA.name):
        replicate_batch(changes_desc[45:])
    replicate_batch(random.Random(4).sample(CHANGES, 30))
    assert_matches_sql(
        replica.read_replica_customers(lake), folder, expected_sql.REPLICA
    )
    assert row_multiset(lake.read(replica.REPLICATION_RUNS), "state") == {
        ("SUCCEEDED",): 3,
        ("FAILED",): 1,
    }


def test_cleanup_returns_affected_row_counts_and_is_idempotent(spark, lake):
    lake.table(source.CUSTOMERS).replace(
        get_latest_snapshot(make_df(spark, CUSTOMER_SNAPSHOTS.schema, *SNAPSHOTS))
    )
    # Customer 6's city starts with a non-breaking space, which should not be trimmed.
    assert source.clean_up_customers(lake) == (1, 1)
    assert source.clean_up_customers(lake) == (0, 0)


def test_current_customers_table_matches_replica(spark, lake, tmp_path):
    append_raw_file(tmp_path, CUSTOMER_SNAPSHOTS, *SNAPSHOTS)
    folder = append_raw_file(tmp_path, CUSTOMER_CHANGE_LOG, *CHANGES)
    snapshot = get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(spark, folder))
    history.write_history(lake, snapshot, CUSTOMER_CHANGE_LOG.read(spark, folder))
    current_df = lake.read(history.CURRENT_CUSTOMERS)
    assert_matches_sql(
        current_df,
        folder,
        expected_sql.REPLICA,
        open_columns=["version_no", "valid_from"],
    )


def test_remerging_snapshots_preserves_surrogate_keys(spark, lake, tmp_path):
    folder = append_raw_file(tmp_path, CUSTOMER_SNAPSHOTS, *SNAPSHOTS)
    snapshots = CUSTOMER_SNAPSHOTS.read(spark, folder)
    history.merge_customer_dimension(
        lake, snapshots.filter("snapshot_date < '2026-02-20'")
    )
    history.merge_customer_dimension(lake, snapshots)
    assert_matches_sql(
        lake.read(history.DIM_CUSTOMER), folder, expected_sql.CUSTOMER_DIMENSION
    )

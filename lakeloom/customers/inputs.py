"""Customer schema and raw input tables: full snapshots of the source table and its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    RUN_CLOCK,
    STRING,
    TIMESTAMP,
    column,
    build_schema,
)

CUSTOMER_KEY = ("customer_id",)
CUSTOMER_SCHEMA = build_schema(
    column("customer_id", BIGINT, required=True),
    column("first_name", STRING, required=True, max_length=100),
    column("last_name", STRING, required=True, max_length=100),
    column("email", STRING, max_length=255),
    column("city", STRING, max_length=100),
    column("signup_date", DATE),
    column("is_active", BOOLEAN, default=True),
    column("updated_at", TIMESTAMP, default=RUN_CLOCK),
)

CUSTOMER_SNAPSHOTS = InputTable(
    "customer_snapshots", build_schema(*CUSTOMER_SCHEMA, snapshot_date=DATE)
)
CUSTOMER_CHANGE_LOG = InputTable(
    "customer_change_log",
    build_schema(
        *CUSTOMER_SCHEMA,
        change_action=STRING,
        is_update=BOOLEAN,
        commit_seq=BIGINT,
        commit_ts=TIMESTAMP,
    ),
)


def get_snapshot(snapshots: DataFrame, snapshot_date: Column) -> DataFrame:
    """Return the distinct customer rows for ``snapshot_date``."""
    return (
        snapshots.filter(col("snapshot_date") == snapshot_date)
        .drop("snapshot_date")
        .distinct()
    )


def get_earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    return get_snapshot(snapshots, snapshots.select(F.min("snapshot_date")).scalar())


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return get_snapshot(snapshots, snapshots.select(F.max("snapshot_date")).scalar())

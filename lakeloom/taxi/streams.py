"""Incremental jobs for the trip tables. Each job's result is independent of row order and batch boundaries."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.times import start_of_hour, timestamp_ntz_literal
from lakeloom.operators.dimensions import UNKNOWN_KEY, UNKNOWN_TEXT
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.mutations import merge_aggregates, upsert_first
from lakeloom.sources.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, Table, TableSpec
from lakeloom.streaming.maintenance import start_maintenance_stream, repeat
from lakeloom.taxi.bronze import (
    BRONZE_TRIPS,
    DELETED_DAYS,
    DELETIONS,
    LOADS,
    append_trips,
    read_bronze_trips,
)
from lakeloom.taxi.trips import (
    TRIP_KEY,
    TRIP_SCHEMA,
    clean_trips,
    is_valid,
    dedup_order,
    get_valid_trips,
)

CLEAN_TRIPS = TableSpec("silver.clean_trips", TRIP_SCHEMA, period_of="pickup_datetime")
FILE_LEDGER = TableSpec(
    "bronze.trip_file_ledger",
    build_schema(
        adm_filename=STRING,
        rows_loaded=BIGINT,
        valid_rows=BIGINT,
        first_pickup=TIMESTAMP,
        last_pickup=TIMESTAMP,
    ),
)
HOURLY_DEMAND = TableSpec(
    "gold.zone_hourly_demand",
    build_schema(
        pickup_hour=TIMESTAMP,
        location_id=BIGINT,
        borough=STRING,
        trips=BIGINT,
        total_amount=DOUBLE,
    ),
    period_of="pickup_hour",
    period="month",
)


def ingest_trips(
    lake: Lakehouse, landed: DataFrame, *, once: bool = False
) -> StreamingQuery:
    """Append a stream of landed trips to bronze exactly once, and record per-file statistics in the ledger."""
    bronze_table = lake.table(BRONZE_TRIPS)
    ledger_table = lake.table(FILE_LEDGER)
    bronze_table.create()
    ledger_table.create()
    agg_exprs = [
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("valid_rows").alias("valid_rows"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    ]

    def append_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        append_trips(lake, batch_df, mark=mark)
        file_stats_df = batch_df.groupBy("adm_filename").agg(
            count("*").alias("rows_loaded"),
            count_if(is_valid()).alias("valid_rows"),
            F.min("tpep_pickup_datetime").alias("first_pickup"),
            F.max("tpep_pickup_datetime").alias("last_pickup"),
        )
        merge_aggregates(ledger_table, file_stats_df, ["adm_filename"], agg_exprs, mark)

    return start_maintenance_stream(
        bronze_table, "landed_trips", landed, append_batch, once=once
    )


def maintain_clean_trips(
    lake: Lakehouse,
    bronze_df: DataFrame,
    trigger_interval: timedelta = timedelta(minutes=60),
    *,
    once: bool = False,
) -> StreamingQuery:
    """Incrementally maintain the clean table as ``clean_trips`` of all rows received from a bronze stream.

    The first batch populates the table immediately. Later batches append new trips, and rewrite a pickup day's
    partition only if a late-arriving duplicate replaces a stored trip.
    """
    clean_table = lake.table(CLEAN_TRIPS)
    clean_table.create()

    def upsert_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        upsert_first(clean_table, batch_df, TRIP_KEY, dedup_order(), mark)

    return start_maintenance_stream(
        clean_table,
        "bronze_trips",
        get_valid_trips(bronze_df),
        upsert_batch,
        every=trigger_interval,
        once=once,
    )


def refresh_clean_trips(lake: Lakehouse) -> None:
    """Make the clean table equal to ``clean_trips`` of stored bronze; without a change in bronze, write nothing.

    The pickup days that a deletion touched are rebuilt, since a deleted survivor gives way to the next copy. The trips
    of new loads only compete with the stored ones. Each step publishes its mark with its rows, so a stop loses nothing.
    """
    bronze_table = lake.table(BRONZE_TRIPS)
    clean_table = lake.table(CLEAN_TRIPS)
    deletion_mark, load_mark = (
        ProgressMarker(writer, bronze_table.position(writer))
        for writer in (DELETIONS, LOADS)
    )
    if not clean_table.position(LOADS):
        rebuilt_df = clean_trips(read_bronze_trips(bronze_table))
        pending_deletion_mark = (
            None if clean_table.reached(deletion_mark) else deletion_mark
        )
        clean_table.append(
            rebuilt_df,
            replacing=clean_table.partitions,
            mark=load_mark,
            second_mark=pending_deletion_mark,
        )
    if not clean_table.reached(deletion_mark):
        pending_days_df = lake.table(DELETED_DAYS).read(
            range(clean_table.position(DELETIONS) + 1, deletion_mark.position + 1)
        )
        pending_days_df = (
            pending_days_df.dropna()
            .selectExpr("pickup_day AS pickup_datetime")
            .distinct()
        )
        day_to_partition = dict(
            pending_days_df.select(
                "pickup_datetime", clean_table.partition_of_row()
            ).collect()
        )
        trips_df = clean_trips(
            read_bronze_trips(
                bronze_table, years={day.year for day in day_to_partition}.__contains__
            )
        )
        clean_table.append(
            trips_df.filter(_in_partitions(clean_table, day_to_partition)),
            replacing=day_to_partition.values(),
            mark=deletion_mark,
        )
    new_trips_df = get_valid_trips(
        read_bronze_trips(bronze_table, after_load=clean_table.position(LOADS))
    )
    upsert_first(clean_table, new_trips_df, TRIP_KEY, dedup_order(), load_mark)


def _in_partitions(clean_table: Table, day_to_partition: dict[date, int]) -> Column:
    """Build a predicate for trips in the given partitions. Its whole-month range filter is pushed down to the scan."""
    if not day_to_partition:
        return lit(False)
    first_month, last_month = (
        datetime.combine(day.replace(day=1), time())
        for day in (min(day_to_partition), max(day_to_partition))
    )
    in_range = col("pickup_datetime").between(
        timestamp_ntz_literal(first_month),
        timestamp_ntz_literal(last_month) + expr("INTERVAL 1 MONTH"),
    )
    return in_range & clean_table.partition_of_row().isin(
        set(day_to_partition.values())
    )


def follow_bronze(
    lake: Lakehouse,
    trigger_interval: timedelta = timedelta(minutes=60),
    *,
    once: bool = False,
) -> StreamingQuery | None:
    """Refresh the clean table from stored bronze now and, unless ``once``, again after every ``freshness``."""
    return (
        refresh_clean_trips(lake)
        if once
        else repeat(lake.spark, partial(refresh_clean_trips, lake), trigger_interval)
    )


def maintain_hourly_demand(
    lake: Lakehouse, bronze_df: DataFrame, zones: DataFrame, *, once: bool = False
) -> StreamingQuery:
    """Incrementally aggregate trip counts and revenue by pickup hour and zone from a stream of bronze trips."""
    demand_table = lake.table(HOURLY_DEMAND)
    demand_table.create()
    known_zones_df = zones.filter(col("location_id") != UNKNOWN_KEY)
    group_keys = ["pickup_hour", "location_id", "borough"]
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
    ]

    def merge_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        trips_df = lookup_join(
            batch_df,
            "pu_location_id",
            known_zones_df,
            "location_id",
            id="location_id",
            borough="borough",
        )
        trips_df = trips_df.withColumns(
            {
                "pickup_hour": start_of_hour(col("pickup_datetime")),
                "location_id": coalesce("id", lit(UNKNOWN_KEY)),
                "borough": when(isnull("id"), UNKNOWN_TEXT).otherwise(col("borough")),
                "trips": lit(1),
            }
        )
        merge_aggregates(
            demand_table,
            trips_df.groupBy(*group_keys).agg(*agg_exprs),
            group_keys,
            agg_exprs,
            mark,
        )

    pickups_df = get_valid_trips(bronze_df).select(
        "pickup_datetime", "pu_location_id", "total_amount"
    )
    return start_maintenance_stream(
        demand_table, "bronze_trips", pickups_df, merge_batch, once=once
    )

"""End-to-end batch pipeline for the taxi warehouse."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from lakeloom.functions.times import utc_now
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.taxi import bronze, gold, silver, weather, zones
from lakeloom.taxi.inputs import LANDING_FILES, TAXI_TRIPS, TAXI_ZONES
from lakeloom.taxi.landing import read_text_files

log = logging.getLogger(__name__)

COUNT_RECONCILIATION = TableSpec("audit.count_verdicts")


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str, now: datetime | None = None
) -> None:
    """Load the data in ``input_dir`` into bronze and silver, then rebuild the gold star schema.

    Bronze and silver row counts are reconciled in ``audit.count_verdicts``; a failed check does not fail the job.
    The job is idempotent: rerunning it after an interruption at any point produces the same tables.
    """
    lake = Lakehouse(spark, warehouse_dir)
    load_silver(lake, input_dir, now)
    run_concurrently(
        spark,
        [
            partial(
                gold.rebuild_gold,
                lake,
                lake.read(silver.SILVER_TRIPS),
                lake.read(zones.SILVER_ZONES),
            ),
            partial(report_counts, lake),
        ],
    )


def load_silver(lake: Lakehouse, input_dir: str, now: datetime | None = None) -> None:
    """Load new files into bronze and incrementally merge bronze into silver.

    ``input_dir`` is a landing folder with trip Parquet files, the zone CSV and weather reports, or an export of one
    as the tables ``taxi_trips``, ``taxi_zones`` and ``landing_files``.
    """
    spark, now = lake.spark, now or utc_now()
    is_export = LANDING_FILES.exists(spark, input_dir)
    files_df = (
        LANDING_FILES.read(spark, input_dir)
        if is_export
        else read_text_files(spark, input_dir)
    )

    def load_trips() -> None:
        if is_export:
            bronze.load_trip_rows(lake, TAXI_TRIPS.read(spark, input_dir))
        else:
            bronze.load_trip_files(lake, input_dir)
        bronze.purge_early_trips(lake)
        bronze_table = lake.table(bronze.BRONZE_TRIPS)
        last_merged_load = lake.table(silver.SILVER_TRIPS).position(bronze.LOADS)
        latest_load = bronze_table.position(bronze.LOADS)
        new_trips_df = bronze.read_bronze_trips(
            bronze_table, after_load=last_merged_load
        )
        silver.merge_trips(
            lake,
            new_trips_df,
            now,
            null_safe=True,
            mark=ProgressMarker(bronze.LOADS, latest_load),
        )

    def load_zones() -> None:
        if is_export:
            zones.seed_zones(lake, TAXI_ZONES.read(spark, input_dir))
        zones.load_zone_csv(lake, files_df)
        zones.upsert_zones(lake, lake.read(zones.BRONZE_ZONES))

    def load_weather() -> None:
        weather.load_reports(lake, files_df, now)
        weather.merge_new_reports(lake, now)

    run_concurrently(spark, [load_trips, load_zones, load_weather])


def report_counts(lake: Lakehouse) -> None:
    """Save and log the bronze-to-silver row count reconciliation for trips, zones and weather."""
    periods_df = weather.flatten_periods(lake.read(weather.BRONZE_WEATHER))
    trips_df = bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS))
    reconciliation_df = silver.reconcile_counts(
        lake, trips_df, lake.read(zones.BRONZE_ZONES), periods_df
    )
    for row in lake.save(COUNT_RECONCILIATION, reconciliation_df).collect():
        level = logging.INFO if row.test_result.startswith("PASS") else logging.WARNING
        log.log(level, "Row counts of %s: %s", row.table_name, row.test_result)

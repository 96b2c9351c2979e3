"""Queries that merge data into the silver tables and validate the result."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.functions.times import timestamp_ntz_literal
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.tables import Lakehouse
from lakeloom.taxi import silver, streams, trips, weather, zones
from lakeloom.taxi.inputs import LANDING_FILES, TAXI_TRIPS, TAXI_ZONES
from lakeloom.taxi.queries.raw import (
    read_valid_trips,
    read_trips_before_mid_year,
    read_weather_periods,
)

# Run timestamps of the two weather merges. The first loads the files that landed before it; the second loads the rest.
FIRST_WEATHER_RUN = datetime(2025, 7, 1)
SECOND_WEATHER_RUN = datetime(2026, 2, 1)


def _merge_trips_twice(lake: Lakehouse, data_dir: str) -> DataFrame:
    silver.merge_trips(lake, read_trips_before_mid_year(lake.spark, data_dir))
    silver.merge_trips(lake, TAXI_TRIPS.read(lake.spark, data_dir))
    return lake.read(silver.SILVER_TRIPS)


def _upsert_zones(lake: Lakehouse, data_dir: str) -> DataFrame:
    zones.seed_zones(lake, TAXI_ZONES.read(lake.spark, data_dir))
    zones.upsert_zones(
        lake, zones.parse_zones(LANDING_FILES.read(lake.spark, data_dir))
    )
    return lake.read(zones.SILVER_ZONES)


def _merge_weather_twice(lake: Lakehouse, data_dir: str) -> DataFrame:
    files = LANDING_FILES.read(lake.spark, data_dir)
    is_first_batch = col("last_modified") < timestamp_ntz_literal(FIRST_WEATHER_RUN)
    weather.merge_weather(
        lake, weather.parse_reports(files.filter(is_first_batch)), FIRST_WEATHER_RUN
    )
    weather.merge_weather(
        lake, weather.parse_reports(files.filter(~is_first_batch)), SECOND_WEATHER_RUN
    )
    return lake.read(weather.SILVER_WEATHER)


def _read_bronze_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    bronze_zones = zones.parse_zones(LANDING_FILES.read(spark, data_dir))
    return (
        TAXI_TRIPS.read(spark, data_dir),
        bronze_zones,
        read_weather_periods(spark, data_dir),
    )


def silver_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips after two insert-only merges: the trips up to mid-year, then all trips."""
    return _merge_trips_twice(Lakehouse.scratch(spark), data_dir)


def silver_zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver zones after upserting the landed zone lookup file into the seeded table."""
    return _upsert_zones(Lakehouse.scratch(spark), data_dir)


def silver_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily silver weather after two merges, with each row's source file and load timestamp."""
    return _merge_weather_twice(Lakehouse.scratch(spark), data_dir)


def silver_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into silver and return the daily weather."""
    lake = Lakehouse.scratch(spark)
    weather.stream_weather_to_silver(
        lake, LANDING_FILES.stream(spark, data_dir), once=True
    )
    return lake.read(weather.SILVER_WEATHER).drop("adm_loaded_at")


def silver_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three silver merges and reconcile each table's row count against bronze."""
    lake = Lakehouse.scratch(spark)
    merges = (_merge_trips_twice, _upsert_zones, _merge_weather_twice)
    run_concurrently(spark, (partial(merge, lake, data_dir) for merge in merges))
    return silver.reconcile_counts(lake, *_read_bronze_inputs(spark, data_dir))


def silver_column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that violate each not-null and length constraint of the silver tables."""
    return silver.check_column_rules(
        Lakehouse.scratch(spark), *_read_bronze_inputs(spark, data_dir)
    )


def trip_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid trips and return them with their failed validation rules."""
    lake = Lakehouse.scratch(spark)
    silver.quarantine_rejected_trips(lake, TAXI_TRIPS.read(spark, data_dir))
    return lake.read(silver.REJECTED_TRIPS)


def trip_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys among valid trips."""
    return trips.find_duplicate_keys(read_valid_trips(spark, data_dir))


def clean_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of valid, deduplicated trips in a single batch."""
    return Lakehouse.scratch(spark).save(
        streams.CLEAN_TRIPS, trips.clean_trips(TAXI_TRIPS.read(spark, data_dir))
    )


def clean_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the same table as ``clean_trips_table``, incrementally from the trip stream."""
    lake = Lakehouse.scratch(spark)
    streams.maintain_clean_trips(lake, TAXI_TRIPS.stream(spark, data_dir), once=True)
    return lake.read(streams.CLEAN_TRIPS)

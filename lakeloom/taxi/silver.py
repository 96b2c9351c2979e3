"""The silver trip history table, and bronze-to-silver data quality checks for the three silver tables."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from lakeloom.functions.times import utc_now, timestamp_ntz_literal
from lakeloom.operators.mutations import insert_missing
from lakeloom.operators.quality import (
    compare_counts,
    count_violations,
    get_schema_rules,
    find_violations,
)
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.schema import TIMESTAMP, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.taxi.trips import (
    TRIP_KEY,
    TRIP_SCHEMA,
    is_valid,
    get_rejected_trips,
    get_valid_trips,
)
from lakeloom.taxi.weather import SILVER_WEATHER
from lakeloom.taxi.zones import SILVER_ZONES, rename_to_silver_columns

log = logging.getLogger(__name__)

SILVER_TRIPS = TableSpec(
    "silver.trip_data",
    build_schema(*TRIP_SCHEMA, adm_loaded_at=TIMESTAMP),
    period_of="pickup_datetime",
)
REJECTED_TRIPS = TableSpec("quarantine.rejected_trips")

# Status of each silver table when its row count is below, equal to or above the expected count.
_RECONCILIATION_STATUSES = {
    "trip_data": (
        "FAIL – SILVER is missing rows",
        "PASS",
        "FAIL – SILVER has extra rows (possible duplicates)",
    ),
    "taxi_zone_lookup": ("FAIL – count mismatch", "PASS", "FAIL – count mismatch"),
    "weather_data": (
        "PASS – fewer due to date-level dedup",
        "PASS",
        "FAIL – SILVER has extra rows",
    ),
}


class ValidationCounts(NamedTuple):
    total: int
    passing: int
    rejected: int


def merge_trips(
    lake: Lakehouse,
    bronze: DataFrame,
    loaded_at: datetime | None = None,
    *,
    null_safe: bool = False,
    mark: ProgressMarker | None = None,
) -> None:
    """Insert the valid ``bronze`` trips that are not already in silver. Existing rows are never updated.

    A trip with a null vendor or zone never matches the merge key, so every run reinserts it unless ``null_safe`` is set.
    """
    trips = get_valid_trips(bronze).withColumn(
        "adm_loaded_at", timestamp_ntz_literal(loaded_at or utc_now())
    )
    insert_missing(
        lake.table(SILVER_TRIPS), trips, TRIP_KEY, null_safe=null_safe, mark=mark
    )


def quarantine_rejected_trips(lake: Lakehouse, bronze: DataFrame) -> ValidationCounts:
    """Quarantine invalid trips with their failed rules, and count valid and rejected rows in the same pass."""
    observation = Observation()
    observed = bronze.observe(
        observation, count("*").alias("total"), count_if(is_valid()).alias("passing")
    )
    lake.table(REJECTED_TRIPS).replace(get_rejected_trips(observed))
    counts = ValidationCounts(
        **observation.get,
        rejected=observation.get["total"] - observation.get["passing"],
    )
    log.info("Of %d bronze trips %d pass and %d are rejected.", *counts)
    return counts


def check_column_rules(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count and quarantine the bronze rows that violate a silver schema constraint."""
    sources = [
        (SILVER_TRIPS, get_valid_trips(trips)),
        (SILVER_ZONES, rename_to_silver_columns(zones)),
        (SILVER_WEATHER, periods),
    ]
    writes, violation_counts = [], []
    for spec, df in sources:
        rules = get_schema_rules(spec.schema)
        writes.append(
            partial(
                lake.table(f"quarantine.{spec.short_name}_violations").replace,
                find_violations(df, rules),
            )
        )
        violation_counts.append(
            count_violations(df, rules).select(
                lit(spec.short_name).alias("table_name"), "*"
            )
        )
    run_concurrently(lake.spark, writes)
    return reduce(DataFrame.unionByName, violation_counts)


def reconcile_counts(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare the row counts of bronze trips, zones and weather periods with the stored silver tables."""
    checks = [
        (SILVER_TRIPS, trips, is_valid()),
        (SILVER_ZONES, zones, None),
        (SILVER_WEATHER, periods, None),
    ]
    count_diff = col("target_rows") - coalesce("kept_rows", "source_rows")
    results = []
    for spec, bronze, source_filter in checks:
        under_status, equal_status, over_status = _RECONCILIATION_STATUSES[
            spec.short_name
        ]
        results.append(
            compare_counts(bronze, lake.read(spec), source_filter).select(
                lit(spec.short_name.upper()).alias("table_name"),
                col("source_rows").alias("bronze_total"),
                col("kept_rows").alias("bronze_filtered"),
                expr("source_rows - kept_rows").alias("bronze_rejected"),
                col("target_rows").alias("silver_count"),
                when(count_diff < 0, under_status)
                .when(count_diff > 0, over_status)
                .otherwise(equal_status)
                .alias("test_result"),
            )
        )
    return reduce(DataFrame.unionByName, results)

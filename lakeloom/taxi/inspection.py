"""Post-load inspection queries for bronze trips. Invalid and duplicate rows are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    monotonically_increasing_id,
    month,
    row_number,
    year,
)

from lakeloom.functions.values import map_codes_to_labels
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.ordering import with_global_row_number
from lakeloom.taxi.trips import SILVER_COLUMN_MAPPING, TRIP_KEY

# Vendor company names. These differ from the labels in the gold vendor dimension.
VENDOR_COMPANIES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

_PREVIEW_COLUMNS = (*TRIP_KEY, "total_amount")


def count_trips_by_month(bronze_trips: DataFrame) -> DataFrame:
    """Count trips by pickup year and month, which helps to spot out-of-range dates."""
    pickup_time = col("tpep_pickup_datetime")
    return bronze_trips.groupBy(
        year(pickup_time).alias("year"), month(pickup_time).alias("month")
    ).agg(count("*").alias("trips"))


def with_vendor_names(bronze_trips: DataFrame) -> DataFrame:
    """Return trips with the vendor code replaced by the vendor name."""
    vendor_name = map_codes_to_labels(
        col("vendor_id"), VENDOR_COMPANIES, "Unknown"
    ).alias("vendor_name")
    return bronze_trips.withColumnsRenamed(SILVER_COLUMN_MAPPING).select(
        vendor_name,
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "total_amount",
    )


def with_zone_names(bronze_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich trips with their pickup and dropoff borough and zone, which are null for unmatched location IDs."""
    trips = lookup_join(
        bronze_trips,
        "pulocationid",
        zones,
        "location_id",
        pickup_borough="borough",
        pickup_zone="zone",
    )
    trips = lookup_join(
        trips,
        "dolocationid",
        zones,
        "location_id",
        dropoff_borough="borough",
        dropoff_zone="zone",
    )
    return trips.selectExpr(
        "vendorid",
        "tpep_pickup_datetime AS pickup_datetime",
        "tpep_dropoff_datetime AS dropoff_datetime",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "trip_distance",
        "total_amount",
    )


def count_orphans(bronze_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row counting trips with an unmatched pickup or dropoff zone. ``*_unlisted`` counts exclude null IDs."""
    trips = lookup_join(
        bronze_trips, "pulocationid", zones, "location_id", origin="location_id"
    )
    trips = lookup_join(
        trips, "dolocationid", zones, "location_id", destination="location_id"
    )
    return trips.selectExpr(
        "count(*) AS trips",
        "count_if(origin IS NULL OR destination IS NULL) AS orphan_trips",
        "count(*) - count(origin) AS pickup_orphans",
        "count(*) - count(destination) AS dropoff_orphans",
        "count(pulocationid) - count(origin) AS pickup_unlisted",
        "count(dolocationid) - count(destination) AS dropoff_unlisted",
    )


def _newest_first_order() -> list[Column]:
    """Return sort keys for a total order: pickup time descending, then tiebreakers. Nulls sort as the highest value."""
    return [
        desc_nulls_first("pickup_datetime"),
        *(asc_nulls_last(name) for name in _PREVIEW_COLUMNS[1:]),
    ]


def get_latest_trips(bronze_trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent trips, numbered from 1. Each task emits only its local top ``limit`` rows."""
    trips_with_pickup = (
        bronze_trips.withColumnsRenamed(SILVER_COLUMN_MAPPING)
        .filter("pickup_datetime IS NOT NULL")
        .select(*_PREVIEW_COLUMNS)
    )
    position = (
        row_number().over(Window.orderBy(*_newest_first_order())).alias("position")
    )
    return (
        trips_with_pickup.orderBy(*_newest_first_order())
        .limit(limit)
        .select(position, *_PREVIEW_COLUMNS)
    )


def sort_trips_newest_first(bronze_trips: DataFrame) -> DataFrame:
    """Sort all trips from a stored table newest first and add a global row number as ``position``."""
    trips = bronze_trips.withColumnsRenamed(SILVER_COLUMN_MAPPING).select(
        *_PREVIEW_COLUMNS
    )
    # Break ties by scan position: it is stable across task retries and lets duplicate rows span range partitions.
    trips = trips.withColumn("place_in_scan", monotonically_increasing_id())
    return with_global_row_number(
        trips, [*_newest_first_order(), "place_in_scan"], "position"
    ).drop("place_in_scan")

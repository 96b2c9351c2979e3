"""The trip fact table and the star schema's two load modes: rebuild (natural keys) and refresh (sequence keys).

A refresh preserves existing surrogate keys; a rebuild regenerates them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from lakeloom.functions.times import time_key
from lakeloom.operators.dimensions import UNKNOWN_KEY, DimensionMerge, merge_dimensions
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.quality import ColumnTests, run_data_tests
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.schema import DOUBLE, column, build_schema
from lakeloom.sources.tables import Lakehouse, TableSpec
from lakeloom.taxi.dimensions import (
    CALENDAR_YEAR,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT_TYPE,
    DIM_RATE_CODE,
    DIM_TIME,
    DIM_VENDOR,
    DIMENSIONS,
    Dimension,
    build_changing_dimensions,
    build_static_dimensions,
)
from lakeloom.taxi.trips import TRIP_SCHEMA, duration_minutes

# Maps each foreign key of the fact table to its dimension and the silver column used for the lookup.
FACT_KEYS = {
    "pickup_date_sk": (DIM_DATE, "pickup_datetime"),
    "dropoff_date_sk": (DIM_DATE, "dropoff_datetime"),
    "pickup_time_sk": (DIM_TIME, "pickup_datetime"),
    "dropoff_time_sk": (DIM_TIME, "dropoff_datetime"),
    "pickup_location_sk": (DIM_LOCATION, "pu_location_id"),
    "dropoff_location_sk": (DIM_LOCATION, "do_location_id"),
    "vendor_sk": (DIM_VENDOR, "vendor_id"),
    "rate_code_sk": (DIM_RATE_CODE, "rate_code_id"),
    "payment_type_sk": (DIM_PAYMENT_TYPE, "payment_type"),
}
# Silver columns copied unchanged to the fact table, in output order.
_PASSTHROUGH_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
    "store_and_fwd_flag",
)
FACT_TRIP = TableSpec(
    "gold.fact_trip",
    build_schema(
        *(
            column(key, dim.table.schema[dim.surrogate_key].dataType)
            for key, (dim, _) in FACT_KEYS.items()
        ),
        *(TRIP_SCHEMA[name] for name in _PASSTHROUGH_COLUMNS),
        trip_duration_minutes=DOUBLE,
    ),
)

_TESTED_FACT_KEYS = (
    "pickup_date_sk",
    "pickup_location_sk",
    "vendor_sk",
    "rate_code_sk",
    "payment_type_sk",
)
GOLD_TESTS = {
    **{
        dim.table.short_name: {
            dim.surrogate_key: ColumnTests(unique=True, not_null=True)
        }
        for dim in DIMENSIONS
    },
    FACT_TRIP.short_name: {
        key: ColumnTests(
            not_null=True, references=(dim.table.short_name, dim.surrogate_key)
        )
        for key, (dim, _) in FACT_KEYS.items()
        if key in _TESTED_FACT_KEYS
    },
}


def _natural_key_expr(dimension: Dimension, trip_column: str) -> Column:
    if dimension is DIM_DATE:
        return col(trip_column).cast("date")
    return time_key(trip_column) if dimension is DIM_TIME else col(trip_column)


def with_fact_keys(
    trips: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add the trip duration and the surrogate keys of the given dimensions to silver trips.

    Unmatched lookups default to the unknown member. Small dimensions are broadcast to avoid shuffling the trips.
    """
    derived_columns = {"trip_duration_minutes": duration_minutes()}
    for key, (dimension, trip_column) in FACT_KEYS.items():
        if dimension in dimensions:
            join_key = _natural_key_expr(dimension, trip_column)
            members = dimensions[dimension]
            trips = lookup_join(
                trips,
                join_key,
                members,
                dimension.natural_key,
                **{key: dimension.surrogate_key},
            )
            derived_columns[key] = coalesce(key, lit(UNKNOWN_KEY))
    return trips.withColumns(derived_columns)


def load_fact(lake: Lakehouse, trips: DataFrame) -> None:
    """Overwrite the fact table with one row per silver trip, looking up keys in the stored dimensions."""
    stored_dimensions = {
        dimension: lake.read(dimension.table) for dimension in DIMENSIONS
    }
    lake.table(FACT_TRIP).replace(with_fact_keys(trips, stored_dimensions))


def _replace_dimensions(
    lake: Lakehouse, dimensions: Mapping[Dimension, DataFrame]
) -> None:
    run_concurrently(
        lake.spark,
        (
            partial(lake.table(dim.table).replace, members)
            for dim, members in dimensions.items()
        ),
    )


def rebuild_gold(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, year: int = CALENDAR_YEAR
) -> None:
    """Overwrite all six dimensions, using natural IDs as keys, and then reload the fact table."""
    run_concurrently(
        lake.spark,
        [
            lambda: _replace_dimensions(
                lake, build_static_dimensions(lake.spark, year)
            ),
            lambda: _replace_dimensions(lake, build_changing_dimensions(trips, zones)),
        ],
    )
    load_fact(lake, trips)


def run_gold_tests(
    lake: Lakehouse, tests: Mapping[str, Mapping[str, ColumnTests]] = GOLD_TESTS
) -> DataFrame:
    """Run the declared uniqueness, not-null and referential integrity tests on the gold tables."""
    specs = [FACT_TRIP, *(dimension.table for dimension in DIMENSIONS)]
    return run_data_tests({spec.short_name: lake.read(spec) for spec in specs}, tests)


def rebuild_and_test_gold(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Rebuild the star schema and return its data quality test results."""
    rebuild_gold(lake, trips, zones, year)
    return run_gold_tests(lake)


def merge_changing_dimensions(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame
) -> None:
    """Upsert locations, vendors, rate codes and payment types. New members get surrogate keys from a shared sequence."""
    merge_dimensions(
        [
            DimensionMerge(
                lake.table(dim.table),
                members,
                dim.natural_key,
                dim.surrogate_key,
                dim.unknown(lake.spark),
            )
            for dim, members in build_changing_dimensions(trips, zones).items()
        ]
    )


def refresh_gold(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, year: int = CALENDAR_YEAR
) -> None:
    """Run the hourly refresh: upsert the changing dimensions, preserving their keys, then fully reload the fact table.

    The job is idempotent: rerunning it after an interruption at any point neither changes keys nor duplicates rows.
    """
    tasks = [partial(merge_changing_dimensions, lake, trips, zones)]
    if not all(
        lake.table(dimension.table).exists() for dimension in (DIM_DATE, DIM_TIME)
    ):
        tasks.append(
            partial(
                _replace_dimensions, lake, build_static_dimensions(lake.spark, year)
            )
        )
    run_concurrently(lake.spark, tasks)
    load_fact(lake, trips)


def count_by_member(
    trips: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    count_columns: Mapping[str, str],
) -> DataFrame:
    """Add trip counts to each dimension member. ``count_columns`` maps output columns to fact table foreign keys."""
    foreign_keys = with_fact_keys(trips, {dimension: members}).unpivot(
        [], list(count_columns.values()), "role", "member"
    )
    trip_counts = foreign_keys.groupBy("member").agg(
        *(
            count_if(col("role") == key).alias(name)
            for name, key in count_columns.items()
        )
    )
    members_with_counts = members.join(
        trip_counts, col(dimension.surrogate_key) == col("member"), "left"
    ).drop("member")
    return members_with_counts.fillna(0, list(count_columns))


def compute_unknown_key_share(
    trips: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the count and share of trips that resolve to the unknown member, per source file and foreign key.

    Referential integrity tests do not catch these trips, because every dimension contains the unknown member.
    """
    unknown_counts = (count_if(col(key) == UNKNOWN_KEY).alias(key) for key in FACT_KEYS)
    grouped_by_file = with_fact_keys(trips, dimensions).groupBy(
        col("adm_source_filename").alias("adm_filename")
    )
    totals = grouped_by_file.agg(count("*").alias("fact_rows"), *unknown_counts)
    return totals.unpivot(
        ["adm_filename", "fact_rows"], list(FACT_KEYS), "key_column", "unknown_rows"
    ).selectExpr(
        "adm_filename",
        "key_column",
        "fact_rows",
        "unknown_rows",
        "unknown_rows / fact_rows AS unknown_share",
    )

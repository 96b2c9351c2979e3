"""Queries that build, refresh and test the gold star schema."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lakeloom.operators.joins import lookup_join
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.tables import Lakehouse
from lakeloom.taxi import dimensions as dims
from lakeloom.taxi import gold, reports
from lakeloom.taxi.queries.raw import (
    read_zones,
    read_valid_trips,
    read_trips_before_mid_year,
)
from lakeloom.taxi.queries.silver import silver_zone_upsert
from lakeloom.taxi.trips import get_valid_trips
from lakeloom.taxi.warehouse import build_warehouse


def taxi_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from raw data to star schema, and report revenue by pickup borough and time of day."""
    lake = Lakehouse.scratch(spark)
    build_warehouse(spark, data_dir, lake.root)
    return reports.revenue_by_borough_and_period(
        lake.read(gold.FACT_TRIP),
        lake.read(dims.DIM_LOCATION.table),
        lake.read(dims.DIM_TIME.table),
    )


def _write_dimension_and_count_trips(
    trips: DataFrame, dimension: dims.Dimension, members: DataFrame, **count_keys: str
) -> DataFrame:
    saved_dim = Lakehouse.scratch(trips.sparkSession).save(dimension.table, members)
    return gold.count_by_member(trips, dimension, saved_dim, count_keys)


def _build_code_dimension_with_counts(
    spark: SparkSession, data_dir: str, dimension: dims.CodeDimension
) -> DataFrame:
    trips = read_valid_trips(spark, data_dir)
    saved_dim = Lakehouse.scratch(spark).save(dimension.table, dimension.build(trips))
    return gold.count_by_member(
        trips, dimension, saved_dim, {"trips": dimension.surrogate_key}
    )


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the pickup count for each day."""
    dates = dims.build_date_dimension(spark)
    return _write_dimension_and_count_trips(
        read_valid_trips(spark, data_dir),
        dims.DIM_DATE,
        dates,
        pickups="pickup_date_sk",
    )


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension with the pickup count for each minute of the day."""
    times = dims.build_time_dimension(spark)
    return _write_dimension_and_count_trips(
        read_valid_trips(spark, data_dir),
        dims.DIM_TIME,
        times,
        pickups="pickup_time_sk",
    )


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension with the pickup and dropoff counts for each location."""
    trips = read_valid_trips(spark, data_dir)
    locations = dims.build_location_dimension(read_zones(spark, data_dir))
    return _write_dimension_and_count_trips(
        trips,
        dims.DIM_LOCATION,
        locations,
        pickups="pickup_location_sk",
        dropoffs="dropoff_location_sk",
    )


def gold_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor dimension with the trip count for each vendor."""
    return _build_code_dimension_with_counts(spark, data_dir, dims.DIM_VENDOR)


def gold_dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate code dimension with the trip count for each rate code."""
    return _build_code_dimension_with_counts(spark, data_dir, dims.DIM_RATE_CODE)


def gold_dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type dimension with the trip count for each payment type."""
    return _build_code_dimension_with_counts(spark, data_dir, dims.DIM_PAYMENT_TYPE)


def gold_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and return the fact table, with one row per valid trip."""
    lake = Lakehouse.scratch(spark)
    gold.rebuild_gold(
        lake, read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return lake.read(gold.FACT_TRIP)


def gold_models_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven gold tables and return the results of their declared tests."""
    lake = Lakehouse.scratch(spark)
    return gold.rebuild_and_test_gold(
        lake, read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def gold_unknown_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips mapped to the unknown member, per source file and foreign key."""
    trips = read_valid_trips(spark, data_dir)
    dimensions = dims.build_static_dimensions(spark) | dims.build_changing_dimensions(
        trips, read_zones(spark, data_dir)
    )
    return gold.compute_unknown_key_share(trips, dimensions)


def gold_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold with the trips up to mid-year, then with all trips, and aggregate the fact table by natural keys."""
    lake = Lakehouse.scratch(spark)
    zones = read_zones(spark, data_dir)
    gold.refresh_gold(
        lake, get_valid_trips(read_trips_before_mid_year(spark, data_dir)), zones
    )
    gold.refresh_gold(lake, read_valid_trips(spark, data_dir), zones)

    roles = ("pickup_location", "vendor", "rate_code", "payment_type")
    fact = lake.read(gold.FACT_TRIP)
    for role in roles:
        dim, _ = gold.FACT_KEYS[f"{role}_sk"]
        fact = lookup_join(
            fact,
            f"{role}_sk",
            lake.read(dim.table),
            dim.surrogate_key,
            **{f"{role}_id": dim.natural_key},
        )
    return fact.groupBy(*(f"{role}_id" for role in roles)).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("trip_duration_minutes").alias("duration_minutes"),
    )


def gold_dimension_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four changing dimensions twice and return every member's surrogate key after each merge."""
    lake = Lakehouse.scratch(spark)
    initial_trips = get_valid_trips(read_trips_before_mid_year(spark, data_dir))
    _, updated_zones = run_concurrently(
        spark,
        [
            partial(
                gold.merge_changing_dimensions,
                lake,
                initial_trips,
                read_zones(spark, data_dir),
            ),
            partial(silver_zone_upsert, spark, data_dir),
        ],
    )
    initial_snapshots = {
        dim: lake.read(dim.table) for dim in (dims.DIM_LOCATION, *dims.CODE_DIMENSIONS)
    }
    gold.merge_changing_dimensions(
        lake, read_valid_trips(spark, data_dir), updated_zones
    )

    key_mappings = [
        lookup_join(
            lake.read(dim.table),
            dim.natural_key,
            snapshot,
            dim.natural_key,
            earlier_key=dim.surrogate_key,
        ).select(
            lit(dim.table.short_name.removeprefix("dim_")).alias("dimension"),
            col(dim.natural_key).alias("natural_id"),
            col(dim.surrogate_key).alias("surrogate_key"),
            "earlier_key",
            expr("if(earlier_key IS NULL, 2, 1)").alias("first_refresh"),
        )
        for dim, snapshot in initial_snapshots.items()
    ]
    return reduce(DataFrame.unionByName, key_mappings)

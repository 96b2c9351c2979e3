"""Reports computed directly from the raw tables. Each looks up only the dimension keys it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.tables import Lakehouse
from lakeloom.taxi import dimensions as dims
from lakeloom.taxi import reports, streams
from lakeloom.taxi.gold import with_fact_keys
from lakeloom.taxi.inputs import TAXI_TRIPS
from lakeloom.taxi.queries.raw import read_zones, read_valid_trips, read_weather_periods
from lakeloom.taxi.weather import get_daily_weather


def daily_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and mean temperature for each day."""
    dates = dims.build_date_dimension(spark)
    fact = with_fact_keys(read_valid_trips(spark, data_dir), {dims.DIM_DATE: dates})
    return reports.trips_with_weather(
        fact, dates, get_daily_weather(read_weather_periods(spark, data_dir))
    )


def monthly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by month and payment type."""
    trips = read_valid_trips(spark, data_dir)
    dimensions = {
        dims.DIM_DATE: dims.build_date_dimension(spark),
        **dims.build_code_dimensions(trips, (dims.DIM_PAYMENT_TYPE,)),
    }
    return reports.payment_mix(
        with_fact_keys(trips, dimensions),
        dimensions[dims.DIM_DATE],
        dimensions[dims.DIM_PAYMENT_TYPE],
    )


def rush_hour_travel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration and speed between boroughs, for rush-hour and off-peak trips."""
    locations = dims.build_location_dimension(read_zones(spark, data_dir))
    dimensions = {**dims.build_static_dimensions(spark), dims.DIM_LOCATION: locations}
    fact = with_fact_keys(read_valid_trips(spark, data_dir), dimensions)
    return reports.travel_profile(
        fact, dimensions[dims.DIM_DATE], dimensions[dims.DIM_TIME], locations
    )


def trip_duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of trip duration and total amount per pickup zone."""
    locations = dims.build_location_dimension(read_zones(spark, data_dir))
    fact = with_fact_keys(
        read_valid_trips(spark, data_dir), {dims.DIM_LOCATION: locations}
    )
    return reports.percentiles_by_zone(fact, locations)


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each pickup borough."""
    return reports.top_routes(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_daily_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pickup counts per zone, with rolling and lag features."""
    return reports.zone_demand_features(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_hourly_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips and return the trip count and revenue per hour and pickup zone."""
    lake = Lakehouse.scratch(spark)
    streams.maintain_hourly_demand(
        lake, TAXI_TRIPS.stream(spark, data_dir), read_zones(spark, data_dir), once=True
    )
    return lake.read(streams.HOURLY_DEMAND)

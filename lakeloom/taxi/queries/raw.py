"""Readers that prepare the raw tables as inputs for the taxi jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.taxi.inputs import LANDING_FILES, TAXI_TRIPS, TAXI_ZONES
from lakeloom.taxi.trips import get_valid_trips
from lakeloom.taxi.weather import flatten_periods, parse_reports
from lakeloom.taxi.zones import rename_to_silver_columns

# Trip filenames sort by delivery month. Queries that run a job twice use the files before this one for the first run.
MID_YEAR_FILE = "trips_2025-07"


def read_trips_before_mid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return TAXI_TRIPS.read(spark, data_dir).filter(col("adm_filename") < MID_YEAR_FILE)


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_trips(TAXI_TRIPS.read(spark, data_dir))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_to_silver_columns(TAXI_ZONES.read(spark, data_dir))


def read_weather_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_periods(parse_reports(LANDING_FILES.read(spark, data_dir)))

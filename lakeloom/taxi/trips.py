"""Validation and deduplication rules for taxi trips."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnull

from lakeloom.functions.times import minutes_between
from lakeloom.operators.ordering import first_per_key
from lakeloom.operators.quality import concat_matched_condition_names
from lakeloom.sources.schema import column, build_schema
from lakeloom.taxi.inputs import TAXI_TRIPS

# Bronze columns that are renamed in silver.
SILVER_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
    "adm_filename": "adm_source_filename",
}
_MAX_LENGTHS = {"store_and_fwd_flag": 1}

TRIP_SCHEMA = build_schema(
    *(
        column(
            SILVER_COLUMN_MAPPING.get(field.name, field.name),
            field.dataType,
            max_length=_MAX_LENGTHS.get(field.name),
        )
        for field in TAXI_TRIPS.schema
    )
)

# Trips have no ID, so these columns form a composite natural key.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "pu_location_id",
    "do_location_id",
)

# Maps each rule name to a column that must be non-null and non-negative.
_AMOUNT_RULES = {
    "bad_distance": "trip_distance",
    "bad_fare": "fare_amount",
    "bad_total": "total_amount",
}


def _is_dropoff_after_pickup() -> Column:
    return col("tpep_dropoff_datetime") > col("tpep_pickup_datetime")


def is_valid() -> Column:
    """Return true if a bronze trip passes every rule, else false or null. Supports Parquet predicate pushdown."""
    return reduce(
        and_,
        (col(amount_col) >= 0 for amount_col in _AMOUNT_RULES.values()),
        _is_dropoff_after_pickup(),
    )


def get_rejected_trips(bronze_df: DataFrame) -> DataFrame:
    """Return the invalid bronze trips, with every violated rule listed in ``failed_rules``."""
    failure_conditions = {
        "no_pickup": isnull("tpep_pickup_datetime"),
        "no_dropoff": isnull("tpep_dropoff_datetime"),
        "bad_duration": ~_is_dropoff_after_pickup(),
        **{
            rule: isnull(amount_col) | (col(amount_col) < 0)
            for rule, amount_col in _AMOUNT_RULES.items()
        },
    }
    return bronze_df.filter(~is_valid().eqNullSafe(True)).withColumn(
        "failed_rules", concat_matched_condition_names(failure_conditions)
    )


def get_valid_trips(bronze_df: DataFrame) -> DataFrame:
    """Return the valid bronze trips with silver column names, without deduplicating."""
    return bronze_df.filter(is_valid()).withColumnsRenamed(SILVER_COLUMN_MAPPING)


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: source filename, then other non-key columns as deterministic tiebreakers."""
    tiebreaker_cols = [
        name
        for name in TRIP_SCHEMA.names
        if name not in (*TRIP_KEY, "adm_source_filename")
    ]
    return [asc_nulls_last(name) for name in ("adm_source_filename", *tiebreaker_cols)]


def clean_trips(bronze_df: DataFrame) -> DataFrame:
    """Validate and deduplicate trips. Validation runs first, so an invalid duplicate never replaces a valid row."""
    return first_per_key(get_valid_trips(bronze_df), TRIP_KEY, dedup_order())


def find_duplicate_keys(trips_df: DataFrame) -> DataFrame:
    """Return the keys shared by multiple silver trips, which explain the clean table's lower row count."""
    per_file_df = trips_df.groupBy(*TRIP_KEY, "adm_source_filename").agg(
        count("*").alias("copies"),
        F.min("total_amount").alias("least"),
        F.max("total_amount").alias("most"),
    )
    per_key_df = per_file_df.groupBy(*TRIP_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("files"),
        F.min("adm_source_filename").alias("first_file"),
        (F.min("least") != F.max("most")).alias("amounts_differ"),
    )
    return per_key_df.filter("copies > 1")


def duration_minutes() -> Column:
    """Return a silver trip's duration as the number of minute boundaries crossed."""
    return minutes_between("pickup_datetime", "dropoff_datetime").cast("double")

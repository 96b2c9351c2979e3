"""Ingestion and inspection queries for the bronze layer."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from lakeloom.functions.values import register_sql_functions
from lakeloom.operators.mutations import delete_where, restore_from
from lakeloom.operators.quality import profile_columns
from lakeloom.sources.landing import infer_parquet_schema
from lakeloom.sources.schema import build_data_dictionary
from lakeloom.sources.tables import Lakehouse, TableSpec
from lakeloom.taxi import bronze, inspection, landing, streams, weather, zones
from lakeloom.taxi.inputs import LANDING_FILES, TAXI_TRIPS
from lakeloom.taxi.queries.raw import read_zones, read_weather_periods


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing text files with their size, checksum, modification time and load target."""
    return landing.list_files(LANDING_FILES.read(spark, data_dir))


def bronze_zone_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone CSV, quarantining malformed lines, and return the bronze zone table."""
    lake = Lakehouse.scratch(spark)
    zones.load_zone_csv(lake, LANDING_FILES.read(spark, data_dir))
    return lake.read(zones.BRONZE_ZONES).drop("line_no")


def bronze_weather_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather reports into bronze and return each file's load status."""
    lake = Lakehouse.scratch(spark)
    weather.load_reports(lake, LANDING_FILES.read(spark, data_dir))
    return weather.get_load_statuses(lake)


def bronze_trip_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze trips after those picked up before 2025 are deleted."""
    lake = Lakehouse.scratch(spark)
    bronze.load_trip_rows(lake, TAXI_TRIPS.read(spark, data_dir))
    bronze.purge_early_trips(lake)
    return bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS))


def trip_early_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze trips that the purge would delete."""
    return TAXI_TRIPS.read(spark, data_dir).filter(
        bronze.is_picked_up_before(bronze.FIRST_YEAR)
    )


def bronze_trip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into bronze and return the ledger of ingested files."""
    lake = Lakehouse.scratch(spark)
    streams.ingest_trips(lake, TAXI_TRIPS.stream(spark, data_dir), once=True)
    return lake.read(streams.FILE_LEDGER)


def trip_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns of the stored bronze trips, and list them as a new reader sees them."""
    lake = Lakehouse.scratch(spark)
    table_name = bronze.BRONZE_TRIPS.name
    lake.table(table_name).replace(TAXI_TRIPS.read(spark, data_dir))
    lake.table(table_name).describe(bronze.TRIP_DESCRIPTIONS)
    data_dictionary = build_data_dictionary(spark, lake.table(table_name).schema)
    return data_dictionary.withColumn("is_described", isnotnull("description"))


def trip_file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the trip files, load them into a new table and return row and null counts per column."""
    path = TAXI_TRIPS.path(data_dir)
    schema = infer_parquet_schema(spark, path)
    spec = TableSpec("bronze.inferred_trips", schema)
    trips = Lakehouse.scratch(spark).save(spec, spark.read.schema(schema).parquet(path))
    column_profile = build_data_dictionary(spark, schema).join(
        profile_columns(trips, distinct=False), "column_name"
    )
    return column_profile.selectExpr(
        "column_name", "position", "data_type", "row_count AS rows_loaded", "null_rows"
    )


def trip_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each meter column, per source file."""
    return profile_columns(TAXI_TRIPS.read(spark, data_dir), by=["adm_filename"])


def trip_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze trips by pickup year and month."""
    return inspection.count_trips_by_month(TAXI_TRIPS.read(spark, data_dir))


def trip_vendor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze trips with their vendor names."""
    return inspection.with_vendor_names(TAXI_TRIPS.read(spark, data_dir))


def trip_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bronze trips with their pickup and dropoff borough and zone."""
    return inspection.with_zone_names(
        TAXI_TRIPS.read(spark, data_dir), read_zones(spark, data_dir)
    )


def trip_orphan_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze trips whose pickup or dropoff location has no match in the zone lookup table."""
    return inspection.count_orphans(
        TAXI_TRIPS.read(spark, data_dir), read_zones(spark, data_dir)
    )


def trip_latest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent bronze trips."""
    return inspection.get_latest_trips(TAXI_TRIPS.read(spark, data_dir))


def trip_sorted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bronze trips to a table sorted newest first, with global row numbers, and return its contents."""
    sorted_trips = inspection.sort_trips_newest_first(TAXI_TRIPS.read(spark, data_dir))
    return Lakehouse.scratch(spark).save("bronze.trips_newest_first", sorted_trips)


def weather_celsius_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the temperatures for each reported period. Also registers ``fahrenheit_to_celsius`` for SQL."""
    register_sql_functions(spark)
    return Lakehouse.scratch(spark).save(
        weather.TEMPERATURES, read_weather_periods(spark, data_dir)
    )


def weather_snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the temperature table, delete March 2025 and restore from the backup.

    Return a daily summary of the pre-delete, post-delete, backup and restored snapshots.
    """
    lake = Lakehouse.scratch(spark)
    table = lake.table(weather.TEMPERATURES)
    backup_table = lake.table("bronze.temperatures_copy")
    table.replace(read_weather_periods(spark, data_dir))
    backup_table.replace(table.read())
    # The delete is copy-on-write: it writes new directories, so the previously committed snapshot stays readable.
    pre_delete_snapshot = table.read()
    delete_where(
        table, col("date_measure").between(date(2025, 3, 1), date(2025, 3, 31))
    )
    snapshots = {
        "deleted": table.read(),
        "earlier": pre_delete_snapshot,
        "copy": backup_table.read(),
    }
    restore_from(table, backup_table)
    snapshots["restored"] = table.read()

    combined_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("state", lit(state)) for state, df in snapshots.items()),
    )
    return combined_df.groupBy("state", "date_measure").agg(
        count("*").alias("periods"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.max("temp_max_c").alias("temp_max_c"),
    )

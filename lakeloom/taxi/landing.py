"""Read text files from the landing directory and route them to their load targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length, when

from lakeloom.sources.landing import scan_folder

ZONE_FILE = "taxi_zone_lookup.csv"
WEATHER_FOLDER = "weather_reports/"


def is_zone_list() -> Column:
    return col("relative_path") == ZONE_FILE


def is_weather_report() -> Column:
    return col("relative_path").startswith(WEATHER_FOLDER) & col(
        "relative_path"
    ).endswith(".json")


def read_text_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the CSV and JSON files in a landing directory as (relative_path, last_modified, file_text) rows."""
    files = scan_folder(spark, landing_dir, "*.{csv,json}")
    return files.select(
        "relative_path",
        "last_modified",
        col("file_bytes").cast("string").alias("file_text"),
    )


def list_files(files: DataFrame) -> DataFrame:
    """Return each text file's size, checksum, modification time and load target, if any."""
    return files.select(
        "relative_path",
        octet_length("file_text").cast("bigint").alias("size_bytes"),
        md5("file_text").alias("md5"),
        "last_modified",
        when(is_weather_report(), "weather")
        .when(is_zone_list(), "zones")
        .alias("load_target"),
    )

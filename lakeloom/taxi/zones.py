"""Load the taxi zone lookup CSV into bronze and upsert it into silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lakeloom.operators.mutations import upsert
from lakeloom.operators.ordering import first_per_key
from lakeloom.operators.quality import (
    violates_any_rule,
    get_schema_rules,
    find_violations,
)
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.landing import parse_csv
from lakeloom.sources.schema import BIGINT, INT, STRING, column, build_schema
from lakeloom.sources.tables import Lakehouse, TableSpec
from lakeloom.taxi.landing import is_zone_list

ZONE_CSV_SCHEMA = build_schema(
    locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)

BRONZE_ZONES = TableSpec(
    "bronze.taxi_zone_lookup", build_schema(*ZONE_CSV_SCHEMA, line_no=INT)
)
MALFORMED_ZONE_LINES = TableSpec(
    "quarantine.zone_lines", build_schema(line_no=INT, line=STRING)
)
REJECTED_ZONES = TableSpec("quarantine.zones")
SILVER_ZONES = TableSpec(
    "silver.taxi_zone_lookup",
    build_schema(
        column("location_id", BIGINT, required=True),
        column("borough", STRING, max_length=100),
        column("zone", STRING, max_length=100),
        column("service_zone", STRING, max_length=100),
    ),
)


def _parse_zone_lines(files_df: DataFrame) -> DataFrame:
    return parse_csv(files_df.filter(is_zone_list()), ZONE_CSV_SCHEMA)


def parse_zones(files_df: DataFrame) -> DataFrame:
    """Parse the zone lookup CSV in ``files_df`` into bronze rows, dropping malformed lines."""
    return (
        _parse_zone_lines(files_df)
        .filter("NOT is_malformed")
        .select(*BRONZE_ZONES.schema.names)
    )


def rename_to_silver_columns(zones_df: DataFrame) -> DataFrame:
    """Rename the columns of bronze or exported zones to match the silver schema."""
    return zones_df.withColumnsRenamed(
        {"locationid": "location_id", "zone_name": "zone"}
    )


def load_zone_csv(lake: Lakehouse, files_df: DataFrame) -> None:
    """Overwrite bronze with the landed zone lookup CSV and quarantine malformed lines."""
    run_concurrently(
        lake.spark,
        [
            partial(lake.table(BRONZE_ZONES).replace, parse_zones(files_df)),
            partial(
                lake.table(MALFORMED_ZONE_LINES).replace,
                _parse_zone_lines(files_df).filter("is_malformed"),
            ),
        ],
    )


def seed_zones(lake: Lakehouse, seed_df: DataFrame) -> None:
    """Seed the silver table from a zone lookup export if the table does not exist."""
    silver_table = lake.table(SILVER_ZONES)
    if not silver_table.exists():
        silver_table.replace(rename_to_silver_columns(seed_df))


def upsert_zones(lake: Lakehouse, bronze_df: DataFrame) -> None:
    """Upsert bronze zones into silver, keeping the last valid line per location ID and quarantining invalid rows."""
    zones_df = rename_to_silver_columns(bronze_df)
    rules = get_schema_rules(SILVER_ZONES.schema)
    valid_df = first_per_key(
        zones_df.filter(~violates_any_rule(rules)), ["location_id"], [desc("line_no")]
    )
    run_concurrently(
        lake.spark,
        [
            partial(
                lake.table(REJECTED_ZONES).replace, find_violations(zones_df, rules)
            ),
            partial(upsert, lake.table(SILVER_ZONES), valid_df, ["location_id"]),
        ],
    )

"""The bronze trip table: raw source rows with their source file name.

Loads and deletions have sequence numbers. The table is partitioned by load, and a deletion log records the pickup
dates affected by each deletion, so downstream jobs read only what has changed since their last run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from lakeloom.functions.times import timestamp_ntz_literal
from lakeloom.operators.mutations import delete_where
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.landing import (
    PARQUET_FILE_SCHEMA,
    FileLedger,
    iter_file_batches,
    inspect_parquet_files,
    list_folder,
    read_parquet_files,
)
from lakeloom.sources.schema import (
    BIGINT,
    DATE,
    STRING,
    create_local_dataframe,
    build_schema,
    with_descriptions,
)
from lakeloom.sources.tables import Lakehouse, ProgressMarker, Table, TableSpec
from lakeloom.taxi.inputs import METER_SCHEMA, TAXI_TRIPS

log = logging.getLogger(__name__)

FIRST_YEAR = 2025

TRIP_DESCRIPTIONS = {
    "vendorid": "Code of the company whose meter recorded the trip.",
    "tpep_pickup_datetime": "Wall-clock time at which the meter started.",
    "tpep_dropoff_datetime": "Wall-clock time at which the meter stopped.",
    "passenger_count": "How many people rode.",
    "trip_distance": "Miles travelled, as the meter measured them.",
    "ratecodeid": "Code of the tariff that applied when the trip ended.",
    "store_and_fwd_flag": "Y if the record waited in the vehicle for a connection, otherwise N.",
    "pulocationid": "Id of the zone where the trip began.",
    "dolocationid": "Id of the zone where the trip ended.",
    "payment_type": "Code of the way in which the trip was paid for.",
    "fare_amount": "Base fare for time and distance.",
    "extra": "Additional charges, such as those for night and rush hour.",
    "mta_tax": "Transit authority tax that comes with the tariff.",
    "tip_amount": "Tip paid by card; cash tips are not recorded.",
    "tolls_amount": "Sum of the bridge, tunnel and road tolls.",
    "improvement_surcharge": "Fixed levy added when the meter starts.",
    "total_amount": "Everything that the riders were billed, apart from cash tips.",
    "congestion_surcharge": "State levy on trips through the congested area.",
    "airport_fee": "Fee for a pickup at an airport.",
    "cbd_congestion_fee": "Toll for entering the central business district; absent from older files.",
}

# Writer IDs whose progress markers track the load count, the deletion count and the last load before the latest truncate.
LOADS = "loads"
DELETIONS = "deletions"
_EMPTIED = "emptied"

# Each load is subpartitioned by pickup year, so purging out-of-range years does not rewrite valid data.
_LOAD_PARTITION_MULTIPLIER = 10_000
BRONZE_TRIPS = TableSpec(
    "bronze.trip_data",
    with_descriptions(
        build_schema(*TAXI_TRIPS.schema, load_no=BIGINT), TRIP_DESCRIPTIONS
    ),
    f"load_no * {_LOAD_PARTITION_MULTIPLIER} + greatest(least(year(tpep_pickup_datetime), {_LOAD_PARTITION_MULTIPLIER - 1}), 0)",
)
DELETED_DAYS = TableSpec(
    "bronze.trip_deletions",
    build_schema(deletion_no=BIGINT, pickup_day=DATE),
    "deletion_no",
)
UNREADABLE_TRIP_FILES = TableSpec(
    "quarantine.trip_files", build_schema(adm_filename=STRING, error=STRING)
)
PURGED_TRIPS = TableSpec("quarantine.purged_trips", TAXI_TRIPS.schema)

YearFilter = Callable[[int], bool]


def _select_partitions(
    bronze: Table, after_load: int = 0, years: YearFilter | None = None
) -> list[int]:
    load_year_pairs = (
        divmod(partition, _LOAD_PARTITION_MULTIPLIER) for partition in bronze.partitions
    )
    return [
        load_no * _LOAD_PARTITION_MULTIPLIER + year
        for load_no, year in load_year_pairs
        if load_no > after_load and (years is None or years(year))
    ]


def read_bronze_trips(
    bronze: Table, after_load: int = 0, years: YearFilter | None = None
) -> DataFrame:
    """Read bronze trips in their source schema, optionally pruning partitions by load number and pickup year."""
    return bronze.read(_select_partitions(bronze, after_load, years)).drop("load_no")


def _ledger(lake: Lakehouse) -> FileLedger:
    bronze = lake.table(BRONZE_TRIPS)
    bronze.create()
    return FileLedger(
        lake,
        BRONZE_TRIPS.name,
        range(bronze.position(_EMPTIED) + 1, bronze.position(LOADS) + 1),
    )


def append_trips(
    lake: Lakehouse,
    trips: DataFrame,
    files: DataFrame | None = None,
    mark: ProgressMarker | None = None,
) -> bool:
    """Append ``trips`` as the next load and record their source ``files`` in the file ledger.

    ``files`` defaults to the file names in ``trips``. Return False if there are no files or ``mark`` is already committed.
    """
    bronze = lake.table(BRONZE_TRIPS)
    files = trips.selectExpr("adm_filename AS file_name") if files is None else files
    if bronze.reached(mark) or not _ledger(lake).enter(files):
        return False
    load_marker = bronze.next_mark(LOADS)
    load_df = trips.withColumn("load_no", lit(load_marker.position).cast(BIGINT))
    bronze.append(
        load_df,
        mark=load_marker,
        second_mark=mark,
        clustered=True,
        sizes=bronze.count_by_partition(load_df),
    )
    return True


def load_trip_files(
    lake: Lakehouse,
    landing_dir: str,
    pattern: str = r".*\.parquet",
    *,
    full: bool = False,
    files_per_load: int = 10_000,
) -> bool:
    """Ingest new trip files from the landing directory into bronze and return whether any were loaded.

    ``pattern`` must match a file's entire relative path. A directory of Spark part files is treated as a single
    source file. Schemas may differ between files. A ``full`` load truncates bronze first.
    Files that are not valid Parquet, such as incomplete uploads, are recorded in quarantine and retried on the next run.
    All new files are processed in consecutive loads of about ``files_per_load`` files each.
    """
    if full and lake.table(BRONZE_TRIPS).exists():
        _truncate_trips(lake)
    file_name = regexp_replace("relative_path", r"/part-\d+-[^/]*$", "").alias(
        "file_name"
    )
    files = list_folder(lake.spark, landing_dir).select("file_url", file_name)
    new_files = _ledger(lake).unseen(
        files.filter(col("file_name").rlike(rf"\A(?:{pattern})\z"))
    )
    new_files = stage_to_parquet(inspect_parquet_files(new_files))

    unreadable_files = (
        new_files.dropna(subset="error")
        .groupBy("file_name")
        .agg(F.min("error").alias("error"))
    )
    unreadable_count = unreadable_files.count()
    quarantine = lake.table(UNREADABLE_TRIP_FILES)
    if unreadable_count:
        log.warning(
            "%d trip files are not Parquet; see %s.",
            unreadable_count,
            UNREADABLE_TRIP_FILES.name,
        )
        new_files = stage_to_parquet(
            new_files.join(unreadable_files, "file_name", "left_anti")
        )
    if unreadable_count or quarantine.exists():
        quarantine.replace(
            unreadable_files.withColumnRenamed("file_name", "adm_filename")
        )
    any_loaded = False
    for file_batch in iter_file_batches(new_files, files_per_load):
        trips = read_parquet_files(
            lake.spark, file_batch, METER_SCHEMA
        ).withColumnRenamed("file_name", "adm_filename")
        any_loaded |= append_trips(
            lake,
            trips,
            create_local_dataframe(lake.spark, file_batch, PARQUET_FILE_SCHEMA),
        )
    return any_loaded


def load_trip_rows(lake: Lakehouse, raw_trips: DataFrame) -> bool:
    """Ingest new trips like ``load_trip_files``, but from a DataFrame that has an ``adm_filename`` column."""
    return append_trips(
        lake,
        _ledger(lake).unseen(raw_trips.withColumn("file_name", col("adm_filename"))),
    )


def _record_pending_deletion(
    lake: Lakehouse, trips_to_delete: DataFrame
) -> ProgressMarker:
    """Log the pickup dates affected by the next deletion, which is pending until bronze commits the returned marker."""
    deletion_marker = lake.table(BRONZE_TRIPS).next_mark(DELETIONS)
    affected_days = trips_to_delete.selectExpr(
        f"{deletion_marker.position} AS deletion_no",
        "date(tpep_pickup_datetime) AS pickup_day",
    )
    lake.table(DELETED_DAYS).append(
        affected_days.distinct(), replacing=[deletion_marker.position], clustered=True
    )
    return deletion_marker


def _truncate_trips(lake: Lakehouse) -> None:
    bronze = lake.table(BRONZE_TRIPS)
    deletion_marker = _record_pending_deletion(lake, bronze.read())
    truncate_marker = ProgressMarker(_EMPTIED, bronze.position(LOADS))
    bronze.append(
        bronze.read([]),
        replacing=bronze.partitions,
        mark=deletion_marker,
        second_mark=truncate_marker,
        clustered=True,
    )


def delete_trips(
    lake: Lakehouse, condition: Column, years: YearFilter | None = None
) -> int:
    """Delete trips matching ``condition``, optionally restricted to ``years``, and return the deleted row count."""
    bronze = lake.table(BRONZE_TRIPS)
    partitions = _select_partitions(bronze, years=years)
    if not partitions:
        return 0
    deletion_marker = _record_pending_deletion(
        lake, bronze.read(partitions).filter(condition)
    )
    return delete_where(bronze, condition, partitions, deletion_marker)


def is_picked_up_before(year: int) -> Column:
    """Return a predicate for pickups before ``year``. Unlike ``year(...)``, it is pushed down to the Parquet scan."""
    return col("tpep_pickup_datetime") < timestamp_ntz_literal(datetime(year, 1, 1))


def purge_early_trips(lake: Lakehouse, first_year: int = FIRST_YEAR) -> int:
    """Quarantine and then delete trips picked up before ``first_year``, and return the deleted row count.

    These dates come from meters with an incorrect clock. Trips with a null pickup time are retained.
    """
    bronze = lake.table(BRONZE_TRIPS)
    purge_condition = is_picked_up_before(first_year)

    def is_before_first_year(year: int) -> bool:
        return year < first_year

    trips_to_purge = read_bronze_trips(bronze, years=is_before_first_year).filter(
        purge_condition
    )
    lake.table(PURGED_TRIPS).append(
        trips_to_purge,
        mark=ProgressMarker(f"before_{first_year}", bronze.position(LOADS)),
    )
    deleted_count = delete_trips(lake, purge_condition, is_before_first_year)
    log.info("Purged %d trips picked up before %d.", deleted_count, first_year)
    return deleted_count

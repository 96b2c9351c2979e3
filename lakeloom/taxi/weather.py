"""Ingest JSON weather reports and transform them into one row of Celsius temperatures per day."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    try_variant_get,
)
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.times import parse_date_prefix, utc_now, timestamp_ntz_literal
from lakeloom.functions.values import (
    fahrenheit_to_celsius,
    try_parse_number,
    with_parsed_json,
)
from lakeloom.operators.joins import anti_join
from lakeloom.operators.mutations import insert_missing, upsert, upsert_first
from lakeloom.operators.ordering import first_per_key
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.sizing import spread
from lakeloom.plans.staging import cached
from lakeloom.sources.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    VARIANT,
    column,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.streaming.maintenance import start_maintenance_stream
from lakeloom.taxi.landing import is_weather_report

BRONZE_WEATHER = TableSpec(
    "bronze.weather_reports",
    build_schema(
        json_data=VARIANT,
        adm_filename=STRING,
        adm_load_timestamp=TIMESTAMP,
        load_no=BIGINT,
    ),
    "load_no",
)
TEMPERATURES = TableSpec("bronze.temperatures")
REJECTED_REPORTS = TableSpec(
    "quarantine.weather_reports", build_schema(adm_filename=STRING, file_text=STRING)
)
UNDATED_PERIODS = TableSpec("quarantine.weather_periods")
SILVER_WEATHER = TableSpec(
    "silver.weather_data",
    build_schema(
        column("date_measure", DATE, required=True),
        temp_avg_c=DOUBLE,
        temp_min_c=DOUBLE,
        temp_max_c=DOUBLE,
        adm_source_filename=STRING,
        adm_loaded_at=TIMESTAMP,
    ),
)

_LOADS = "loads"
_MEASURES = ("avg", "min", "max")


def _array_at(path: str) -> Column:
    return try_variant_get("json_data", path, "array<variant>")


def _periods() -> Column:
    """Extract a report's daily summaries. Responses after the first are ignored."""
    return _array_at("$.response[0].periods")


def _filter_report_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(is_weather_report()).select(
        col("relative_path").alias("adm_filename"), "file_text"
    )


def _parse(report_files_df: DataFrame) -> DataFrame:
    return with_parsed_json(spread(report_files_df), "json_data", "file_text")


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Parse the weather reports in ``files_df`` into adm_filename, file_text and json_data (null if invalid)."""
    return _parse(_filter_report_files(files_df))


def load_reports(
    lake: Lakehouse, files_df: DataFrame, now: datetime | None = None
) -> None:
    """Append each new report to bronze as one row and quarantine invalid JSON. Already processed files are skipped."""
    bronze_table = lake.table(BRONZE_WEATHER)
    quarantine_table = lake.table(REJECTED_REPORTS)
    new_files_df = _filter_report_files(files_df)
    for table in (bronze_table, quarantine_table):
        if table.exists():
            new_files_df = anti_join(new_files_df, table.read(), ["adm_filename"])
    load_mark = bronze_table.next_mark(_LOADS)
    lineage_cols = {
        "adm_load_timestamp": timestamp_ntz_literal(now or utc_now()),
        "load_no": lit(load_mark.position),
    }
    with cached(_parse(new_files_df).withColumns(lineage_cols)) as reports_df:
        run_concurrently(
            lake.spark,
            [
                partial(
                    bronze_table.append,
                    reports_df.filter("json_data IS NOT NULL"),
                    mark=load_mark,
                    clustered=True,
                ),
                partial(
                    quarantine_table.append, reports_df.filter("json_data IS NULL")
                ),
            ],
        )


def get_load_statuses(lake: Lakehouse) -> DataFrame:
    """Return each report file's status (loaded or rejected), with response and period counts for loaded files."""
    loaded_df = lake.read(BRONZE_WEATHER).select(
        "adm_filename",
        lit("loaded").alias("status"),
        coalesce(array_size(_array_at("$.response")), lit(0)).alias("responses"),
        coalesce(array_size(_periods()), lit(0)).alias("periods"),
        "adm_load_timestamp",
    )
    rejected_df = lake.read(REJECTED_REPORTS).select(
        "adm_filename", lit("rejected").alias("status")
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def flatten_periods(reports_df: DataFrame) -> DataFrame:
    """Explode reports into one row per period, with a nullable date and temperatures in Fahrenheit and Celsius."""
    periods_df = reports_df.select(
        "adm_filename", posexplode(_periods()).alias("period_no", "period")
    )

    def get_temperature_field(name: str) -> Column:
        return try_variant_get("period", f"$.temp.{name}", "string")

    fahrenheit_df = periods_df.select(
        "adm_filename",
        "period_no",
        parse_date_prefix(get_temperature_field("minDateTimeISO")).alias(
            "date_measure"
        ),
        *(
            try_parse_number(get_temperature_field(f"{measure}F")).alias(
                f"temp_{measure}_f"
            )
            for measure in _MEASURES
        ),
    )
    return fahrenheit_df.withColumns(
        {f"temp_{m}_c": fahrenheit_to_celsius(f"temp_{m}_f") for m in _MEASURES}
    )


def get_daily_weather(periods: DataFrame) -> DataFrame:
    """Deduplicate to one row per date. Reports can conflict, so keep the last by filename, then by period number."""
    dated_df = periods.filter("date_measure IS NOT NULL")
    deduplicated_df = first_per_key(
        dated_df, ["date_measure"], [desc("adm_filename"), desc("period_no")]
    )
    celsius_cols = (f"temp_{measure}_c" for measure in _MEASURES)
    return deduplicated_df.select(
        "date_measure", *celsius_cols, col("adm_filename").alias("adm_source_filename")
    )


def _quarantine_undated(
    lake: Lakehouse, periods: DataFrame, mark: ProgressMarker | None
) -> None:
    undated_df = periods.filter("date_measure IS NULL")
    insert_missing(
        lake.table(UNDATED_PERIODS),
        undated_df,
        ["adm_filename", "period_no"],
        mark=mark,
    )


def merge_weather(
    lake: Lakehouse,
    reports_df: DataFrame,
    now: datetime | None = None,
    mark: ProgressMarker | None = None,
) -> None:
    """Upsert daily weather from ``reports_df`` into silver, overwriting matched dates. ``now`` is the load time."""
    with cached(flatten_periods(reports_df)) as periods_df:
        daily_df = get_daily_weather(periods_df).withColumn(
            "adm_loaded_at", timestamp_ntz_literal(now or utc_now())
        )
        _quarantine_undated(lake, periods_df, mark)
        upsert(lake.table(SILVER_WEATHER), daily_df, ["date_measure"], mark)


def merge_new_reports(lake: Lakehouse, now: datetime | None = None) -> None:
    """Merge unprocessed bronze loads into silver."""
    bronze_table = lake.table(BRONZE_WEATHER)
    last_merged_load = lake.table(SILVER_WEATHER).position(_LOADS)
    latest_load = bronze_table.position(_LOADS)
    merge_weather(
        lake,
        bronze_table.read(range(last_merged_load + 1, latest_load + 1)),
        now,
        ProgressMarker(_LOADS, latest_load),
    )


def stream_weather_to_silver(
    lake: Lakehouse, files_df: DataFrame, *, once: bool = False
) -> StreamingQuery:
    """Stream landed files into silver, keeping each date's last report by filename regardless of arrival order."""
    silver_table = lake.table(SILVER_WEATHER)
    silver_table.create()

    def upsert_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        with cached(parse_reports(batch_df)) as reports_df:
            periods_df = flatten_periods(reports_df)
            daily_df = get_daily_weather(periods_df).withColumn(
                "adm_loaded_at", timestamp_ntz_literal(utc_now())
            )
            run_concurrently(
                lake.spark,
                [
                    partial(
                        lake.table(REJECTED_REPORTS).append,
                        reports_df.filter("json_data IS NULL"),
                        mark=mark,
                    ),
                    partial(_quarantine_undated, lake, periods_df, mark),
                    partial(
                        upsert_first,
                        silver_table,
                        daily_df,
                        ["date_measure"],
                        [desc("adm_source_filename")],
                        mark,
                    ),
                ],
            )

    return start_maintenance_stream(
        silver_table, "weather_reports", files_df, upsert_batch, once=once
    )

"""Tests for the taxi jobs: file ingestion, incremental runs and recovery from interruptions."""

import bisect
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lakeloom.sources.tables import Lakehouse
from lakeloom.taxi import (
    bronze,
    dimensions,
    gold,
    silver,
    streams,
    warehouse,
    weather,
    zones,
)
from lakeloom.taxi.inputs import LANDING_FILES, METER_SCHEMA, TAXI_TRIPS, TAXI_ZONES
from lakeloom.taxi.queries import bronze as bronze_queries
from lakeloom.taxi.queries import expected_sql, reports
from lakeloom.taxi.queries.gold import gold_dimension_key_merge
from lakeloom.taxi.queries.raw import read_zones
from lakeloom.taxi.trips import clean_trips, get_valid_trips
from tests.odd_tables import LANDED_FILES, TRIPS, ZONE_CSV, ZONES
from tests.rows import at, period, trip, weather_report
from tests.support import (
    assert_matches_sql,
    assert_rows,
    row_multiset,
    append_raw_file,
    list_paths_recursive,
    make_df,
    run_sql,
    settings,
    stopped_before_publishing,
)


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def write_trip_file(folder, name, *rows):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(METER_SCHEMA.names, row)) for row in rows]),
        folder / name,
    )


def write_text_file(folder, name, text):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_matching_files_are_loaded_exactly_once_despite_interruption(lake, tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_trip_file(landing_dir, "a.parquet", trip(), trip())
    write_trip_file(landing_dir, "a.parquet.tmp", trip())
    write_trip_file(landing_dir, "b.PARQUET", trip())
    assert bronze.load_trip_files(lake, str(landing_dir))
    write_trip_file(landing_dir, "re sent/100% c+d.parquet", trip())
    with stopped_before_publishing(bronze.BRONZE_TRIPS.name):
        bronze.load_trip_files(lake, str(landing_dir))
    write_trip_file(landing_dir, "e[1].parquet", trip())
    assert bronze.load_trip_files(lake, str(landing_dir))
    assert not bronze.load_trip_files(lake, str(landing_dir))

    expected = Counter(
        {("a.parquet",): 2, ("re sent/100% c+d.parquet",): 1, ("e[1].parquet",): 1}
    )
    assert row_multiset(lake.read(bronze.BRONZE_TRIPS), "adm_filename") == expected
    assert bronze.load_trip_files(lake, str(landing_dir), full=True, files_per_load=2)
    assert row_multiset(lake.read(bronze.BRONZE_TRIPS), "adm_filename") == expected
    assert row_multiset(lake.read(bronze.BRONZE_TRIPS), "load_no") == {(3,): 3, (4,): 1}


def test_corrupt_file_is_quarantined_until_redelivered_intact(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    write_trip_file(landing_dir, "a.parquet", trip())
    # Simulate a truncated upload.
    write_text_file(landing_dir, "b.parquet", "PAR1 and then nothing")
    assert bronze.load_trip_files(lake, str(landing_dir))
    assert_rows(
        lake.read(bronze.UNREADABLE_TRIP_FILES).select("adm_filename"), ("b.parquet",)
    )
    write_trip_file(landing_dir, "b.parquet", trip())
    assert bronze.load_trip_files(lake, str(landing_dir))
    assert_rows(
        lake.read(bronze.BRONZE_TRIPS).select("adm_filename"),
        ("a.parquet",),
        ("b.parquet",),
    )
    assert lake.read(bronze.UNREADABLE_TRIP_FILES).isEmpty()


def test_different_file_schemas_are_normalized_to_bronze_schema(lake, tmp_path):
    pickup_time = at("2025-03-09 02:30:00.000001")
    columns_by_file = {
        "old": {
            "TPEP_pickup_datetime": [1741487400000001],
            "passenger_count": [2.5],
            "Airport_fee": [1],
            "spare": [0],
        },
        "zoned": {
            "tpep_pickup_datetime": pa.array([pickup_time], pa.timestamp("us", "UTC")),
            "passenger_count": ["4"],
        },
        "new": {
            "tpep_pickup_datetime": [pickup_time],
            "passenger_count": [float("nan")],
            "airport_fee": [1.75],
        },
    }
    (tmp_path / "landing").mkdir()
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), tmp_path / "landing" / f"{name}.parquet")
    bronze.load_trip_files(lake, str(tmp_path / "landing"))
    bronze_df = lake.read(bronze.BRONZE_TRIPS).select(
        "tpep_pickup_datetime", "passenger_count", "airport_fee", "vendorid"
    )
    assert_rows(
        bronze_df,
        (pickup_time, 3, 1.0, None),
        (pickup_time, 4, None, None),
        (pickup_time, None, 1.75, None),
    )


def test_resumed_warehouse_build_matches_uninterrupted_build_and_loads_new_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_trip_file(landing_dir, "first.parquet", *TRIPS)
    for path, _, text in LANDED_FILES:
        write_text_file(landing_dir, path, text)
    specs = [
        *(
            bronze.BRONZE_TRIPS,
            bronze.PURGED_TRIPS,
            zones.BRONZE_ZONES,
            zones.REJECTED_ZONES,
        ),
        *(weather.REJECTED_REPORTS, weather.UNDATED_PERIODS, weather.SILVER_WEATHER),
        *(
            silver.SILVER_TRIPS,
            zones.SILVER_ZONES,
            gold.FACT_TRIP,
            warehouse.COUNT_RECONCILIATION,
        ),
    ]

    def build_lake(name):
        warehouse.build_warehouse(
            spark, str(landing_dir), str(tmp_path / name), at("2026-01-01")
        )
        return Lakehouse(spark, str(tmp_path / name))

    for spec in (weather.REJECTED_REPORTS, gold.FACT_TRIP):
        with stopped_before_publishing(spec.name):
            build_lake("stopped")
    baseline_lake = build_lake("straight")
    resumed_lake = build_lake("stopped")
    for spec in specs:
        assert (
            row_multiset(resumed_lake.read(spec))
            == row_multiset(baseline_lake.read(spec))
            != Counter()
        ), spec.name

    write_trip_file(landing_dir, "second.parquet", trip(), trip("2025-08-08 08:08"))
    write_text_file(
        landing_dir,
        "weather_reports/0 late.json",
        weather_report("", period("2025-03-04", 212))[2],
    )
    updated_lake = build_lake("stopped")
    assert (
        updated_lake.read(gold.FACT_TRIP).count()
        == baseline_lake.read(gold.FACT_TRIP).count() + 1
    )
    assert (
        updated_lake.read(weather.SILVER_WEATHER)
        .filter("date_measure = '2025-03-04'")
        .first()
        .temp_avg_c
        == 100
    )
    assert gold.run_gold_tests(updated_lake).filter("status = 'pass'").count() == 22


def test_invalid_zone_rows_are_quarantined_with_reasons(spark, lake):
    zones.load_zone_csv(
        lake,
        make_df(spark, LANDING_FILES.schema, ("taxi_zone_lookup.csv", None, ZONE_CSV)),
    )
    zones.upsert_zones(lake, lake.read(zones.BRONZE_ZONES))
    malformed_lines = [
        ("tbd,not,a,number",),
        ("1.5,not,an,integer",),
        ("10,too,few",),
        ("11,one,too,many,",),
    ]
    assert_rows(lake.read(zones.MALFORMED_ZONE_LINES).select("line"), *malformed_lines)
    rejected_df = lake.read(zones.REJECTED_ZONES).select("location_id", "broken_rules")
    assert_rows(rejected_df, (3, "zone:max_length_100"), (None, "location_id:not_null"))


def test_quarantine_counts_valid_and_rejected_trips(spark, lake):
    trips_df = make_df(
        spark, TAXI_TRIPS.schema, trip(), trip(seconds=0), trip(fare_amount=None)
    )
    assert silver.quarantine_rejected_trips(lake, trips_df) == (3, 1, 2)


def test_gold_refresh_merges_all_dimensions_before_loading_facts(spark, lake):
    zones_df = zones.rename_to_silver_columns(make_df(spark, TAXI_ZONES.schema, *ZONES))
    trips_df = get_valid_trips(make_df(spark, TAXI_TRIPS.schema, *TRIPS))
    with stopped_before_publishing(dimensions.DIM_VENDOR.table.name):
        gold.refresh_gold(lake, trips_df, zones_df)
    assert not lake.table(gold.FACT_TRIP).exists()
    rate_codes = row_multiset(lake.read(dimensions.DIM_RATE_CODE.table))
    gold.refresh_gold(lake, trips_df, zones_df)
    assert row_multiset(lake.read(dimensions.DIM_RATE_CODE.table)) == rate_codes
    assert (
        len(list(Path(lake.table(dimensions.DIM_DATE.table).path).glob("data/*"))) == 1
    )
    assert lake.read(gold.FACT_TRIP).count() == trips_df.count()


def test_refresh_after_rebuild_does_not_reuse_surrogate_keys(spark, lake):
    zones_df = zones.rename_to_silver_columns(make_df(spark, TAXI_ZONES.schema, *ZONES))
    gold.rebuild_gold(
        lake, get_valid_trips(make_df(spark, TAXI_TRIPS.schema, trip())), zones_df
    )
    gold.merge_changing_dimensions(
        lake,
        get_valid_trips(make_df(spark, TAXI_TRIPS.schema, trip(vendorid=2))),
        zones_df,
    )
    assert_rows(
        lake.read(dimensions.DIM_VENDOR.table).drop("vendor_name"),
        (-1, -1),
        (1, 1),
        (5, 2),
    )


def test_surrogate_keys_are_unique_increasing_and_stable(spark, data_dir):
    members = gold_dimension_key_merge(spark, data_dir).collect()
    assert [m.surrogate_key for m in members if m.natural_id == -1] == [-1] * 4
    initial_keys, new_keys = (
        [
            m.surrogate_key
            for m in members
            if m.natural_id != -1 and m.first_refresh == n
        ]
        for n in (1, 2)
    )
    assert sorted(initial_keys) + sorted(new_keys) == list(range(1, len(members) - 3))
    assert all(
        m.earlier_key == m.surrogate_key for m in members if m.first_refresh == 1
    )


@pytest.mark.parametrize(
    ("job", "spec", "sql"),
    [
        (streams.maintain_clean_trips, streams.CLEAN_TRIPS, expected_sql.CLEAN_TRIPS),
        (streams.ingest_trips, streams.FILE_LEDGER, expected_sql.FILE_LEDGER),
        (
            streams.maintain_hourly_demand,
            streams.HOURLY_DEMAND,
            expected_sql.HOURLY_DEMAND,
        ),
    ],
    ids=["clean", "ingest", "hourly"],
)
def test_trip_streams_match_full_rebuild_despite_late_data_and_interruption(
    spark, lake, tmp_path, job, spec, sql
):
    raw_dir = append_raw_file(tmp_path, TAXI_ZONES, *ZONES)
    extra_args = (
        [read_zones(spark, raw_dir)] if job is streams.maintain_hourly_demand else []
    )

    def append_and_run(*rows):
        append_raw_file(tmp_path, TAXI_TRIPS, *rows)
        job(lake, TAXI_TRIPS.stream(spark, raw_dir), *extra_args, once=True)

    append_and_run(*TRIPS[3::2])
    with stopped_before_publishing(spec.name):
        append_and_run(*TRIPS[2::2])
    append_and_run(*TRIPS[:2])
    assert_matches_sql(lake.read(spec), raw_dir, sql)
    if job is streams.ingest_trips:
        assert row_multiset(
            bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS))
        ) == Counter(TRIPS)


def test_clean_table_tracks_bronze_and_rewrites_only_affected_partitions(spark, lake):
    clean_table = lake.table(streams.CLEAN_TRIPS)

    def load_trips(filename, *pickups):
        trips_df = make_df(
            spark,
            TAXI_TRIPS.schema,
            *(trip(pickup, adm_filename=filename) for pickup in pickups),
        )
        bronze.load_trip_rows(lake, trips_df)

    def sync_and_get_rewritten_partitions():
        files_before = (
            set(clean_table.read().inputFiles()) if clean_table.exists() else set()
        )
        streams.follow_bronze(lake, once=True)
        assert row_multiset(clean_table.read()) == row_multiset(
            clean_trips(bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS)))
        )
        return {
            re.search(r"partition=(\d+)", file)[1]
            for file in files_before - set(clean_table.read().inputFiles())
        }

    load_trips("b", "2009-01-01", "2025-02-03", "2025-02-04", "2025-02-05")
    assert sync_and_get_rewritten_partitions() == set()
    bronze.purge_early_trips(lake)
    with stopped_before_publishing(bronze.BRONZE_TRIPS.name):
        load_trips("unfinished", "2025-07-07")
    assert sync_and_get_rewritten_partitions() == {"20090101"}
    load_trips("a", "2025-02-03", "2025-02-04 09:00", "2025-02-06")
    load_trips("c", "2025-02-05")
    assert sync_and_get_rewritten_partitions() == {"20250203"}
    bronze.delete_trips(lake, col("adm_filename") == "a")
    with stopped_before_publishing(streams.CLEAN_TRIPS.name):
        streams.follow_bronze(lake, once=True)
    assert sync_and_get_rewritten_partitions() == {"20250203", "20250204", "20250206"}
    paths_before = list_paths_recursive(lake.root)
    assert (
        sync_and_get_rewritten_partitions() == set()
        and list_paths_recursive(lake.root) == paths_before
    )


@pytest.mark.parametrize("source", ["landed files", "stored bronze"])
def test_stream_populates_clean_table_without_waiting_for_trigger_interval(
    spark, lake, tmp_path, source
):
    raw_dir = append_raw_file(tmp_path, TAXI_TRIPS, trip(), trip())
    if source == "stored bronze":
        bronze.load_trip_rows(lake, TAXI_TRIPS.read(spark, raw_dir))
        query = streams.follow_bronze(lake, timedelta(hours=1))
    else:
        query = streams.maintain_clean_trips(
            lake, TAXI_TRIPS.stream(spark, raw_dir), timedelta(hours=1)
        )
    try:
        for _ in range(300):
            if query.lastProgress or query.awaitTermination(0.2):
                break
    finally:
        query.stop()
    assert lake.read(streams.CLEAN_TRIPS).count() == 1


def test_late_report_with_earlier_filename_does_not_take_precedence(
    spark, lake, tmp_path
):
    for rows in ([LANDED_FILES[2]], LANDED_FILES[3:]):
        raw_dir = append_raw_file(tmp_path, LANDING_FILES, *rows)
        weather.stream_weather_to_silver(
            lake, LANDING_FILES.stream(spark, raw_dir), once=True
        )
    assert_matches_sql(
        lake.read(weather.SILVER_WEATHER).drop("adm_loaded_at"),
        raw_dir,
        expected_sql.DAILY_WEATHER,
    )
    assert lake.read(weather.REJECTED_REPORTS).count() == 3
    assert lake.read(weather.UNDATED_PERIODS).count() == 6


def test_loads_valid_json_reports_and_rejects_invalid_ones(spark, lake):
    valid_json = ['{"a":1,"a":2,"response":[]}', " null ", "[1,\n2]"]
    # Synthetic payloads with trailing content after the JSON document, or no document at all.
    invalid_json = [
        '{"response":[]},1]',
        '{"response":[]},0]',
        "{} {}",
        "1,2",
        '1,"',
        "",
    ]
    files = [
        (f"weather_reports/{i}.json", None, text)
        for i, text in enumerate(valid_json + invalid_json)
    ]
    weather.load_reports(lake, make_df(spark, LANDING_FILES.schema, *files))
    statuses = [row.status for row in sorted(weather.get_load_statuses(lake).collect())]
    assert statuses == ["loaded"] * len(valid_json) + ["rejected"] * len(invalid_json)


def test_fahrenheit_to_celsius_is_callable_from_sql(spark, small_data_dir):
    weather_df = bronze_queries.weather_celsius_table(spark, small_data_dir)
    assert weather_df.filter(
        "NOT fahrenheit_to_celsius(temp_avg_f) <=> temp_avg_c"
    ).isEmpty()


def test_sorted_table_is_globally_ordered_across_files(spark, data_dir):
    files = sorted(bronze_queries.trip_sorted_table(spark, data_dir).inputFiles())
    positions = [
        value
        for file in files
        for value in pq.read_table(urlparse(file).path)["position"].to_pylist()
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    sql = f"""SELECT pickup_location_sk AS zone, list_sort(list(trip_duration_minutes)) AS duration,
        list_sort(list(total_amount)) AS total FROM ({expected_sql.TRIP_FACT}) GROUP BY zone"""
    values_by_zone = {row["zone"]: row for row in run_sql(tables, sql).to_pylist()}
    estimates = reports.trip_duration_percentiles_approx(spark, tables).collect()
    assert {row.location_id for row in estimates} == set(values_by_zone)
    for row in estimates:
        for column in (
            "duration_p50",
            "duration_p90",
            "duration_p99",
            "total_p50",
            "total_p99",
        ):
            measure, percentile = column.split("_p")
            values = values_by_zone[row.location_id][measure]
            target_rank = int(percentile) / 100 * row.trips
            tolerance = 0.005 * row.trips + 1
            min_rank = bisect.bisect_left(values, row[column]) + 1
            max_rank = bisect.bisect_right(values, row[column])
            assert (
                len(values) == row.trips
                and min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_approx_distinct_counts_per_file_are_within_tolerance(spark, tables):
    sql = "SELECT adm_filename AS file, count(DISTINCT COLUMNS(*)) FROM taxi_trips GROUP BY file"
    exact_counts = {row["file"]: row for row in run_sql(tables, sql).to_pylist()}
    profile = bronze_queries.trip_column_profile_approx(spark, tables).collect()
    assert len(profile) == 20 * len(exact_counts)
    for row in profile:
        assert row.distinct_estimate == pytest.approx(
            exact_counts[row.adm_filename][row.column_name], rel=0.03, abs=1
        )


TRIPS_WITH_DATE_OUTLIERS = [
    *[trip()] * 30,
    *[trip("2026-01-02 10:00")] * 10,
    trip("2009-01-01 00:00"),
    trip(None),
]


@pytest.fixture
def sorted_bronze_rows(spark):
    """Record how many rows the tasks of each bronze write must sort, and therefore buffer."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_sort = dataframe_cls.sortWithinPartitions

    def count_and_sort(df, *sort_cols):
        if {"load_no", "tpep_pickup_datetime"} <= set(df.columns):
            row_counts.append(df.count())
        return original_sort(df, *sort_cols)

    with mock.patch.object(dataframe_cls, "sortWithinPartitions", count_and_sort):
        yield row_counts


def test_load_and_purge_sorts_only_trips_from_outlier_years(
    spark, tmp_path, sorted_bronze_rows
):
    raw_dir = append_raw_file(tmp_path, TAXI_TRIPS, *TRIPS_WITH_DATE_OUTLIERS)
    assert_matches_sql(
        bronze_queries.bronze_trip_purge(spark, raw_dir),
        raw_dir,
        expected_sql.TRIPS_AFTER_PURGE,
    )
    assert sum(sorted_bronze_rows) == 2


def test_streaming_ingest_sorts_only_trips_from_outlier_years(
    spark, lake, tmp_path, sorted_bronze_rows
):
    raw_dir = append_raw_file(tmp_path, TAXI_TRIPS, *TRIPS_WITH_DATE_OUTLIERS)
    streams.ingest_trips(lake, TAXI_TRIPS.stream(spark, raw_dir), once=True)
    assert_rows(
        bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS)),
        *TRIPS_WITH_DATE_OUTLIERS,
    )
    assert sum(sorted_bronze_rows) == 2


def test_warehouse_load_sorts_only_bronze_trips_from_outlier_years(
    lake, tmp_path, sorted_bronze_rows
):
    append_raw_file(tmp_path, LANDING_FILES, *LANDED_FILES)
    append_raw_file(tmp_path, TAXI_ZONES, *ZONES)
    warehouse.load_silver(
        lake, append_raw_file(tmp_path, TAXI_TRIPS, *TRIPS_WITH_DATE_OUTLIERS)
    )
    assert lake.read(silver.SILVER_TRIPS).count() == 40
    assert sum(sorted_bronze_rows) == 2


def test_file_load_sorts_only_trips_from_outlier_years(
    lake, tmp_path, sorted_bronze_rows
):
    write_trip_file(tmp_path / "landing", trip()[-1], *TRIPS_WITH_DATE_OUTLIERS)
    assert bronze.load_trip_files(lake, str(tmp_path / "landing"))
    assert_rows(
        bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS)),
        *TRIPS_WITH_DATE_OUTLIERS,
    )
    assert sum(sorted_bronze_rows) == 2


MULTI_YEAR_TRIPS = [trip(f"{2025 + i % 12}-02-03 10:00", 60 + i) for i in range(1200)]


@pytest.fixture
def bronze_rows_sorted_by_task(spark):
    """Record how many rows each bronze write task sorts, with thresholds lowered so 1,000 rows is a large input."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_sort = dataframe_cls.sortWithinPartitions

    def count_and_sort(df, *sort_cols):
        if {"load_no", "tpep_pickup_datetime"} <= set(df.columns):
            row_counts.extend(
                Counter(
                    row[0] for row in df.select(spark_partition_id(), "*").collect()
                ).values()
            )
        return original_sort(df, *sort_cols)

    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with (
        settings(spark, {f"spark.sql.adaptive.{key}": "1k" for key in size_keys}),
        mock.patch(
            "lakeloom.sources.tables._MOST_ROWS_SORTED_IN_PLACE", 100, create=True
        ),
        mock.patch.object(dataframe_cls, "sortWithinPartitions", count_and_sort),
    ):
        yield row_counts


def test_multi_year_streaming_ingest_distributes_sort_across_tasks(
    spark, lake, tmp_path, bronze_rows_sorted_by_task
):
    raw_dir = append_raw_file(tmp_path, TAXI_TRIPS, *MULTI_YEAR_TRIPS)
    streams.ingest_trips(lake, TAXI_TRIPS.stream(spark, raw_dir), once=True)
    assert_rows(
        bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS)), *MULTI_YEAR_TRIPS
    )
    assert max(bronze_rows_sorted_by_task) < 400


def test_multi_year_warehouse_load_distributes_sort_across_tasks(
    lake, tmp_path, bronze_rows_sorted_by_task
):
    append_raw_file(tmp_path, LANDING_FILES, *LANDED_FILES)
    append_raw_file(tmp_path, TAXI_ZONES, *ZONES)
    warehouse.load_silver(
        lake, append_raw_file(tmp_path, TAXI_TRIPS, *MULTI_YEAR_TRIPS)
    )
    assert lake.read(silver.SILVER_TRIPS).count() == len(MULTI_YEAR_TRIPS)
    assert max(bronze_rows_sorted_by_task) < 400


def test_multi_year_file_load_distributes_sort_across_tasks(
    lake, tmp_path, bronze_rows_sorted_by_task
):
    write_trip_file(tmp_path / "landing", trip()[-1], *MULTI_YEAR_TRIPS)
    assert bronze.load_trip_files(lake, str(tmp_path / "landing"))
    assert_rows(
        bronze.read_bronze_trips(lake.table(bronze.BRONZE_TRIPS)), *MULTI_YEAR_TRIPS
    )
    assert max(bronze_rows_sorted_by_task) < 400

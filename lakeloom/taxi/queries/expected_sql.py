"""Expected results of the taxi queries, implemented independently as DuckDB SQL over the raw tables.

Non-deterministic columns, such as load timestamps, are excluded.
"""

_IS_VALID = """coalesce(tpep_dropoff_datetime > tpep_pickup_datetime
    AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0, false)"""
_TRIP_KEY = (
    "pickup_datetime, dropoff_datetime, vendor_id, pu_location_id, do_location_id"
)
_MINUTES = """date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))"""
_RENAMED_COLUMNS = """* RENAME (vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, ratecodeid AS rate_code_id, pulocationid AS pu_location_id,
    dolocationid AS do_location_id, adm_filename AS adm_source_filename)"""
_VALID_TRIPS = f"(SELECT {_RENAMED_COLUMNS} FROM taxi_trips WHERE {_IS_VALID})"
_DAYS = "(SELECT DATE '2025-01-01' + i::INT AS full_date FROM range(365) days(i))"
_IS_REPORT = "starts_with(relative_path, 'weather_reports/') AND ends_with(relative_path, '.json')"


def _location_key_sql(location_col: str) -> str:
    return f"CASE WHEN {location_col} IN (SELECT locationid FROM taxi_zones) THEN {location_col} ELSE -1 END"


def _borough_sql(alias: str) -> str:
    return f"CASE WHEN {alias}.locationid <> -1 THEN {alias}.borough ELSE 'Unknown' END"


def _date_key_sql(timestamp_col: str) -> str:
    return f"CASE WHEN year({timestamp_col}) = 2025 THEN strftime({timestamp_col}, '%Y%m%d')::INT ELSE -1 END"


def _time_period_sql(hour_expr: str) -> str:
    return f"""CASE WHEN {hour_expr} < 6 OR {hour_expr} > 20 THEN 'Night' WHEN {hour_expr} < 12 THEN 'Morning'
        WHEN {hour_expr} < 17 THEN 'Afternoon' ELSE 'Evening' END"""


def _payment_desc_sql(code_col: str) -> str:
    return f"""coalesce(MAP {{-1: 'Unknown', 0: 'Voided Trip', 1: 'Credit Card', 2: 'Cash', 3: 'No Charge',
        4: 'Dispute', 5: 'Unknown'}}[coalesce({code_col}, -1)], 'Other')"""


def _trips_by_code_sql(code_col: str) -> str:
    return f"""(SELECT code, sum(n)::BIGINT AS trips
        FROM (SELECT coalesce({code_col}, -1) AS code, 1 AS n FROM {_VALID_TRIPS} UNION ALL SELECT -1, 0) GROUP BY code)"""


def _temperature_sql(field: str) -> str:
    value_expr = f"try_cast(json_extract_string(period, '$.temp.{field}') AS DOUBLE)"
    return f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END"


FILE_LISTING = f"""
SELECT relative_path, strlen(file_text) AS size_bytes, md5(file_text) AS md5, last_modified,
    CASE WHEN {_IS_REPORT} THEN 'weather' WHEN relative_path = 'taxi_zone_lookup.csv' THEN 'zones' END AS load_target
FROM landing_files
"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_ZONE_LINES = rf"""(
    WITH lines AS (
        SELECT unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (SELECT string_split_regex(file_text, '\r?\n') AS texts
              FROM landing_files WHERE relative_path = 'taxi_zone_lookup.csv')),
    fields AS (
        SELECT line_no, [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                         FOR f IN [raw.a, raw.b, raw.c, raw.d]] AS v
        FROM (SELECT line_no, regexp_extract(line, '^{",".join([_CSV_FIELD] * 4)}$', ['a', 'b', 'c', 'd']) AS raw
              FROM lines WHERE line_no > 1 AND regexp_full_match(line, '{",".join([_CSV_FIELD] * 4)}')))
    SELECT try_cast(v[1] AS BIGINT) AS locationid, v[2] AS borough, v[3] AS zone, v[4] AS service_zone, line_no
    FROM fields WHERE v[1] IS NULL OR regexp_full_match(v[1], '[+-]?[0-9]+'))"""

BRONZE_ZONES = f"SELECT * EXCLUDE (line_no) FROM {_ZONE_LINES}"

SILVER_ZONES = f"""
SELECT locationid AS location_id, borough, zone, service_zone
FROM (SELECT * FROM {_ZONE_LINES}
      WHERE locationid IS NOT NULL AND greatest(0, length(borough), length(zone), length(service_zone)) <= 100
      UNION ALL SELECT *, 0 FROM taxi_zones)
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
"""

_REPORTS = f"""(SELECT relative_path, last_modified, CASE WHEN json_valid(file_text) THEN file_text END AS document
    FROM landing_files WHERE {_IS_REPORT})"""

WEATHER_LOAD_OUTCOMES = f"""
SELECT relative_path AS adm_filename, CASE WHEN document IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
    CASE WHEN document IS NOT NULL THEN coalesce(json_array_length(document, '$.response'), 0) END::INT AS responses,
    CASE WHEN document IS NOT NULL THEN coalesce(json_array_length(document, '$.response[0].periods'), 0) END::INT
        AS periods
FROM {_REPORTS}
"""

_PERIODS = f"""(
    SELECT relative_path AS adm_filename, last_modified, period_no,
        try_strptime(left(json_extract_string(period, '$.temp.minDateTimeISO'), 10), '%Y-%m-%d')::DATE AS date_measure,
        {_temperature_sql("avgF")} AS temp_avg_f, {_temperature_sql("minF")} AS temp_min_f, {_temperature_sql("maxF")} AS temp_max_f,
        round((temp_avg_f - 32) / 1.8, 2) AS temp_avg_c, round((temp_min_f - 32) / 1.8, 2) AS temp_min_c,
        round((temp_max_f - 32) / 1.8, 2) AS temp_max_c
    FROM (SELECT relative_path, last_modified, unnest(items) AS period,
              (generate_subscripts(items, 1) - 1)::INT AS period_no
          FROM (SELECT *, json_extract(document, '$.response[0].periods[*]') AS items FROM {_REPORTS})))"""

TEMPERATURES = f"SELECT * EXCLUDE (last_modified) FROM {_PERIODS}"

RECOVERY_STATES = f"""
SELECT * FROM (
    SELECT unnest(['deleted', 'earlier', 'copy', 'restored']) AS state, date_measure, count(*) AS periods,
        min(temp_min_c) AS temp_min_c, max(temp_max_c) AS temp_max_c
    FROM {_PERIODS} GROUP BY date_measure)
WHERE state <> 'deleted' OR strftime(date_measure, '%Y-%m') IS DISTINCT FROM '2025-03'
"""

DAILY_WEATHER = f"""
SELECT date_measure, temp_avg_c, temp_min_c, temp_max_c, adm_filename AS adm_source_filename
FROM {_PERIODS} WHERE date_measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_measure ORDER BY adm_filename DESC, period_no DESC) = 1
"""

DAILY_WEATHER_AFTER_TWO_MERGES = f"""
SELECT date_measure, temp_avg_c, temp_min_c, temp_max_c, adm_filename AS adm_source_filename,
    CASE WHEN last_modified < '2025-07-01' THEN TIMESTAMP '2025-07-01' ELSE TIMESTAMP '2026-02-01' END AS adm_loaded_at
FROM {_PERIODS} WHERE date_measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_measure ORDER BY adm_loaded_at DESC, adm_filename DESC, period_no DESC) = 1
"""

EARLY_TRIPS = "SELECT * FROM taxi_trips WHERE year(tpep_pickup_datetime) <= 2024"

TRIPS_AFTER_PURGE = "SELECT * FROM taxi_trips WHERE coalesce(tpep_pickup_datetime >= '2025-01-01', true)"

FILE_LEDGER = f"""
SELECT adm_filename, count(*) AS rows_loaded, count(*) FILTER ({_IS_VALID}) AS valid_rows,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips GROUP BY adm_filename
"""

_TRIP_COLUMNS = """(
    SELECT column_name, (row_number() OVER () - 1)::INT AS position,
        replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type
    FROM (DESCRIBE taxi_trips))"""

DATA_DICTIONARY = (
    f"SELECT *, column_name <> 'adm_filename' AS is_described FROM {_TRIP_COLUMNS}"
)

INFERRED_COLUMNS = f"""
SELECT column_name, position, data_type, (SELECT count(*) FROM taxi_trips) AS rows_loaded,
    (SELECT count(*) FROM taxi_trips) - filled AS null_rows
FROM {_TRIP_COLUMNS}
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM taxi_trips) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    USING (column_name)
"""

TRIPS_BY_MONTH = """
SELECT year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month, count(*) AS trips
FROM taxi_trips GROUP BY ALL
"""

TRIPS_WITH_VENDOR_NAMES = f"""
SELECT coalesce(MAP {{1: 'Creative Mobile Technologies, LLC', 2: 'Curb Mobility, LLC', 6: 'Myle Technologies Inc',
        7: 'Helix'}}[vendor_id], 'Unknown') AS vendor_name,
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, total_amount
FROM (SELECT {_RENAMED_COLUMNS} FROM taxi_trips)
"""

TRIPS_WITH_ZONE_NAMES = """
SELECT vendorid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, trip_distance, total_amount
FROM taxi_trips
LEFT JOIN taxi_zones origin(pulocationid, pickup_borough, pickup_zone) USING (pulocationid)
LEFT JOIN taxi_zones destination(dolocationid, dropoff_borough, dropoff_zone) USING (dolocationid)
"""

ORPHAN_COUNTS = """
SELECT count(*) AS trips, count(*) FILTER (lost_start OR lost_end) AS orphan_trips,
    count(*) FILTER (lost_start) AS pickup_orphans, count(*) FILTER (lost_end) AS dropoff_orphans,
    count(pulocationid) FILTER (lost_start) AS pickup_unlisted,
    count(dolocationid) FILTER (lost_end) AS dropoff_unlisted
FROM (SELECT *, NOT EXISTS (FROM taxi_zones WHERE locationid = pulocationid) AS lost_start,
          NOT EXISTS (FROM taxi_zones WHERE locationid = dolocationid) AS lost_end FROM taxi_trips)
"""

_NEWEST_FIRST = """row_number() OVER (ORDER BY pickup_datetime DESC NULLS FIRST, dropoff_datetime, vendor_id,
    pu_location_id, do_location_id, total_amount)"""

TRIPS_NEWEST_FIRST = f"""
SELECT {_NEWEST_FIRST} AS position, {_TRIP_KEY}, total_amount FROM (SELECT {_RENAMED_COLUMNS} FROM taxi_trips)
"""

LATEST_TRIPS = f"""
SELECT {_NEWEST_FIRST}::INT AS position, {_TRIP_KEY}, total_amount
FROM (SELECT {_RENAMED_COLUMNS} FROM taxi_trips) WHERE pickup_datetime IS NOT NULL QUALIFY position <= 100
"""

REJECTED_TRIPS = f"""
SELECT *, concat_ws(',',
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff' END,
    CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_duration' END,
    CASE WHEN coalesce(trip_distance, -1) < 0 THEN 'bad_distance' END,
    CASE WHEN coalesce(fare_amount, -1) < 0 THEN 'bad_fare' END,
    CASE WHEN coalesce(total_amount, -1) < 0 THEN 'bad_total' END) AS failed_rules
FROM taxi_trips WHERE NOT {_IS_VALID}
"""

DUPLICATE_TRIP_KEYS = f"""
SELECT {_TRIP_KEY}, count(*) AS copies, count(DISTINCT adm_source_filename) AS files,
    min(adm_source_filename) AS first_file, count(DISTINCT total_amount) > 1 AS amounts_differ
FROM {_VALID_TRIPS} GROUP BY ALL HAVING copies > 1
"""

CLEAN_TRIPS = f"""
SELECT DISTINCT ON ({_TRIP_KEY}) * FROM {_VALID_TRIPS} trip ORDER BY adm_source_filename, trip
"""

TRIPS_AFTER_TWO_MERGES = f"""
WITH first_run AS (SELECT * FROM {_VALID_TRIPS} WHERE adm_source_filename < 'trips_2025-07')
SELECT * FROM first_run UNION ALL SELECT * FROM {_VALID_TRIPS} ANTI JOIN first_run USING ({_TRIP_KEY})
"""

COLUMN_RULE_COUNTS = f"""
WITH zones AS {_ZONE_LINES}
SELECT 'trip_data' AS table_name, 'store_and_fwd_flag' AS column_name, 'max_length_1' AS rule,
    count(*) AS rows_checked, count(*) FILTER (length(store_and_fwd_flag) > 1) AS violations FROM {_VALID_TRIPS}
UNION ALL SELECT 'taxi_zone_lookup', 'location_id', 'not_null', count(*), count(*) - count(locationid) FROM zones
UNION ALL SELECT 'taxi_zone_lookup', 'borough', 'max_length_100', count(*),
    count(*) FILTER (length(borough) > 100) FROM zones
UNION ALL SELECT 'taxi_zone_lookup', 'zone', 'max_length_100', count(*), count(*) FILTER (length(zone) > 100) FROM zones
UNION ALL SELECT 'taxi_zone_lookup', 'service_zone', 'max_length_100', count(*),
    count(*) FILTER (length(service_zone) > 100) FROM zones
UNION ALL SELECT 'weather_data', 'date_measure', 'not_null', count(*), count(*) - count(date_measure) FROM {_PERIODS}
"""

COUNT_VERDICTS = f"""
SELECT table_name, bronze_total, bronze_filtered, bronze_total - bronze_filtered AS bronze_rejected, silver_count,
    verdicts[2 + sign(silver_count - coalesce(bronze_filtered, bronze_total))] AS test_result
FROM (
    SELECT 'TRIP_DATA', (SELECT count(*) FROM taxi_trips), (SELECT count(*) FROM {_VALID_TRIPS}),
        (SELECT count(*) FROM ({TRIPS_AFTER_TWO_MERGES})),
        ['FAIL – SILVER is missing rows', 'PASS', 'FAIL – SILVER has extra rows (possible duplicates)']
    UNION ALL
    SELECT 'TAXI_ZONE_LOOKUP', (SELECT count(*) FROM {_ZONE_LINES}), NULL, (SELECT count(*) FROM ({SILVER_ZONES})),
        ['FAIL – count mismatch', 'PASS', 'FAIL – count mismatch']
    UNION ALL
    SELECT 'WEATHER_DATA', count(*), NULL, count(DISTINCT date_measure),
        ['PASS – fewer due to date-level dedup', 'PASS', 'FAIL – SILVER has extra rows'] FROM {_PERIODS}
) counts(table_name, bronze_total, bronze_filtered, silver_count, verdicts)
"""

_KEYED_TRIPS = f"""(
    SELECT {_date_key_sql("pickup_datetime")} AS pickup_date_sk, {_date_key_sql("dropoff_datetime")} AS dropoff_date_sk,
        strftime(pickup_datetime, '%H%M')::INT AS pickup_time_sk,
        strftime(dropoff_datetime, '%H%M')::INT AS dropoff_time_sk,
        {_location_key_sql("pu_location_id")} AS pickup_location_sk, {_location_key_sql("do_location_id")} AS dropoff_location_sk,
        coalesce(vendor_id, -1) AS vendor_sk, coalesce(rate_code_id, -1) AS rate_code_sk,
        coalesce(payment_type, -1) AS payment_type_sk, passenger_count, trip_distance, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee,
        total_amount, store_and_fwd_flag, {_MINUTES}::DOUBLE AS trip_duration_minutes, adm_source_filename
    FROM {_VALID_TRIPS})"""

TRIP_FACT = f"SELECT * EXCLUDE (adm_source_filename) FROM {_KEYED_TRIPS}"

DATES_WITH_PICKUPS = f"""
SELECT *, (SELECT count(*) FROM {_KEYED_TRIPS} WHERE pickup_date_sk = date_sk) AS pickups
FROM (SELECT {_date_key_sql("full_date")} AS date_sk, full_date, 2025 AS year, quarter(full_date)::INT AS quarter,
          month(full_date)::INT AS month, strftime(full_date, '%b') AS month_name, week(full_date)::INT AS week,
          day(full_date)::INT AS day_of_month, isodow(full_date)::INT AS day_of_week,
          strftime(full_date, '%a') AS day_name, isodow(full_date) > 5 AS is_weekend, false AS is_holiday FROM {_DAYS}
      UNION ALL VALUES (-1, DATE '1900-01-01', 0, 0, 0, 'Unknown', 0, 0, 0, 'Unknown', false, false))
"""

MINUTES_WITH_PICKUPS = f"""
SELECT *, (SELECT count(*) FROM {_KEYED_TRIPS} WHERE pickup_time_sk = time_sk) AS pickups
FROM (SELECT h * 100 + m AS time_sk, make_time(h, m, 0)::VARCHAR AS full_time, h AS hour, m AS minute,
          {_time_period_sql("h")} AS time_period, h IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour
      FROM (SELECT (i // 60)::INT AS h, (i % 60)::INT AS m FROM range(1440) minutes(i))
      UNION ALL VALUES (-1, '00:00:00', 0, 0, 'Unknown', false))
"""

LOCATIONS_WITH_TRIPS = f"""
SELECT locationid AS location_sk, locationid AS location_id, borough, zone_name AS zone, service_zone,
    (SELECT count(*) FROM {_KEYED_TRIPS} WHERE pickup_location_sk = member.locationid) AS pickups,
    (SELECT count(*) FROM {_KEYED_TRIPS} WHERE dropoff_location_sk = member.locationid) AS dropoffs
FROM (FROM taxi_zones WHERE locationid <> -1 UNION ALL VALUES (-1, 'Unknown', 'Unknown', 'Unknown')) member
"""

VENDORS_WITH_TRIPS = f"""
SELECT code AS vendor_sk, code AS vendor_id, coalesce(MAP {{1: 'Creative Mobile Technologies', 2: 'VeriFone Inc.',
    6: 'Myle Technologies', 7: 'Helix Technologies'}}[code], 'Unknown') AS vendor_name, trips
FROM {_trips_by_code_sql("vendor_id")}
"""

RATE_CODES_WITH_TRIPS = f"""
SELECT code AS rate_code_sk, code AS rate_code_id, coalesce(MAP {{-1: 'Unknown', 1: 'Standard Rate', 2: 'JFK',
    3: 'Newark', 4: 'Nassau/Westchester', 5: 'Negotiated Fare', 6: 'Group Ride', 99: 'Unknown'}}[code], 'Other')
    AS rate_code_desc, trips
FROM {_trips_by_code_sql("rate_code_id")}
"""

PAYMENT_TYPES_WITH_TRIPS = f"""
SELECT code AS payment_type_sk, code AS payment_type_id, {_payment_desc_sql("code")} AS payment_desc, trips
FROM {_trips_by_code_sql("payment_type")}
"""

GOLD_TEST_RESULTS = f"""
SELECT model, column_name, unnest(tests) AS test, rows_checked, 0::BIGINT AS failures, 'pass' AS status
FROM (
    SELECT 'dim_' || name AS model, name || '_sk' AS column_name, ['unique', 'not_null'] AS tests, rows_checked
    FROM (VALUES ('date', 366), ('time', 1441),
        ('location', (SELECT count(*) + 1 FROM taxi_zones WHERE locationid <> -1)),
        ('vendor', (SELECT count(*) FROM {_trips_by_code_sql("vendor_id")})),
        ('rate_code', (SELECT count(*) FROM {_trips_by_code_sql("rate_code_id")})),
        ('payment_type', (SELECT count(*) FROM {_trips_by_code_sql("payment_type")}))) sizes(name, rows_checked)
    UNION ALL
    SELECT 'fact_trip',
        unnest(['pickup_date_sk', 'pickup_location_sk', 'vendor_sk', 'rate_code_sk', 'payment_type_sk']),
        ['not_null', 'relationships'], count(*) FROM {_VALID_TRIPS})
"""

UNKNOWN_KEY_SHARES = f"""
SELECT adm_source_filename AS adm_filename, key_column, count(*) AS fact_rows,
    count(*) FILTER (member = -1) AS unknown_rows, unknown_rows / fact_rows AS unknown_share
FROM (UNPIVOT {_KEYED_TRIPS} ON COLUMNS('_sk$') INTO NAME key_column VALUE member)
GROUP BY adm_source_filename, key_column
"""

FACT_TOTALS_BY_IDS = f"""
SELECT pickup_location_sk AS pickup_location_id, vendor_sk AS vendor_id, rate_code_sk AS rate_code_id,
    payment_type_sk AS payment_type_id, count(*) AS trips, sum(total_amount) AS total_amount,
    sum(trip_duration_minutes) AS duration_minutes
FROM {_KEYED_TRIPS} GROUP BY ALL
"""

MEMBERS_BY_FIRST_REFRESH = f"""
SELECT dimension, natural_id, min(refresh) AS first_refresh
FROM (
    SELECT unnest(['vendor', 'rate_code', 'payment_type']) AS dimension,
        unnest([vendor_id, rate_code_id, payment_type]) AS natural_id,
        CASE WHEN adm_source_filename < 'trips_2025-07' THEN 1 ELSE 2 END AS refresh FROM {_VALID_TRIPS}
    UNION ALL SELECT 'location', locationid, 1 FROM taxi_zones
    UNION ALL SELECT 'location', location_id, 2 FROM ({SILVER_ZONES})
    UNION ALL SELECT unnest(['location', 'vendor', 'rate_code', 'payment_type']), -1, 1)
WHERE natural_id IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_BOROUGH_AND_PERIOD = f"""
SELECT {_borough_sql("origin")} AS pickup_borough, {_time_period_sql("hour(pickup_datetime)")} AS time_period, count(*) AS trips,
    sum(total_amount) AS total_amount, sum(trip_distance) AS trip_distance, avg({_MINUTES}) AS avg_duration_minutes
FROM {_VALID_TRIPS} LEFT JOIN ({SILVER_ZONES}) origin(locationid) ON locationid = pu_location_id
WHERE year(pickup_datetime) >= 2025 GROUP BY ALL
"""

DAILY_TRIPS_WITH_WEATHER = f"""
SELECT full_date, isodow(full_date) > 5 AS is_weekend, count(pickup_datetime) AS trips,
    coalesce(sum(total_amount), 0) AS total_amount, temp_avg_c
FROM {_DAYS} LEFT JOIN {_VALID_TRIPS} ON pickup_datetime::DATE = full_date
LEFT JOIN ({DAILY_WEATHER}) ON date_measure = full_date
GROUP BY ALL
"""

PAYMENT_MIX = f"""
SELECT month, payment_desc, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY month) AS trip_share,
    sum(total_amount) AS total_amount, coalesce(sum(tip_amount), 0) AS tip_amount
FROM (SELECT *, CASE WHEN year(pickup_datetime) = 2025 THEN month(pickup_datetime) ELSE 0 END::INT AS month,
          {_payment_desc_sql("payment_type")} AS payment_desc FROM {_VALID_TRIPS})
GROUP BY month, payment_desc
"""

TOP_ROUTES = f"""
SELECT origin.borough AS pickup_borough,
    row_number() OVER (PARTITION BY origin.borough ORDER BY trips DESC, pu_location_id, do_location_id)::INT
        AS route_rank,
    pu_location_id, do_location_id, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, trips
FROM (SELECT pu_location_id, do_location_id, count(*) AS trips
      FROM (SELECT DISTINCT {_TRIP_KEY} FROM {_VALID_TRIPS}) GROUP BY ALL)
JOIN taxi_zones origin ON origin.locationid = pu_location_id
JOIN taxi_zones destination ON destination.locationid = do_location_id
QUALIFY route_rank <= 10
"""

TRAVEL_PROFILE = f"""
SELECT {_borough_sql("origin")} AS pickup_borough, {_borough_sql("destination")} AS dropoff_borough,
    isodow(pickup_datetime) > 5 AS is_weekend, hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour,
    count(*) AS trips, avg({_MINUTES}) AS avg_duration_minutes,
    60 * sum(trip_distance) / nullif(sum({_MINUTES}), 0) AS miles_per_hour
FROM {_VALID_TRIPS}
LEFT JOIN taxi_zones origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zones destination ON destination.locationid = do_location_id
WHERE year(pickup_datetime) = 2025 GROUP BY ALL
"""

ZONE_DEMAND_FEATURES = f"""
SELECT *, avg(pickups) OVER (series ROWS 6 PRECEDING) AS avg_pickups_7d,
    avg(pickups) OVER (series ROWS 27 PRECEDING) AS avg_pickups_28d,
    max(pickups) OVER (series ROWS 27 PRECEDING) AS max_pickups_28d, lag(pickups, 7) OVER series AS pickups_lag_7d
FROM (SELECT location_id, full_date, count(pickup_datetime) AS pickups
      FROM (SELECT locationid AS location_id, DATE '2025-01-01' + unnest(range(365))::INT AS full_date FROM taxi_zones)
      LEFT JOIN {_VALID_TRIPS} ON pu_location_id = location_id AND pickup_datetime::DATE = full_date GROUP BY ALL)
WINDOW series AS (PARTITION BY location_id ORDER BY full_date)
"""

HOURLY_DEMAND = f"""
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, coalesce(locationid, -1) AS location_id,
    {_borough_sql("origin")} AS borough, count(*) AS trips, sum(total_amount) AS total_amount
FROM {_VALID_TRIPS} LEFT JOIN taxi_zones origin ON locationid = pu_location_id GROUP BY ALL
"""

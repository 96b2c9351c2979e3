"""Raw input table definitions for the taxi warehouse."""

from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema

# Schema of the taxi meter records in the monthly trip files.
METER_SCHEMA = build_schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

TAXI_TRIPS = InputTable("taxi_trips", build_schema(*METER_SCHEMA, adm_filename=STRING))
TAXI_ZONES = InputTable(
    "taxi_zones",
    build_schema(
        locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
    ),
)
LANDING_FILES = InputTable(
    "landing_files",
    build_schema(relative_path=STRING, last_modified=TIMESTAMP, file_text=STRING),
)

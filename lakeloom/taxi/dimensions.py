"""The six dimensions of the trip star schema. Each uses its natural IDs as keys and includes an unknown member."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string
from pyspark.sql.types import DataType

from lakeloom.functions.values import map_codes_to_labels, map_ranges_to_labels
from lakeloom.operators.dimensions import UNKNOWN_KEY, build_unknown_member
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.schema import BIGINT, BOOLEAN, DATE, INT, STRING, build_schema
from lakeloom.sources.tables import TableSpec

CALENDAR_YEAR = 2025
_UNKNOWN_DATE_TIME = {"full_date": date(1900, 1, 1), "full_time": "00:00:00"}

# Inclusive hour range for each period of the day; all other hours default to night.
DAY_PERIODS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)

# Mappings from meter codes to their labels in the star schema.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    6: "Myle Technologies",
    7: "Helix Technologies",
}
RATE_CODES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
    99: "Unknown",
}
PAYMENT_TYPES = {
    0: "Voided Trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table definition. Fact rows look up a member by ``natural_key`` and store its ``surrogate_key``."""

    table: TableSpec
    surrogate_key: str
    natural_key: str

    def unknown(self, spark: SparkSession) -> DataFrame:
        return build_unknown_member(
            spark,
            self.table.schema,
            [self.surrogate_key, self.natural_key],
            **_UNKNOWN_DATE_TIME,
        )

    def complete(self, members: DataFrame) -> DataFrame:
        """Add the unknown member to ``members``, replacing any row with the same surrogate key."""
        known_members = members.filter(col(self.surrogate_key) != UNKNOWN_KEY)
        return self.unknown(members.sparkSession).unionByName(known_members)


@dataclass(frozen=True, eq=False)
class CodeDimension(Dimension):
    """A dimension built from the distinct codes in one column of the silver trips."""

    trip_column: str
    labels: Mapping[int, str]
    unlisted: str

    def build(self, trips: DataFrame) -> DataFrame:
        code = col(self.trip_column)
        members = (
            trips.select(code)
            .distinct()
            .select(code, code, map_codes_to_labels(code, self.labels, self.unlisted))
        )
        return self.complete(members.toDF(*self.table.schema.names))


def _gold_table_spec(name: str, **columns: DataType) -> TableSpec:
    return TableSpec(f"gold.{name}", build_schema(**columns))


DIM_DATE = Dimension(
    _gold_table_spec(
        "dim_date",
        date_sk=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=STRING,
        week=INT,
        day_of_month=INT,
        day_of_week=INT,
        day_name=STRING,
        is_weekend=BOOLEAN,
        is_holiday=BOOLEAN,
    ),
    surrogate_key="date_sk",
    natural_key="full_date",
)
DIM_TIME = Dimension(
    _gold_table_spec(
        "dim_time",
        time_sk=INT,
        full_time=STRING,
        hour=INT,
        minute=INT,
        time_period=STRING,
        is_rush_hour=BOOLEAN,
    ),
    surrogate_key="time_sk",
    natural_key="time_sk",
)
DIM_LOCATION = Dimension(
    _gold_table_spec(
        "dim_location",
        location_sk=BIGINT,
        location_id=BIGINT,
        borough=STRING,
        zone=STRING,
        service_zone=STRING,
    ),
    surrogate_key="location_sk",
    natural_key="location_id",
)
DIM_VENDOR = CodeDimension(
    _gold_table_spec(
        "dim_vendor", vendor_sk=BIGINT, vendor_id=BIGINT, vendor_name=STRING
    ),
    surrogate_key="vendor_sk",
    natural_key="vendor_id",
    trip_column="vendor_id",
    labels=VENDOR_NAMES,
    unlisted="Unknown",
)
DIM_RATE_CODE = CodeDimension(
    _gold_table_spec(
        "dim_rate_code", rate_code_sk=BIGINT, rate_code_id=BIGINT, rate_code_desc=STRING
    ),
    surrogate_key="rate_code_sk",
    natural_key="rate_code_id",
    trip_column="rate_code_id",
    labels=RATE_CODES,
    unlisted="Other",
)
DIM_PAYMENT_TYPE = CodeDimension(
    _gold_table_spec(
        "dim_payment_type",
        payment_type_sk=BIGINT,
        payment_type_id=BIGINT,
        payment_desc=STRING,
    ),
    surrogate_key="payment_type_sk",
    natural_key="payment_type_id",
    trip_column="payment_type",
    labels=PAYMENT_TYPES,
    unlisted="Other",
)

CODE_DIMENSIONS = (DIM_VENDOR, DIM_RATE_CODE, DIM_PAYMENT_TYPE)
DIMENSIONS = (DIM_DATE, DIM_TIME, DIM_LOCATION, *CODE_DIMENSIONS)


def build_date_dimension(spark: SparkSession, year: int = CALENDAR_YEAR) -> DataFrame:
    """Build the date dimension for ``year``, with ISO weeks and weekdays (Monday is 1). Holidays are not flagged."""
    day_offsets = spark.range(365 + calendar.isleap(year), numPartitions=1)
    days = day_offsets.selectExpr(
        f"date_add(make_date({year}, 1, 1), int(id)) AS full_date"
    ).selectExpr(
        "year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_sk",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "monthname(full_date) AS month_name",
        "weekofyear(full_date) AS week",
        "day(full_date) AS day_of_month",
        "weekday(full_date) + 1 AS day_of_week",
        "dayname(full_date) AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "false AS is_holiday",
    )
    return DIM_DATE.complete(days)


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time-of-day dimension at minute grain."""
    minutes = spark.range(24 * 60, numPartitions=1).selectExpr(
        "int(id div 60) AS hour", "int(id % 60) AS minute"
    )
    hour, minute = col("hour"), col("minute")
    return DIM_TIME.complete(
        minutes.withColumns(
            {
                "time_sk": hour * 100 + minute,
                "full_time": format_string("%02d:%02d:00", hour, minute),
                "time_period": map_ranges_to_labels(hour, DAY_PERIODS, "Night"),
                "is_rush_hour": hour.isin(*RUSH_HOURS),
            }
        )
    )


def build_location_dimension(zones: DataFrame) -> DataFrame:
    """Build the location dimension from the silver zones."""
    return DIM_LOCATION.complete(zones.withColumn("location_sk", col("location_id")))


def build_static_dimensions(
    spark: SparkSession, year: int = CALENDAR_YEAR
) -> dict[Dimension, DataFrame]:
    return {
        DIM_DATE: build_date_dimension(spark, year),
        DIM_TIME: build_time_dimension(spark),
    }


def build_code_dimensions(
    trips: DataFrame, dimensions: tuple[CodeDimension, ...] = CODE_DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Build the code dimensions in one scan of ``trips``. Staging the codes gives joins accurate size estimates."""
    codes = stage_to_parquet(
        trips.select(*(dimension.trip_column for dimension in dimensions)).distinct()
    )
    return {dimension: dimension.build(codes) for dimension in dimensions}


def build_changing_dimensions(
    trips: DataFrame, zones: DataFrame
) -> dict[Dimension, DataFrame]:
    return {
        DIM_LOCATION: build_location_dimension(zones),
        **build_code_dimensions(trips),
    }

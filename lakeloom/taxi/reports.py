"""Reports on the star schema and on silver trips.

Trips are only joined to small dimensions and are aggregated map-side, so a skewed zone or borough shuffles a
few partial aggregates rather than its individual rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    sequence,
    try_divide,
)

from lakeloom.operators.dimensions import UNKNOWN_KEY
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.ordering import top_k_per_key
from lakeloom.operators.series import RollingFeature, with_rolling_features
from lakeloom.taxi.dimensions import CALENDAR_YEAR
from lakeloom.taxi.trips import TRIP_KEY

ZONE_DEMAND_FEATURES = {
    "avg_pickups_7d": RollingFeature("avg", 7),
    "avg_pickups_28d": RollingFeature("avg", 28),
    "max_pickups_28d": RollingFeature("max", 28),
    "pickups_lag_7d": RollingFeature("lag", 7),
}


def revenue_by_borough_and_period(
    fact: DataFrame, locations: DataFrame, times: DataFrame
) -> DataFrame:
    """Aggregate trips, revenue, miles and mean duration by pickup borough and time of day."""
    fact = lookup_join(
        fact, "pickup_location_sk", locations, "location_sk", pickup_borough="borough"
    )
    fact = lookup_join(
        fact, "pickup_time_sk", times, "time_sk", time_period="time_period"
    )
    return fact.groupBy("pickup_borough", "time_period").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("trip_distance").alias("trip_distance"),
        avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def payment_mix(
    fact: DataFrame, dates: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Aggregate trips, monthly trip share, revenue and tips by month and payment type. Unknown dates map to month 0."""
    fact = lookup_join(fact, "pickup_date_sk", dates, "date_sk", month="month")
    fact = lookup_join(
        fact,
        "payment_type_sk",
        payment_types,
        "payment_type_sk",
        payment_desc="payment_desc",
    )
    totals = fact.groupBy("month", "payment_desc").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum(coalesce("tip_amount", lit(0.0))).alias("tip_amount"),
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    return totals.select(
        "month",
        "payment_desc",
        "trips",
        share.alias("trip_share"),
        "total_amount",
        "tip_amount",
    )


def travel_profile(
    fact: DataFrame, dates: DataFrame, times: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute mean duration and speed by borough pair, weekend flag and rush-hour flag, excluding unknown dates."""
    fact = fact.filter(col("pickup_date_sk") != UNKNOWN_KEY)
    fact = lookup_join(
        fact, "pickup_location_sk", locations, "location_sk", pickup_borough="borough"
    )
    fact = lookup_join(
        fact, "dropoff_location_sk", locations, "location_sk", dropoff_borough="borough"
    )
    fact = lookup_join(
        fact, "pickup_date_sk", dates, "date_sk", is_weekend="is_weekend"
    )
    fact = lookup_join(
        fact, "pickup_time_sk", times, "time_sk", is_rush_hour="is_rush_hour"
    )
    return fact.groupBy(
        "pickup_borough", "dropoff_borough", "is_weekend", "is_rush_hour"
    ).agg(
        count("*").alias("trips"),
        avg("trip_duration_minutes").alias("avg_duration_minutes"),
        try_divide(F.sum("trip_distance") * 60, F.sum("trip_duration_minutes")).alias(
            "miles_per_hour"
        ),
    )


def percentiles_by_zone(
    fact: DataFrame, locations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate percentiles of trip duration and total amount per pickup zone, using mergeable sketches.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the zone's trip count.
    """
    accuracy = round(1 / rank_error)
    fact = lookup_join(
        fact, "pickup_location_sk", locations, "location_sk", location_id="location_id"
    )
    percentiles = fact.groupBy("location_id").agg(
        count("*").alias("trips"),
        percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy).alias(
            "duration"
        ),
        percentile_approx("total_amount", [0.5, 0.99], accuracy).alias("total"),
    )
    return percentiles.selectExpr(
        "location_id",
        "trips",
        "duration[0] AS duration_p50",
        "duration[1] AS duration_p90",
        "duration[2] AS duration_p99",
        "total[0] AS total_p50",
        "total[1] AS total_p99",
    )


def trips_with_weather(
    fact: DataFrame, dates: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the trip count, revenue and mean temperature for each calendar day."""
    totals = fact.groupBy("pickup_date_sk").agg(
        count("*").alias("trips"), F.sum("total_amount").alias("amount")
    )
    days = dates.filter(col("date_sk") != UNKNOWN_KEY)
    days = days.join(totals, col("date_sk") == col("pickup_date_sk"), "left")
    days = days.join(weather, col("full_date") == col("date_measure"), "left")
    return days.selectExpr(
        "full_date",
        "is_weekend",
        "coalesce(trips, 0) AS trips",
        "coalesce(amount, 0) AS total_amount",
        "temp_avg_c",
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` routes between known zones for each pickup borough, ranked by deduplicated trip count."""
    routes = (
        trips.select(*TRIP_KEY)
        .distinct()
        .groupBy("pu_location_id", "do_location_id")
        .count()
    )
    pickup_columns = {
        "origin": "location_id",
        "pickup_borough": "borough",
        "pickup_zone": "zone",
    }
    routes = lookup_join(
        routes, "pu_location_id", zones, "location_id", **pickup_columns
    )
    routes = lookup_join(
        routes,
        "do_location_id",
        zones,
        "location_id",
        destination="location_id",
        dropoff_zone="zone",
    )
    matched_routes = routes.dropna(subset=["origin", "destination"]).withColumnRenamed(
        "count", "trips"
    )
    order_by = [desc("trips"), "pu_location_id", "do_location_id"]
    return top_k_per_key(
        matched_routes, ["pickup_borough"], order_by, top_k, "route_rank"
    ).select(
        "pickup_borough",
        "route_rank",
        "pu_location_id",
        "do_location_id",
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def zone_demand_features(
    trips: DataFrame, zones: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Count pickups per known zone and day of ``year``, fill missing days with 0, and add rolling and lag features."""
    keys = [
        col("pu_location_id").alias("location_id"),
        col("pickup_datetime").cast("date").alias("full_date"),
    ]
    demand = trips.groupBy(*keys).agg(count("*").alias("pickups"))
    date_spine = explode(
        sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    ).alias("full_date")
    series = (
        zones.select("location_id", date_spine)
        .join(demand, ["location_id", "full_date"], "left")
        .fillna(0, "pickups")
    )
    return with_rolling_features(
        series, ["location_id"], "full_date", "pickups", ZONE_DEMAND_FEATURES
    )

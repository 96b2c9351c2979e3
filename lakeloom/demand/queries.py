"""Ready-to-run demand queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.demand import features, multiplicative
from lakeloom.demand.features import CALENDAR_VIEW, DEMAND_VIEW, VERSION
from lakeloom.demand.refresh import maintain_views, refresh_views
from lakeloom.demand.sales import (
    DAY_KEY,
    LABEL,
    SALES_REPORTS,
    SERIES_KEY,
    build_daily_panel,
    get_latest_daily_sales,
    is_labelled,
    load_daily_sales,
)
from lakeloom.functions.times import timestamp_ntz_literal
from lakeloom.operators.joins import asof_join
from lakeloom.sources.tables import Lakehouse
from lakeloom.text.inputs import PRODUCT_REVIEWS

FORECAST_DATE = date(2026, 4, 7)
FIRST_BACKTEST_DAY = date(2026, 3, 11)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_daily_sales(SALES_REPORTS.read(spark, data_dir)).select(
        *DAY_KEY, LABEL, "is_promo"
    )


def _create_lake_with_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[Lakehouse, DataFrame]:
    lake = Lakehouse.scratch(spark)
    return lake, features.build_training_set(lake, _read_sales(spark, data_dir))


def daily_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the sales table, with the latest report per product, store and day."""
    return load_daily_sales(
        Lakehouse.scratch(spark), SALES_REPORTS.read(spark, data_dir)
    )


def daily_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the gap-filled daily panel, where row-based window frames correspond to calendar days."""
    panel = build_daily_panel(
        get_latest_daily_sales(SALES_REPORTS.read(spark, data_dir))
    )
    return Lakehouse.scratch(spark).save("demand.daily_panel", panel)


def demand_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold with demand features computed from prior days only."""
    return features.with_demand_features(
        _read_sales(spark, data_dir).drop("is_promo"), include_current=False
    )


def feature_store_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring sets for three dates, each built after ingesting the reports received by that date."""
    lake = Lakehouse.scratch(spark)
    reports = SALES_REPORTS.read(spark, data_dir)
    before_first_cutoff, before_second_cutoff = (
        col("loaded_at") < timestamp_ntz_literal(cutoff)
        for cutoff in (datetime(2025, 3, 1), datetime(2026, 4, 1))
    )
    batch_filters = {
        date(2025, 3, 1): before_first_cutoff,
        date(2026, 4, 1): before_second_cutoff & ~before_first_cutoff,
        FORECAST_DATE: ~before_second_cutoff,
    }
    scoring_sets = []
    for as_of_date, batch_filter in batch_filters.items():
        refresh_views(lake, reports.filter(batch_filter))
        scoring_sets.append(features.build_scoring_set(lake, as_of_date))
    return reduce(DataFrame.unionByName, scoring_sets)


def forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the training set: daily units sold with point-in-time features from both views."""
    return _create_lake_with_training_set(spark, data_dir)[1]


def forecast_inference_features(
    spark: SparkSession, data_dir: str, as_of_date: date = FORECAST_DATE
) -> DataFrame:
    """Return the features for every known product and store as of ``as_of_date``."""
    lake = Lakehouse.scratch(spark)
    features.publish_views(lake, _read_sales(spark, data_dir))
    return features.build_scoring_set(lake, as_of_date)


def review_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the demand features for its product and store as of the review date."""
    feature_cols = (
        "feature_date",
        "avg_units_7d",
        "avg_units_28d",
        "std_units_7d",
        "units_lag_7d",
        "is_promo",
    )
    features_df = features.with_demand_features(
        _read_sales(spark, data_dir)
    ).withColumn("feature_date", col("sale_date"))
    reviews = PRODUCT_REVIEWS.read(spark, data_dir)
    spine = reviews.select(
        "review_id", *SERIES_KEY, col("created_at").cast("date").alias("written_on")
    ).distinct()
    joined_df = asof_join(
        spine,
        [features_df.select(*DAY_KEY, *feature_cols)],
        SERIES_KEY,
        "written_on",
        "sale_date",
    )
    return joined_df.select("review_id", *feature_cols)


def forecast_tweedie_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted units from a log-linear Tweedie model."""
    return multiplicative.fit_tweedie(
        Lakehouse.scratch(spark), _read_sales(spark, data_dir)
    ).rows


def demand_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected daily units as the product of series, month, weekend and promotion factors."""
    return multiplicative.fit_factors(
        Lakehouse.scratch(spark), _read_sales(spark, data_dir)
    ).rows

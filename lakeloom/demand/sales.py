"""Deduplication of nightly store reports into one row per product, store and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, last, max_by, struct

from lakeloom.operators.series import forward_fill_missing_days
from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse

SERIES_KEY = ("product_id", "store_id")
DAY_KEY = (*SERIES_KEY, "sale_date")
LABEL = "units_sold"

DAY_KEY_SCHEMA = build_schema(product_id=STRING, store_id=STRING, sale_date=DATE)
_REPORT_VALUES_SCHEMA = build_schema(
    product_name=STRING,
    category=STRING,
    units_sold=BIGINT,
    unit_price=DOUBLE,
    is_promo=INT,
)
SALES_REPORTS = InputTable(
    "daily_sales",
    build_schema(*DAY_KEY_SCHEMA, *_REPORT_VALUES_SCHEMA, loaded_at=TIMESTAMP),
)

DAILY_SALES = "demand.daily_sales"


def get_latest_daily_sales(reports: DataFrame) -> DataFrame:
    """Return the latest report per product, store and day, preserving nulls.

    Reports with the same load time are duplicates, so each column can be aggregated independently. This lets Spark
    prune unused columns and use a plain hash aggregation when the string columns are not selected.
    """
    return reports.groupBy(*DAY_KEY).agg(
        *(max_by(name, "loaded_at").alias(name) for name in _REPORT_VALUES_SCHEMA.names)
    )


def load_daily_sales(
    lake: Lakehouse, reports: DataFrame, table_name: str = DAILY_SALES
) -> DataFrame:
    """Create or replace the sales table with each day's latest report and its count of distinct ``versions``."""
    latest_report = max_by(struct(*_REPORT_VALUES_SCHEMA.names), "loaded_at").alias(
        "latest"
    )
    daily_df = (
        reports.distinct()
        .groupBy(*DAY_KEY)
        .agg(latest_report, count("*").alias("versions"))
    )
    return lake.save(table_name, daily_df.select(*DAY_KEY, "latest.*", "versions"))


def is_labelled() -> Column:
    """Return a predicate for rows with a valid training label, excluding nulls and negative units (net returns)."""
    return col(LABEL) >= 0


def build_daily_panel(sales: DataFrame) -> DataFrame:
    """Fill the gaps between each series' first and last dates with zero units and the last known price."""
    running_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    price_filled_df = sales.select(
        *DAY_KEY,
        LABEL,
        last("unit_price", ignorenulls=True).over(running_window).alias("unit_price"),
    )
    panel = forward_fill_missing_days(
        price_filled_df, SERIES_KEY, "sale_date", "is_reported"
    )
    return panel.selectExpr(
        *DAY_KEY, "is_reported", f"if(is_reported, {LABEL}, 0) AS {LABEL}", "unit_price"
    )

"""Demand and calendar feature views for forecasting, and the training and scoring sets built from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit, max_by, sequence

from lakeloom.demand.feature_store import Entity, FeatureStore, FeatureView
from lakeloom.demand.sales import DAY_KEY, LABEL, SERIES_KEY
from lakeloom.operators.joins import asof_join
from lakeloom.operators.series import RollingFeature, with_rolling_features
from lakeloom.plans.sizing import spread
from lakeloom.plans.staging import cached
from lakeloom.sources.tables import Lakehouse, Table, TableSpec

VERSION = "v1"

ROLLING_FEATURES = {
    "avg_units_7d": RollingFeature("avg", 7),
    "avg_units_14d": RollingFeature("avg", 14),
    "avg_units_28d": RollingFeature("avg", 28),
    "std_units_7d": RollingFeature("stddev_samp", 7),
    "std_units_28d": RollingFeature("stddev_samp", 28),
    "units_lag_7d": RollingFeature("lag", 7),
    "units_lag_14d": RollingFeature("lag", 14),
    "max_units_7d": RollingFeature("max", 7),
    "max_units_28d": RollingFeature("max", 28),
}
_ROLLING_DESCRIPTIONS = {
    "avg": "Mean units over the latest {} reported days.",
    "stddev_samp": "Sample deviation of units over the latest {} reported days.",
    "lag": "Units of {} reported days earlier.",
    "max": "Most units in any of the latest {} reported days.",
}

PRODUCT_STORE = Entity("PRODUCT_STORE", SERIES_KEY, "One product as sold in one store.")
DEMAND_VIEW = FeatureView(
    name="TS_DEMAND_FEATURES",
    entity=PRODUCT_STORE,
    time_column="sale_date",
    refresh_freq="1 day",
    description="Level, spread, peaks and lags of recent sales.",
    features={
        name: _ROLLING_DESCRIPTIONS[func].format(n_rows)
        for name, (func, n_rows) in ROLLING_FEATURES.items()
    },
)
CALENDAR_VIEW = FeatureView(
    name="CALENDAR_FEATURES",
    entity=PRODUCT_STORE,
    time_column="sale_date",
    refresh_freq="1 day",
    description="Where a day of sales lies in the week and the year, and whether it had a promotion.",
    features={
        "day_of_week": "From 0 on Monday to 6 on Sunday.",
        "month": "From 1 in January.",
        "quarter": "From 1 in January to March.",
        "day_of_year": "From 1 on New Year's Day.",
        "is_weekend": "Flags Saturdays and Sundays.",
        "is_promo": "Flags days on which the store reported a promotion.",
        "is_q4": "Flags October to December.",
        "is_summer": "Flags June to August.",
    },
)
FEATURES = (*DEMAND_VIEW.features, *CALENDAR_VIEW.features)

TRAINING_SET = TableSpec("features.training_set")


def with_demand_features(
    sales: DataFrame, *, include_current: bool = True
) -> DataFrame:
    """Add the rolling and lag features.

    By default, windows include the current row, which leaks the label. Use ``include_current=False`` for evaluation.
    """
    return with_rolling_features(
        sales,
        SERIES_KEY,
        "sale_date",
        LABEL,
        ROLLING_FEATURES,
        include_current=include_current,
    )


def with_calendar_features(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add calendar features derived from ``date_col``."""
    features = {
        "day_of_week": f"weekday({date_col})",
        "month": f"month({date_col})",
        "quarter": f"quarter({date_col})",
        "day_of_year": f"dayofyear({date_col})",
        "is_weekend": f"int(weekday({date_col}) >= 5)",
        "is_q4": f"int(month({date_col}) >= 10)",
        "is_summer": f"int(month({date_col}) BETWEEN 6 AND 8)",
    }
    return sales.withColumns({name: expr(sql) for name, sql in features.items()})


def get_series_table(lake: Lakehouse, version: str) -> Table:
    """Return the table of distinct product-store pairs for a feature view version."""
    return lake.table(f"features.series.{version}")


def publish_views(lake: Lakehouse, sales: DataFrame, version: str = VERSION) -> None:
    """Compute both feature views from daily sales, publish them under ``version``, then write the series table."""
    views = {
        DEMAND_VIEW: with_demand_features(sales),
        CALENDAR_VIEW: with_calendar_features(sales),
    }
    FeatureStore(lake).publish(views, version)
    get_series_table(lake, version).replace(sales.select(*SERIES_KEY).distinct())


def _fetch_views(lake: Lakehouse, version: str) -> list[DataFrame]:
    return [
        FeatureStore(lake).fetch(view.name, version)
        for view in (DEMAND_VIEW, CALENDAR_VIEW)
    ]


def build_training_set(
    lake: Lakehouse, sales: DataFrame, version: str = VERSION
) -> DataFrame:
    """Publish both feature views, as-of join them to daily sales, and save the result as the training set."""
    with cached(
        spread(sales.select(*DAY_KEY, LABEL, "is_promo"), *SERIES_KEY)
    ) as daily_sales:
        publish_views(lake, daily_sales, version)
        spine = daily_sales.drop("is_promo")
        views = _fetch_views(lake, version)
        return lake.save(
            TRAINING_SET,
            asof_join(
                spine, views, SERIES_KEY, "sale_date", "sale_date", unique_spine=True
            ),
        )


def build_scoring_set(
    lake: Lakehouse,
    start_date: date,
    end_date: date | None = None,
    version: str = VERSION,
    *,
    own_calendar: bool = False,
) -> DataFrame:
    """Return point-in-time features for each series and ``forecast_date`` from ``start_date`` through ``end_date``.

    Features come from the series' latest sale date on or before the forecast date (``feature_date``), with no
    staleness limit, and are null if there is none. With ``own_calendar``, calendar features are derived from the
    forecast date instead, as required when forecasting future dates.
    """
    end_date = end_date or start_date

    def get_effective_rows(view: DataFrame) -> DataFrame:
        """Keep each series' latest row as of ``start_date``, plus later rows through ``end_date``.

        Older rows are discarded before the shuffle. Dates are unique within a series, so ``max_by`` can select each
        column independently, which avoids a sort.
        """
        filtered_df = view.filter(col("sale_date") <= end_date).withColumn(
            "since", greatest("sale_date", lit(start_date))
        )
        latest_values = (
            max_by(name, "sale_date").alias(name)
            for name in view.columns
            if name not in SERIES_KEY
        )
        return filtered_df.groupBy(*SERIES_KEY, "since").agg(*latest_values)

    demand, calendar = _fetch_views(lake, version)
    dates = explode(sequence(lit(start_date), lit(end_date)))
    spine = get_series_table(lake, version).read().withColumn("forecast_date", dates)
    views = [
        get_effective_rows(demand).withColumnRenamed("sale_date", "feature_date"),
        get_effective_rows(calendar).drop("sale_date"),
    ]
    scoring_df = asof_join(
        spine, views, SERIES_KEY, "forecast_date", "since", unique_spine=True
    )
    return (
        with_calendar_features(scoring_df, "forecast_date")
        if own_calendar
        else scoring_df
    )

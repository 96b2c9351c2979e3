"""Incremental refresh of both feature views. Results match a full rebuild, even with late-arriving reports."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from lakeloom.demand import features
from lakeloom.demand.feature_store import FeatureStore
from lakeloom.demand.features import (
    CALENDAR_VIEW,
    DEMAND_VIEW,
    ROLLING_FEATURES,
    VERSION,
)
from lakeloom.demand.sales import DAY_KEY, DAY_KEY_SCHEMA, SERIES_KEY
from lakeloom.operators.joins import join_null_safe
from lakeloom.operators.mutations import insert_missing, upsert, upsert_first
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.schema import BIGINT, INT, TIMESTAMP, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, Table, TableSpec
from lakeloom.streaming.maintenance import start_maintenance_stream

_RECEIVED_SCHEMA = build_schema(
    *DAY_KEY_SCHEMA, units_sold=BIGINT, is_promo=INT, loaded_at=TIMESTAMP
)
_LOOKBACK_ROWS = max(feature.rows for feature in ROLLING_FEATURES.values())


def _get_received_sales_table(lake: Lakehouse, version: str) -> Table:
    """Return the source table for recomputing the views, which holds the latest report per series and day."""
    return lake.table(
        TableSpec(
            f"features.sales.{version}",
            _RECEIVED_SCHEMA,
            period_of="sale_date",
            period="month",
        )
    )


def refresh_views(
    lake: Lakehouse,
    reports: DataFrame,
    version: str = VERSION,
    mark: ProgressMarker | None = None,
) -> None:
    """Merge new ``reports`` into both feature views and the series table, publishing them on the first call.

    Only series with new rows are recomputed. Every step is idempotent, so an interrupted run can be retried with
    the same reports.
    """
    sales_table = _get_received_sales_table(lake, version)
    series_table = features.get_series_table(lake, version)
    reports = reports.select(*_RECEIVED_SCHEMA.names)
    upsert_first(sales_table, reports, DAY_KEY, [desc("loaded_at")], mark)
    if not series_table.exists():
        features.publish_views(lake, sales_table.read(), version)
        return
    changed_series = stage_to_parquet(
        reports.groupBy(*SERIES_KEY).agg(F.min("sale_date").alias("since"))
    )
    affected_sales = join_null_safe(
        sales_table.read(sales_table.partitions_of(reports)),
        changed_series,
        SERIES_KEY,
        "inner",
    )
    calendar_df = features.with_calendar_features(
        affected_sales.filter("sale_date >= since OR sale_date IS NULL")
    )
    calendar_df = calendar_df.select(*DAY_KEY, *CALENDAR_VIEW.features)
    feature_store = FeatureStore(lake)
    run_concurrently(
        lake.spark,
        [
            partial(
                _recompute_demand_features,
                feature_store.table(DEMAND_VIEW.name, version),
                sales_table.read(),
                changed_series,
                mark,
            ),
            partial(
                upsert,
                feature_store.table(CALENDAR_VIEW.name, version),
                calendar_df,
                DAY_KEY,
                mark,
            ),
        ],
    )
    insert_missing(
        series_table,
        changed_series.select(*SERIES_KEY),
        SERIES_KEY,
        null_safe=True,
        mark=mark,
    )


def maintain_views(
    lake: Lakehouse,
    reports: DataFrame,
    refresh_interval: timedelta = timedelta(days=1),
    *,
    version: str = VERSION,
    once: bool = False,
) -> StreamingQuery:
    """Run ``refresh_views`` on each micro-batch of a stream of store reports."""

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        refresh_views(lake, batch_df, version, mark)

    stream_df = reports.select(*_RECEIVED_SCHEMA.names)
    return start_maintenance_stream(
        _get_received_sales_table(lake, version),
        "store_reports",
        stream_df,
        process_batch,
        every=refresh_interval,
        once=once,
    )


def _recompute_demand_features(
    view: Table,
    sales: DataFrame,
    changed_series: DataFrame,
    mark: ProgressMarker | None,
) -> None:
    """Recompute and upsert demand features for each of ``changed_series``, starting at its ``since`` date.

    Window frames are row-based, so no fixed date range is guaranteed to fill them. A few weeks of lookback cover
    nearly all series, and older history is read only for the rest. Cost therefore scales with batch size rather
    than history length, and a late report for one series adds no work for the others.
    """
    earliest_date = changed_series.agg(F.min("since")).first()[0]
    if earliest_date is None or view.reached(mark):
        return

    def is_recent(since: Column) -> Column:
        return col("sale_date") >= date_sub(since, 2 * _LOOKBACK_ROWS)

    # The first filter is implied by the second, but only the first can be pushed down to the Parquet scan.
    history_df = join_null_safe(
        sales.filter(is_recent(lit(earliest_date))), changed_series, SERIES_KEY, "inner"
    )
    history_df = history_df.filter(is_recent(col("since")))
    lookback_counts = history_df.groupBy(*SERIES_KEY, "since").agg(
        expr("count_if(sale_date < since)").alias("rows")
    )
    sparse_series = stage_to_parquet(
        lookback_counts.filter(col("rows") < _LOOKBACK_ROWS).drop("rows")
    )
    if not sparse_series.isEmpty():
        older_sales = join_null_safe(sales, sparse_series, SERIES_KEY, "inner").filter(
            ~is_recent(col("since"))
        )
        history_df = history_df.unionByName(older_sales)
    updates_df = features.with_demand_features(history_df).filter("sale_date >= since")
    upsert(view, updates_df.select(*DAY_KEY, *DEMAND_VIEW.features), DAY_KEY, mark)

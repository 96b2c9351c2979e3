"""Daily time series: rolling features and gap filling.

A series has one row per date, so window partition size is bounded by the date range even if the raw data is skewed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
)

from lakeloom.plans.sizing import spread

_PARTIAL_AGGREGATES = ("count", "sum", "var_pop", "max")


class RollingFeature(NamedTuple):
    """An aggregate over a frame of up to ``rows`` rows or, for ``lag``, the value that many rows earlier."""

    function: Literal["avg", "stddev_samp", "max", "lag"]
    rows: int


def with_rolling_features(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    features: Mapping[str, RollingFeature],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add rolling features of ``value_col`` using a single shuffle and sort.

    Frames are measured in rows, not days, and aggregates ignore nulls. If ``include_current`` is false, frames end
    at the previous row.

    Spark recomputes a sliding frame for every row. To reduce that cost, only one base frame is evaluated, sized to
    the greatest common divisor of all frame sizes. Longer frames combine its lagged partial aggregates.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {date_col}"
    frame_sizes = [
        feature.rows for feature in features.values() if feature.function != "lag"
    ] or [1]
    base_size = math.gcd(*frame_sizes)
    end_offset = 0 if include_current else 1
    base_frame = f"OVER ({window_spec} ROWS BETWEEN {base_size + end_offset - 1} PRECEDING AND {end_offset} PRECEDING)"
    base_aggs = [
        f"{agg}({value_col}) {base_frame} AS __{agg}_0" for agg in _PARTIAL_AGGREGATES
    ]
    lagged_aggs = [
        f"lag(__{agg}_0, {offset}) OVER ({window_spec}) AS __{agg}_{offset}"
        for agg in _PARTIAL_AGGREGATES
        for offset in range(base_size, max(frame_sizes), base_size)
    ]
    feature_exprs = [
        (
            f"lag({value_col}, {num_rows}) OVER ({window_spec})"
            if function == "lag"
            else _combine_aggregates_sql(function, range(0, num_rows, base_size))
        )
        for function, num_rows in features.values()
    ]
    aggregated = (
        spread(series, *keys).selectExpr("*", *base_aggs).selectExpr("*", *lagged_aggs)
    )
    return aggregated.selectExpr(
        *series.columns,
        *(f"{sql} AS {name}" for sql, name in zip(feature_exprs, features)),
    )


def _combine_aggregates_sql(function: str, offsets: Sequence[int]) -> str:
    """Build SQL that combines the partial aggregates at the given row ``offsets`` (Chan, Golub and LeVeque 1979)."""

    def build_sum_sql(template: str) -> str:
        return (
            "("
            + " + ".join(
                f"coalesce({template.format(offset)}, 0)" for offset in offsets
            )
            + ")"
        )

    count = build_sum_sql("__count_{0}")
    mean = f"try_divide({build_sum_sql('__sum_{0}')}, {count})"
    if function == "avg":
        return mean
    if function == "max":
        return f"greatest(NULL, {', '.join(f'__max_{offset}' for offset in offsets)})"
    sum_of_squares = build_sum_sql(
        f"__count_{{0}} * (__var_pop_{{0}} + pow(try_divide(__sum_{{0}}, __count_{{0}}) - {mean}, 2))"
    )
    return f"if({count} > 1, sqrt({sum_of_squares} / ({count} - 1)), NULL)"


def forward_fill_missing_days(
    series: DataFrame, keys: Sequence[str], date_col: str, is_observed_col: str
) -> DataFrame:
    """Forward-fill the missing dates between rows of each series. ``is_observed_col`` is false on the added rows."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = series.withColumn("__days", coalesce(datediff(next_date, date_col), lit(1)))
    exploded = spans.withColumn(
        "__offset", explode(sequence(lit(0), col("__days") - 1))
    )
    filled = exploded.withColumns(
        {
            date_col: date_add(date_col, col("__offset")),
            is_observed_col: col("__offset") == 0,
        }
    )
    return filled.drop("__days", "__offset")

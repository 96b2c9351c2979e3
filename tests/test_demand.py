"""Tests for the demand feature store, interpretable models, training and scoring."""

import json
import threading
from datetime import timedelta

import numpy as np
import pytest

from lakeloom.demand import expected_sql, features, multiplicative, queries
from lakeloom.demand.sales import (
    DAY_KEY,
    SALES_REPORTS,
    SERIES_KEY,
    get_latest_daily_sales,
)
from tests.odd_tables import SALES
from tests.rows import day, sale
from tests.support import row_multiset, append_raw_file, make_df, run_sql


@pytest.fixture
def odd_sales(spark):
    return get_latest_daily_sales(make_df(spark, SALES_REPORTS.schema, *SALES))


def with_features(df, data_dir):
    sql = f"FROM ({expected_sql.LEAK_FREE_FEATURES}) NATURAL JOIN ({expected_sql.CALENDAR_FEATURES})"
    features_pdf = (
        run_sql(data_dir, sql)
        .to_pandas()
        .assign(is_promo=lambda pdf: pdf.is_promo == 1)
    )
    return features_pdf.merge(df.toPandas(), "left", [*DAY_KEY, "units_sold"])


def test_scoring_set_can_use_forecast_date_calendar_features(lake, odd_sales):
    features.publish_views(lake, odd_sales)
    scoring_df = features.build_scoring_set(lake, day("2026-07-05"), own_calendar=True)
    assert row_multiset(scoring_df, "day_of_week", "is_weekend", "is_summer") == {
        (6, 1, 1): 4
    }


def test_tweedie_fit_matches_reference_irls_solution(spark, data_dir):
    daily_pdf = with_features(
        queries.forecast_tweedie_regression(spark, data_dir), data_dir
    )
    assert daily_pdf.fitted_units.notna().equals(
        (daily_pdf.units_sold >= 0) & (daily_pdf.avg_units_28d >= 0)
    )
    daily_pdf = daily_pdf.dropna(subset="fitted_units").assign(
        one=1, log_level=lambda pdf: np.log1p(pdf.avg_units_28d)
    )
    design = daily_pdf[
        ["one", "log_level", "is_weekend", "is_promo", "is_q4", "is_summer"]
    ].to_numpy(float)
    units = daily_pdf.units_sold.to_numpy()
    mean = units + 1.0
    for _ in range(50):
        weighted = design.T * np.sqrt(mean)
        mean = np.exp(
            design
            @ np.linalg.solve(
                weighted @ design, weighted @ (np.log(mean) + units / mean - 1)
            )
        )
    np.testing.assert_allclose(daily_pdf.fitted_units, mean, rtol=1e-7)


ZERO_SALES = [sale(day("2025-07-01") + timedelta(n), 0, "P0") for n in range(9)]
# Short series with very different sales levels, so the month factors are only weakly identified.
STAGGERED_SALES = [
    sale(
        day("2025-01-01") + timedelta(7 * p + n),
        (p + n * n) % 5 * 30 ** (p % 3),
        f"P{p}",
        promo=int(n % 9 == 0),
    )
    for p in range(50)
    for n in range(20)
]


@pytest.mark.parametrize(
    "rows",
    [None, SALES + ZERO_SALES, ZERO_SALES, STAGGERED_SALES],
    ids=["sample", "odd", "zero", "staggered"],
)
def test_fitted_totals_match_units_sold_per_factor_level(
    spark, lake, data_dir, tmp_path, rows
):
    if rows:
        data_dir = append_raw_file(tmp_path, SALES_REPORTS, *rows)
    fit = multiplicative.fit_factors(
        lake, get_latest_daily_sales(SALES_REPORTS.read(spark, data_dir))
    )
    assert fit.converged
    daily_pdf = with_features(fit.rows, data_dir)
    assert daily_pdf.expected_units.notna().equals(daily_pdf.units_sold >= 0)
    for factor in (list(SERIES_KEY), "month", "is_weekend", "is_promo"):
        totals = (
            daily_pdf.dropna(subset="expected_units")
            .groupby(factor)[["expected_units", "units_sold"]]
            .sum()
        )
        np.testing.assert_allclose(totals.expected_units, totals.units_sold, rtol=1e-8)
    assert (
        lake.read(multiplicative.DEMAND_FACTORS).where("factor != 'series'").count()
        == 16
    )


@pytest.mark.parametrize("units", [0, 5])
def test_tweedie_fits_constant_series_exactly(spark, lake, units):
    df = make_df(
        spark,
        SALES_REPORTS.schema,
        *(sale(day("2025-02-01") + timedelta(n), units) for n in range(20)),
    )
    fit = multiplicative.fit_tweedie(lake, get_latest_daily_sales(df))
    assert fit.converged
    np.testing.assert_allclose(fit.rows.toPandas().fitted_units, [units] * 19)

"""Independent DuckDB SQL over the raw tables that defines the expected results of the demand queries."""

DAILY_SALES = """
SELECT DISTINCT ON (product_id, store_id, sale_date)
    product_id, store_id, sale_date, product_name, category, units_sold, unit_price, is_promo,
    count(DISTINCT loaded_at) OVER (PARTITION BY product_id, store_id, sale_date) AS versions
FROM daily_sales ORDER BY loaded_at DESC
"""

_KEY = "product_id, store_id, sale_date"
_OVER_SALES = f"FROM ({DAILY_SALES}) WINDOW series AS (PARTITION BY product_id, store_id ORDER BY sale_date)"
_CALENDAR = """(isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month,
    quarter(sale_date)::INT AS quarter, dayofyear(sale_date)::INT AS day_of_year,
    (isodow(sale_date) > 5)::INT AS is_weekend, is_promo, (quarter(sale_date) = 4)::INT AS is_q4,
    (month(sale_date) IN (6, 7, 8))::INT AS is_summer"""


def _build_rolling_features_sql(offset: int) -> str:
    def build_aggs(function: str, prefix: str, *window_sizes: int) -> str:
        template = "{0}(units_sold) OVER (series ROWS BETWEEN {1} PRECEDING AND {2} PRECEDING) AS {3}_units_{4}d"
        return ", ".join(
            template.format(function, size + offset - 1, offset, prefix, size)
            for size in window_sizes
        )

    return f"""{build_aggs("avg", "avg", 7, 14, 28)}, {build_aggs("stddev_samp", "std", 7, 28)},
        lag(units_sold, 7) OVER series AS units_lag_7d, lag(units_sold, 14) OVER series AS units_lag_14d,
        {build_aggs("max", "max", 7, 28)}"""


DAILY_PANEL = f"""
WITH sales AS ({DAILY_SALES})
SELECT {_KEY}, sales.versions IS NOT NULL AS is_reported,
    CASE WHEN is_reported THEN sales.units_sold ELSE 0 END AS units_sold, prices.unit_price
FROM (SELECT product_id, store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
          AS sale_date FROM sales GROUP BY product_id, store_id)
LEFT JOIN sales USING ({_KEY})
ASOF LEFT JOIN (FROM sales WHERE unit_price IS NOT NULL) prices USING ({_KEY})
"""

DEMAND_FEATURES = f"SELECT {_KEY}, {_build_rolling_features_sql(0)} {_OVER_SALES}"

LEAK_FREE_FEATURES = (
    f"SELECT {_KEY}, units_sold, {_build_rolling_features_sql(1)} {_OVER_SALES}"
)

CALENDAR_FEATURES = f"SELECT {_KEY}, {_CALENDAR} FROM ({DAILY_SALES})"

TRAINING_SET = f"SELECT {_KEY}, units_sold, {_build_rolling_features_sql(0)}, {_CALENDAR} {_OVER_SALES}"

VIEW_INVENTORY = f"""
SELECT unnest(['TS_DEMAND_FEATURES', 'CALENDAR_FEATURES']) AS name, 'v1' AS version, 'PRODUCT_STORE' AS entity,
    '1 day' AS refresh_freq, unnest([9, 8]) AS feature_count, count(*) AS row_count,
    count(DISTINCT (product_id, store_id)) AS series_count, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({DAILY_SALES})
"""


def _build_scoring_set_sql(forecast_date: str, loaded_before: str = "infinity") -> str:
    return f"""
    WITH daily_sales AS (FROM daily_sales WHERE loaded_at < '{loaded_before}')
    SELECT * EXCLUDE (units_sold) RENAME (sale_date AS feature_date)
    FROM (SELECT DISTINCT product_id, store_id, DATE '{forecast_date}' AS forecast_date FROM daily_sales)
    LEFT JOIN (SELECT DISTINCT ON (product_id, store_id) * FROM ({TRAINING_SET}) WHERE sale_date <= DATE '{forecast_date}'
               ORDER BY sale_date DESC) USING (product_id, store_id)
    """


SCORING_SET = _build_scoring_set_sql("2026-04-07")

SCORING_SETS_OF_THREE_DAYS = f"""
({_build_scoring_set_sql("2025-03-01", "2025-03-01")}) UNION ALL ({_build_scoring_set_sql("2026-04-01", "2026-04-01")})
UNION ALL ({SCORING_SET})
"""

REVIEW_FEATURES = f"""
SELECT review_id, sale_date AS feature_date, avg_units_7d, avg_units_28d, std_units_7d, units_lag_7d, is_promo
FROM (SELECT DISTINCT * FROM product_reviews) review
ASOF LEFT JOIN ({TRAINING_SET}) known
    ON review.product_id = known.product_id AND review.store_id = known.store_id AND created_at::DATE >= sale_date
"""

BASELINE_FORECAST_ERRORS = f"""
WITH errors AS (
    SELECT fold, unnest(['lag_7', 'lag_14', 'mean_28']) AS method,
        abs(units_sold - unnest([units_lag_7d, units_lag_14d, avg_units_28d])) AS error
    FROM (SELECT *, 10 * (sale_date - min(sale_date) OVER ()) // (max(sale_date) OVER () - min(sale_date) OVER () + 1)
              AS fold FROM ({LEAK_FREE_FEATURES}) WHERE units_sold >= 0))
SELECT method, coalesce(sum(scored), 0)::BIGINT AS rows_scored, count(mae)::INT AS folds,
    round(avg(mae), 4) AS mae_mean, round(stddev_pop(mae), 4) AS mae_std
FROM (VALUES ('lag_7'), ('lag_14'), ('mean_28')) methods(method)
LEFT JOIN (SELECT method, count(error) AS scored, avg(error) AS mae FROM errors GROUP BY method, fold) USING (method)
GROUP BY method
"""

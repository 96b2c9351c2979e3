"""Two interpretable multiplicative demand models that complement the tree-based models."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log1p,
    try_divide,
    zip_with,
)

from lakeloom.demand.features import with_calendar_features, with_demand_features
from lakeloom.demand.sales import DAY_KEY, LABEL, SERIES_KEY, is_labelled
from lakeloom.plans.sizing import broadcast_if_small, coalesce_if_tiny
from lakeloom.plans.staging import cached, checkpoint_dataframe, stage_to_parquet
from lakeloom.sources.schema import (
    DOUBLE,
    INT,
    STRING,
    create_local_dataframe,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, TableSpec

log = logging.getLogger(__name__)

TWEEDIE_COEFFICIENTS = TableSpec(
    "models.tweedie_coefficients", build_schema(term=STRING, coefficient=DOUBLE)
)
DEMAND_FACTORS = TableSpec(
    "models.demand_factors",
    build_schema(
        factor=STRING, level=INT, product_id=STRING, store_id=STRING, value=DOUBLE
    ),
)

_TWEEDIE_TERMS = ("log_level", "is_weekend", "is_promo", "is_q4", "is_summer")

# Levels of the three calendar factors. Each combination of levels is a cell, indexed in this order.
_CALENDAR_FACTORS = {"month": range(1, 13), "weekend": range(2), "promotion": range(2)}
_CELL_SQL = "((month - 1) * 2 + is_weekend) * 2 + is_promo"
_CELLS = [
    dict(zip(_CALENDAR_FACTORS, levels))
    for levels in product(*_CALENDAR_FACTORS.values())
]
_LEVELS = [
    (factor, level) for factor, levels in _CALENDAR_FACTORS.items() for level in levels
]
_CELL_DESIGN_MATRIX = np.array(
    [[cell[factor] == level for factor, level in _LEVELS] for cell in _CELLS],
    dtype=float,
)


class FitResult(NamedTuple):
    """Fitted values, convergence status and iteration count of a model."""

    rows: DataFrame
    converged: bool
    iterations: int


def _with_flags(sales: DataFrame) -> DataFrame:
    return with_calendar_features(sales).withColumn(
        "is_promo", col("is_promo").eqNullSafe(1).cast("int")
    )


def _report_convergence(model_name: str, result: FitResult) -> FitResult:
    status = "converged" if result.converged else "did not converge"
    log.log(
        logging.INFO if result.converged else logging.WARNING,
        "%s %s in %d steps.",
        model_name,
        status,
        result.iterations,
    )
    return result


def fit_tweedie(
    lake: Lakehouse,
    sales: DataFrame,
    variance_power: float = 1.5,
    tolerance: float = 1e-9,
    max_iterations: int = 100,
) -> FitResult:
    """Fit a log-linear Tweedie GLM for ``fitted_units`` on trailing demand and four flags, and save the coefficients."""
    features_df = _with_flags(with_demand_features(sales, include_current=False))
    features_df = features_df.where(is_labelled() & (col("avg_units_28d") >= 0))
    training_df = stage_to_parquet(
        features_df.withColumn("log_level", log1p("avg_units_28d")).select(
            *DAY_KEY, LABEL, *_TWEEDIE_TERMS
        )
    )

    # Count and mean are sufficient statistics for rows with identical terms, and demand levels repeat often.
    grouped_df = checkpoint_dataframe(
        training_df.groupBy(*_TWEEDIE_TERMS).agg(
            avg(LABEL).alias("label"), count("*").alias("days")
        )
    )
    # Drop constant terms: they are collinear with the intercept and would make the system singular.
    variation_exprs = (f"min({term}) < max({term})" for term in _TWEEDIE_TERMS)
    mean_units, *non_constant_mask = grouped_df.selectExpr(
        "sum(label * days) / sum(days)", *variation_exprs
    ).first()
    terms = list(compress(_TWEEDIE_TERMS, non_constant_mask))
    if mean_units and terms:
        regression = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=variance_power,
            linkPower=0,
            weightCol="days",
            tol=tolerance,
            maxIter=max_iterations,
        )
        model = regression.fit(
            VectorAssembler(inputCols=terms, outputCol="features").transform(grouped_df)
        )
        intercept, slopes, iterations = (
            model.intercept,
            model.coefficients.toArray().tolist(),
            model.summary.numIterations,
        )
    else:
        intercept, slopes, iterations = (
            float(np.log(mean_units)) if mean_units else -np.inf,
            [],
            0,
        )

    coefficients = [("intercept", intercept), *zip(terms, slopes)]
    lake.table(TWEEDIE_COEFFICIENTS).replace(
        create_local_dataframe(lake.spark, coefficients, TWEEDIE_COEFFICIENTS.schema)
    )
    fitted_units = exp(
        sum((col(term) * slope for term, slope in zip(terms, slopes)), lit(intercept))
    )
    result = FitResult(
        training_df.select(*DAY_KEY, LABEL, fitted_units.alias("fitted_units")),
        iterations < max_iterations,
        iterations,
    )
    return _report_convergence("The Tweedie regression", result)


def _compute_cell_factors(factors: np.ndarray) -> np.ndarray:
    return np.prod(factors**_CELL_DESIGN_MATRIX, axis=1)


def _compute_expected_units_and_jacobian(
    series_df: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected units per calendar level and their Jacobian with respect to the log factors.

    With each series factor at its optimum, this reduces to allocating the series' total units across its cells.
    """
    cell_factors = _compute_cell_factors(factors)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((1 + len(_LEVELS), len(_LEVELS)))
        for batch in batches:
            cell_shares = np.stack(batch.days.tolist()) * cell_factors
            units = batch.units.to_numpy(float)
            cell_shares /= cell_shares.sum(axis=1, keepdims=True)
            cell_units = units @ cell_shares
            level_shares = cell_shares @ _CELL_DESIGN_MATRIX
            sums[0] += cell_units @ _CELL_DESIGN_MATRIX
            sums[1:] += (_CELL_DESIGN_MATRIX.T * cell_units) @ _CELL_DESIGN_MATRIX - (
                level_shares.T * units
            ) @ level_shares
        yield pd.DataFrame({"entry": range(sums.size), "value": sums.ravel()})

    partial_sums = series_df.where("units > 0").mapInPandas(
        compute_partial_sums, "entry bigint, value double"
    )
    totals = sorted(partial_sums.groupBy("entry").sum("value").collect())
    sums = np.reshape([value for _, value in totals], (-1, len(_LEVELS)))
    return sums[0], sums[1:]


def _fit_calendar_factors(
    series_df: DataFrame,
    observed_units: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, bool, int]:
    """Fit factors that reproduce ``observed_units`` per level, returning ``(factors, converged, iterations)``."""
    factors = (observed_units > 0).astype(float)
    scale = np.sqrt(np.maximum(observed_units, 1))
    if not observed_units.any():
        return factors, True, 0
    for iteration in range(max_iterations):
        expected_units, jacobian = _compute_expected_units_and_jacobian(
            series_df, factors
        )
        if np.allclose(expected_units, observed_units, rtol=tolerance, atol=0):
            return factors, True, iteration
        # Only products of factors are identifiable, so the system is singular; take the minimum-norm step.
        eigenvalues, eigenvectors = np.linalg.eigh(jacobian / np.outer(scale, scale))
        inv_eigenvalues = np.divide(
            1,
            eigenvalues,
            out=np.zeros_like(eigenvalues),
            where=eigenvalues > tolerance / 100,
        )
        step = (
            (eigenvectors * inv_eigenvalues)
            @ eigenvectors.T
            @ ((observed_units - expected_units) / scale)
            / scale
        )
        # This damping guarantees that each Newton step improves the likelihood (Bach 2010).
        step_range = max(np.ptp(_CELL_DESIGN_MATRIX @ step), tolerance)
        factors = factors * np.exp(step * np.log1p(step_range) / step_range)
    return factors, False, max_iterations


def fit_factors(
    lake: Lakehouse,
    sales: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 100,
) -> FitResult:
    """Fit ``expected_units`` as series x month x weekend x promotion by Poisson likelihood, and save the factors.

    Each series is first aggregated to one row with its total units and its day count in each of the 48 calendar cells.
    Series factors have a closed form given the calendar factors, so Newton's method only solves for the latter,
    which takes a few passes.
    """
    training_df = stage_to_parquet(
        _with_flags(sales.where(is_labelled())).selectExpr(
            *DAY_KEY, LABEL, f"{_CELL_SQL} AS cell"
        )
    )
    observed_units = np.zeros(len(_LEVELS))
    for cell, units in training_df.groupBy("cell").sum(LABEL).collect():
        observed_units += units * _CELL_DESIGN_MATRIX[cell]

    day_counts = expr(
        f"array({', '.join(f'count_if(cell = {cell})' for cell in range(len(_CELLS)))})"
    ).alias("days")
    with cached(
        coalesce_if_tiny(
            training_df.groupBy(*SERIES_KEY).agg(
                day_counts, F.sum(LABEL).alias("units")
            )
        )
    ) as series_df:
        factors, converged, iterations = _fit_calendar_factors(
            series_df, observed_units, tolerance, max_iterations
        )
        cell_factors = lit(_compute_cell_factors(factors).tolist())
        exposure = aggregate(
            zip_with("days", cell_factors, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        series_factor = coalesce(try_divide("units", exposure), lit(0.0)).alias("value")
        series_factors = series_df.select(
            lit("series").alias("factor"),
            lit(None).alias("level"),
            *SERIES_KEY,
            series_factor,
        )
        calendar_factors = [
            (*level, None, None, factor)
            for level, factor in zip(_LEVELS, factors.tolist())
        ]
        saved_factors = lake.save(
            DEMAND_FACTORS,
            series_factors.unionByName(
                create_local_dataframe(
                    lake.spark, calendar_factors, DEMAND_FACTORS.schema
                )
            ),
        )

    series_lookup = broadcast_if_small(
        saved_factors.where("factor = 'series'").select(*SERIES_KEY, "value")
    )
    expected_units = (col("value") * cell_factors[col("cell")]).alias("expected_units")
    fitted_df = training_df.join(series_lookup, list(SERIES_KEY)).select(
        *DAY_KEY, LABEL, expected_units
    )
    return _report_convergence(
        "The factor model", FitResult(fitted_df, converged, iterations)
    )

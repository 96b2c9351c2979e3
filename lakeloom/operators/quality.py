"""Column validation rules, declarative data tests and column profiling. Each scans its table once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    grouping,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakeloom.operators.joins import lookup_join

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class ColumnRule:
    column: str
    name: str
    is_broken: Column


def get_schema_rules(schema: StructType) -> list[ColumnRule]:
    """Return the not-null and maximum-length rules declared by a schema. Nulls never violate a length rule."""
    rules = []
    for field in schema:
        if not field.nullable:
            rules.append(ColumnRule(field.name, "not_null", isnull(field.name)))
        if (limit := field.metadata.get("max_length")) is not None:
            rules.append(
                ColumnRule(
                    field.name,
                    f"max_length_{limit}",
                    (length(field.name) > limit).eqNullSafe(True),
                )
            )
    return rules


def violates_any_rule(rules: Sequence[ColumnRule]) -> Column:
    return reduce(lambda acc, rule: acc | rule.is_broken, rules, lit(False))


def concat_matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def _format_violated_rules(rules: Sequence[ColumnRule]) -> Column:
    return concat_matched_condition_names(
        {f"{rule.column}:{rule.name}": rule.is_broken for rule in rules}
    )


def find_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the rows that violate any rule, listing each violation in ``broken_rules`` as ``column:rule``."""
    return df.filter(violates_any_rule(rules)).withColumn(
        "broken_rules", _format_violated_rules(rules)
    )


def enforce_rules(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails the job on the first row that violates a rule."""
    message = concat(lit("A row breaks "), _format_violated_rules(rules))
    return df.filter(assert_true(~violates_any_rule(rules), message).isNull())


def count_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per rule with column_name, rule, rows_checked and violations."""
    results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count("*").alias("rows_checked"),
            count_if(rule.is_broken).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


@dataclass(frozen=True)
class ColumnTests:
    """Data tests for one column. ``references`` names the table and column that must contain every non-null value."""

    unique: bool = False
    not_null: bool = False
    references: tuple[str, str] | None = None


def run_data_tests(
    tables: Mapping[str, DataFrame],
    tests_by_model: Mapping[str, Mapping[str, ColumnTests]],
) -> DataFrame:
    """Run each table's column tests and return model, column_name, test, rows_checked, failures and status.

    Depending on the test, ``failures`` counts duplicated non-null values, null rows, or rows whose value is missing
    from the parent table.
    """
    results = reduce(
        DataFrame.unionByName,
        (
            _run_table_tests(tables, model, tests)
            for model, tests in tests_by_model.items()
        ),
    )
    return results.withColumn("status", expr("if(failures = 0, 'pass', 'fail')"))


def _run_table_tests(
    tables: Mapping[str, DataFrame], model: str, column_tests: Mapping[str, ColumnTests]
) -> DataFrame:
    """Compute value counts for all tested columns in one pass, then evaluate the tests against those counts."""
    grouping_col = coalesce(
        *(when(grouping(name) == 0, name) for name in column_tests)
    ).alias("__column")
    value_counts = (
        tables[model]
        .groupingSets([[name] for name in column_tests], *column_tests)
        .agg(grouping_col, count("*").alias("__n"))
    )

    results = []
    for name, tests in column_tests.items():
        failure_exprs = {}
        if tests.unique:
            failure_exprs["unique"] = f"if(`{name}` IS NOT NULL AND __n > 1, 1, 0)"
        if tests.not_null:
            failure_exprs["not_null"] = f"if(`{name}` IS NULL, __n, 0)"
        if tests.references:
            parent, key = tests.references
            value_counts = lookup_join(
                value_counts,
                name,
                tables[parent].select(key).distinct(),
                key,
                **{f"__parent_{name}": key},
            )
            failure_exprs["relationships"] = (
                f"if(`{name}` IS NOT NULL AND `__parent_{name}` IS NULL, __n, 0)"
            )
        sum_template = f"coalesce(sum({{}}) FILTER (WHERE __column = '{name}'), 0)"
        results += [
            f"struct('{name}' AS column_name, '{test}' AS test, {sum_template.format('__n')} AS rows_checked, "
            f"{sum_template.format(failure_expr)} AS failures)"
            for test, failure_expr in failure_exprs.items()
        ]
    summary = value_counts.selectExpr(f"array({', '.join(results)}) AS results")
    return summary.select(lit(model).alias("model"), inline("results"))


def profile_columns(
    df: DataFrame, by: Sequence[str] = (), *, distinct: bool = True
) -> DataFrame:
    """Profile each non-grouping column per group: column_name, exact row_count and null_rows, and distinct_estimate.

    Distinct counts are estimated with mergeable HyperLogLog sketches, so the values themselves are not shuffled.
    """
    profiles = []
    for name in df.columns:
        if name not in by:
            metrics = f"'{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS null_rows"
            if distinct:
                sketch = f"hll_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {_SKETCH_BITS})"
                metrics += f", hll_sketch_estimate({sketch}) AS distinct_estimate"
            profiles.append(f"struct({metrics})")
    summary = df.groupBy(*by).agg(
        expr(f"array({', '.join(profiles)})").alias("__profiles")
    )
    return summary.select(*by, inline("__profiles"))


def compare_counts(
    source: DataFrame, target: DataFrame, source_filter: Column | None = None
) -> DataFrame:
    """Return one row with source_rows, kept_rows (rows matching ``source_filter``, null if omitted) and target_rows."""
    filtered_count = (
        lit(None).cast("bigint") if source_filter is None else count_if(source_filter)
    )
    counts = source.agg(
        count("*").alias("source_rows"), filtered_count.alias("kept_rows")
    ).unionByName(target.agg(count("*").alias("target_rows")), allowMissingColumns=True)
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))

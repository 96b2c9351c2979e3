"""Helpers for mapping codes to labels, parsing numbers and JSON, and converting units."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_CELSIUS_SQL = "round(({} - 32) * 5 / 9, 2)"


def map_codes_to_labels(
    code: Column, labels: Mapping[int | str, str], default: str | None
) -> Column:
    """Map ``code`` to its label, using ``default`` for null and unmapped codes."""
    return coalesce(
        *(when(code == key, label) for key, label in labels.items()), lit(default)
    )


def map_ranges_to_labels(
    value: Column, ranges: Mapping[str, tuple[int, int]], default: str
) -> Column:
    """Return the label of the first inclusive range containing ``value``, or ``default`` if none matches."""
    return coalesce(
        *(when(value.between(*bounds), label) for label, bounds in ranges.items()),
        lit(default),
    )


def try_parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``NaN`` and ``44F``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def with_parsed_json(df: DataFrame, output_col: str, text: Column | str) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless it is exactly one JSON document.

    Duplicate keys keep their last value. This requires a session setting, which is enabled as a side effect. Spark's
    parser also ignores content after the first document. To detect this, the text is parsed as the first element of
    an array whose second element must be a random sentinel that the input cannot forge.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(lit("["), text, lit(f',"{sentinel}"]'))
    parsed_array = try_variant_get(try_parse_json(wrapped_json), "$", "array<variant>")

    def extract_document(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1).try_cast("string") == sentinel),
            get(parsed, 0),
        )

    # Transform a single-element array so the JSON is parsed once despite being referenced several times.
    return df.withColumn(
        output_col, get(transform(array(parsed_array), extract_document), 0)
    )


def fahrenheit_to_celsius(column: str) -> Column:
    """Convert Fahrenheit to Celsius, rounded to two decimal places."""
    return expr(_CELSIUS_SQL.format(column))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``fahrenheit_to_celsius(degrees)`` as a temporary SQL function. Spark inlines it into query plans."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fahrenheit_to_celsius(degrees DOUBLE) RETURNS DOUBLE "
        f"RETURN {_CELSIUS_SQL.format('degrees')}"
    )

"""Schema helpers. Not-null constraints, length limits, defaults and descriptions are stored in the ``StructType``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()

# Sentinel column default that stands for the timestamp of the run inserting the row.
RUN_CLOCK = "<run clock>"


def column(
    name: str,
    data_type: DataType,
    *,
    required: bool = False,
    max_length: int | None = None,
    default: bool | int | float | str | None = None,
) -> StructField:
    """Define a column with optional constraints and a default value."""
    metadata = {"max_length": max_length, "default": default}
    return StructField(
        name,
        data_type,
        not required,
        {k: v for k, v in metadata.items() if v is not None},
    )


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by the unconstrained columns in ``column_types``."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def with_descriptions(
    schema: StructType, descriptions: Mapping[str, str]
) -> StructType:
    """Attach descriptions as column comments, which also appear in ``DESCRIBE`` output."""
    unknown_columns = sorted(set(descriptions) - set(schema.names))
    if unknown_columns:
        raise ValueError(
            f"Cannot describe columns that do not exist: {unknown_columns}"
        )
    return StructType(
        [
            (
                StructField(
                    f.name,
                    f.dataType,
                    f.nullable,
                    {**f.metadata, "comment": descriptions[f.name]},
                )
                if f.name in descriptions
                else f
            )
            for f in schema
        ]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small config or metrics DataFrame as a local relation, which has a known size and no Python tasks."""
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema.toNullable())


def build_data_dictionary(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per column of ``schema`` with its position, type and description."""
    rows = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
        )
        for position, field in enumerate(schema)
    ]
    return create_local_dataframe(
        spark,
        rows,
        build_schema(
            column_name=STRING, position=INT, data_type=STRING, description=STRING
        ),
    )

"""Helpers for reading a corpus, building row keys, creating training splits and joining results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from lakeloom.plans.sizing import spread
from lakeloom.sources.folders import escape_glob

# Key columns that identify a document in result tables. They sort by id, nulls last.
ROW_KEY = ("doc", "text_hash")

_HASH_RANGE = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small to be scanned in parallel."""
    return spread(docs, bytes_per_core=4 * 2**20)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the non-null expressions that compute ``ROW_KEY`` for a document."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [
        doc_id.alias("doc"),
        shiftright(xxhash64(text_or_empty()), 32).cast("int").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"))


def generate_temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    When a lambda references a column directly, the optimizer may recompute it for every array element, and a binary
    column is copied for each one.
    """
    return transform(array(value), func)[0]


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a top-level column."""
    temp_col = generate_temp_column_name()
    struct_df = docs.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results_by_row_key(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``results``, which must be unique on ``ROW_KEY``, as a struct column that is null for unmatched rows.

    Return the joined DataFrame and the name of the new column.
    """
    result_col = generate_temp_column_name()
    join_conditions = [
        key_expr == col(result_col)[key]
        for key, key_expr in zip(ROW_KEY, row_key_columns())
    ]
    return (
        docs.join(
            results.select(struct(*results.columns).alias(result_col)),
            join_conditions,
            "left",
        ),
        result_col,
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``; false for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def in_sample(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of the documents by id hash."""
    return pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) < fraction * _HASH_RANGE


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids from ``labels``, sampled by hash.

    Rows with a null id or a ``label`` other than 0 or 1 are ignored. An id with both labels is labelled 1.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = valid_labels.filter(
        in_sample(1.1 * max_examples / max(valid_labels.count(), 1))
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def collect_examples(
    examples: DataFrame, features: Column, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels from ``sample_labelled_examples``: one row per id, deterministically shuffled."""
    features_df = examples.select(
        "doc_id", struct("label", features.alias("features")).alias("row")
    )
    deduplicated_df = features_df.groupBy("doc_id").agg(F.max("row").alias("row"))
    table = (
        deduplicated_df.select(xxhash64(lit(1), "doc_id").alias("order"), "row.*")
        .toArrow()
        .sort_by("order")
    )
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features),
        table["label"].to_numpy(),
    )

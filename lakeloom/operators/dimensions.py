"""Star schema dimensions with an unknown member and stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from lakeloom.operators.ordering import with_global_row_number
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.sources.schema import BOOLEAN, STRING, create_local_dataframe
from lakeloom.sources.tables import ProgressMarker, Table

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"

# Default values for the unknown member by column type; numeric columns default to 0.
_UNKNOWN_DEFAULTS = {STRING: UNKNOWN_TEXT, BOOLEAN: False}


def build_unknown_member(
    spark: SparkSession, schema: StructType, keys: Sequence[str], **values: object
) -> DataFrame:
    """Build the row that unmatched facts reference: -1 in ``keys``, and ``values`` or type defaults elsewhere."""
    values = dict.fromkeys(keys, UNKNOWN_KEY) | values
    return create_local_dataframe(
        spark,
        [[values.get(f.name, _UNKNOWN_DEFAULTS.get(f.dataType, 0)) for f in schema]],
        schema,
    )


@dataclass(frozen=True)
class DimensionMerge:
    """Specification for merging the current ``members``, one row per ``natural_key``, into a dimension table.

    A new table is seeded with ``unknown``. Existing members are overwritten (SCD Type 1), except for the surrogate
    key and the columns in ``set_once``.
    """

    table: Table
    members: DataFrame
    natural_key: str
    surrogate_key: str
    unknown: DataFrame
    set_once: Sequence[str] = ()

    def current(self) -> DataFrame:
        return self.members.filter(col(self.natural_key) != UNKNOWN_KEY).drop(
            self.surrogate_key
        )


def merge_dimensions(
    merges: Sequence[DimensionMerge], mark: ProgressMarker | None = None
) -> None:
    """Merge dimensions that share a surrogate key sequence, preserving all existing members and their keys.

    New members are assigned consecutive keys in natural key order. The sequence resumes from the maximum key stored
    in any of the dimensions, so it stays consistent with them even if a run is interrupted.
    """
    spark = merges[0].table.spark
    max_key, new_members = run_concurrently(
        spark,
        [partial(_get_max_surrogate_key, merges), partial(_number_new_members, merges)],
    )
    write_jobs = []
    for index, merge in enumerate(merges):
        surrogate_key = (col("number") + max_key).alias(merge.surrogate_key)
        inserts = new_members.filter(col("dimension") == index).select(
            surrogate_key, f"member_{index}.*"
        )
        write_jobs.append(
            partial(
                merge.table.replace,
                _update_existing_members(merge).unionByName(inserts),
                mark=mark,
            )
        )
    run_concurrently(spark, write_jobs)


def _get_max_surrogate_key(merges: Sequence[DimensionMerge]) -> int:
    key_dfs = [
        merge.table.read().select(merge.surrogate_key)
        for merge in merges
        if merge.table.exists()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("key")
        .selectExpr("greatest(max(key), 0)")
        .first()[0]
        if key_dfs
        else 0
    )


def _number_new_members(merges: Sequence[DimensionMerge]) -> DataFrame:
    """Number new members across all dimensions, returning number, dimension and a ``member_<dimension>`` struct."""
    new_member_dfs = []
    for index, merge in enumerate(merges):
        new_members = merge.current()
        if merge.table.exists():
            new_members = new_members.join(
                merge.table.read(), merge.natural_key, "left_anti"
            )
        columns = (
            f"{index} AS dimension",
            f"{merge.natural_key} AS key_{index}",
            f"struct(*) AS member_{index}",
        )
        new_member_dfs.append(new_members.selectExpr(*columns))
    all_new_members = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), new_member_dfs
    )
    order = ["dimension", *(f"key_{index}" for index in range(len(merges)))]
    return with_global_row_number(all_new_members, order, "number", distinct=True)


def _update_existing_members(merge: DimensionMerge) -> DataFrame:
    if not merge.table.exists():
        return merge.unknown
    current = merge.current()
    attributes = [
        name
        for name in current.columns
        if name not in (merge.natural_key, *merge.set_once)
    ]
    updates = current.select(merge.natural_key, struct(*attributes).alias("__current"))
    assignments = {
        name: expr(f"if(__current IS NULL, `{name}`, __current.`{name}`)")
        for name in attributes
    }
    return (
        merge.table.read()
        .join(updates, merge.natural_key, "left")
        .withColumns(assignments)
        .drop("__current")
    )

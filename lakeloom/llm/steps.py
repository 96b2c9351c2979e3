"""Materialize the result of each job step to shared storage.

Materializing truncates lineage, so losing an executor only affects the running step, and a finished step's shuffle
files can be cleaned up immediately. Jobs also materialize an aggregate before joining it back to its source rows. Both
sides of the join are then plain shuffles, which lets adaptive query execution split a skewed key across many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from lakeloom.plans.sizing import estimated_bytes
from lakeloom.plans.staging import get_checkpoint_dir, create_scratch_dir
from lakeloom.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

# Minimum input size that justifies a separate pass.
_PASS_BYTES = 16 * 2**20

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Size the codegen aggregation hash map to fit a task's keys, since it is much faster than the fallback map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that is kept for the lifetime of the application."""
    return _store(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary(
        f"lakeloom-{uuid.uuid4().hex}"
    ) as folder:
        yield lambda rows: _store(rows, folder)


def choose_num_passes(rows: DataFrame, max_passes: int) -> int:
    """Choose the number of passes from the estimated size of ``rows``, capped at ``max_passes``."""
    return min(1 + estimated_bytes(rows) // _PASS_BYTES, max_passes)


def run_in_passes(
    step: Callable[[int], DataFrame], num_passes: int, materialize: Materializer
) -> DataFrame:
    """Materialize each pass of ``step`` in turn and union the results, so only one pass has shuffle files at a time."""
    return reduce(
        DataFrame.unionByName,
        [materialize(step(pass_idx)) for pass_idx in range(num_passes)],
    )


def assign_pass(key: str, num_passes: int) -> Column:
    """Return each row's pass index, derived from the hash column ``key``."""
    return pmod(key, lit(num_passes))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with configured(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

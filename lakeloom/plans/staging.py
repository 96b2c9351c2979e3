"""Staging, checkpointing and caching of intermediate results, all resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.folders import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).make_temporary(
            f"lakeloom-{uuid.uuid4().hex}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage for the lifetime of the application."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"lakeloom-{uuid.uuid4().hex}"
    )


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as temporary Parquet to truncate lineage, get a known size and allow column pruning."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, making its partitions and the row order within them stable."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()

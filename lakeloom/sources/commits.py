"""A streamable, append-only commit log. A commit's files become visible only after all of them are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.sources.folders import Folder, escape_glob
from lakeloom.sources.schema import create_local_dataframe


class CommitLog:
    """A log of commits numbered from 1. Each is staged under ``drafts/`` and then moved to ``commits/``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema.toNullable()
        self._folder = Folder(spark, path)
        self._pattern = f"{escape_glob(self._folder.path)}/commits/*"

    def last_number(self) -> int:
        return max(map(int, self._folder.names("commits")), default=0)

    def commit(self, commit_number: int, df: DataFrame) -> None:
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        df.to(self._schema).write.parquet(f"{self._folder.path}/{staging_dir}")
        self._folder.publish(staging_dir, f"commits/{commit_number:012d}")

    def read(self) -> DataFrame:
        if not self.last_number():
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._pattern)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(self._pattern)

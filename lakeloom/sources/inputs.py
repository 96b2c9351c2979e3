"""Raw input tables, stored as ``<table>.parquet`` in one directory and read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.sources.folders import Folder, escape_glob


@dataclass(frozen=True)
class InputTable:
    """A raw table, stored as a single Parquet file or a directory of Parquet files."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{escape_glob(data_dir)}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return Folder(spark, data_dir).exists(f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
        pattern = f"{escape_glob(data_dir)}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )

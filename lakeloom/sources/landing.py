"""Read a landing directory and ingest each file exactly once."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    nanvl,
    posexplode,
    regexp_replace,
    split,
    substr,
    unix_micros,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeloom.functions.times import from_epoch_micros
from lakeloom.operators.joins import join_skewed, lookup_join
from lakeloom.sources.folders import Folder, escape_glob
from lakeloom.sources.schema import (
    BIGINT,
    BINARY,
    STRING,
    create_local_dataframe,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, TableSpec

_LEDGER_SCHEMA = build_schema(file_name=STRING, load_no=BIGINT)


def scan_folder(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Return one row per file under ``folder``: relative_path, file_url, size_bytes, last_modified (UTC), file_bytes.

    File contents are read only if ``file_bytes`` is used. Spark skips empty files and files whose names start
    with a dot or an underscore.
    """
    files_df = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=name_glob,
    )
    absolute_path = regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
    prefix = Folder(spark, folder).absolute_path().rstrip("/") + "/"
    return files_df.select(
        substr(absolute_path, lit(len(prefix) + 1)).alias("relative_path"),
        col("_metadata.file_path").alias("file_url"),
        col("length").alias("size_bytes"),
        from_epoch_micros(unix_micros("modificationTime")).alias("last_modified"),
        col("content").alias("file_bytes"),
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the file metadata from ``scan_folder``, using one task per core regardless of file size."""
    return (
        scan_folder(spark, folder)
        .drop("file_bytes")
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def with_file_bytes(files_df: DataFrame) -> DataFrame:
    """Add the ``file_bytes`` of each ``file_url``. Unlike a join with ``scan_folder``, this opens only those files."""

    def read_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["file_url"].to_pylist()):
                filesystem, path = _resolve_filesystem(url)
                with filesystem.open_input_stream(path, compression=None) as file:
                    yield batch[index : index + 1].append_column(
                        "file_bytes", pyarrow.array([file.read()])
                    )

    return files_df.mapInArrow(
        read_files, build_schema(*files_df.schema, file_bytes=BINARY).toNullable()
    )


def _resolve_filesystem(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def parse_csv(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``file_text`` as CSV into line_no, line, is_malformed and the columns of ``schema``.

    Each record is one line. The header and empty lines are skipped, quotes are optional, and empty fields are null.
    A line is malformed if it has the wrong field count or a value of the wrong type. Use this when line numbers
    matter; ``spark.read.csv`` can split large files but does not report line numbers.
    """
    lines_df = files_df.select(
        posexplode(split("file_text", r"\r?\n")).alias("line_no", "line")
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    record = from_csv("line", build_schema(*schema, malformed=STRING).toDDL(), options)
    parsed_df = lines_df.where("line_no > 0 AND line != ''").withColumn(
        "record", record
    )
    is_malformed = col("record.malformed").isNotNull().alias("is_malformed")
    return parsed_df.select(
        "line_no", "line", is_malformed, *(f"record.{name}" for name in schema.names)
    )


def infer_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of all Parquet files at ``path``."""
    return spark.read.option("mergeSchema", True).parquet(path).schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching column names case-insensitively.

    Missing columns become null. Integers cast to timestamps are treated as epoch microseconds, and fractional values
    cast to integers are rounded rather than truncated.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        source = source_fields.get(field.name.lower())
        if source is None:
            value = lit(None)
        elif isinstance(field.dataType, TimestampNTZType) and isinstance(
            source.dataType, IntegralType
        ):
            value = from_epoch_micros(df[source.name])
        elif isinstance(field.dataType, TimestampNTZType) and isinstance(
            source.dataType, TimestampType
        ):
            value = from_epoch_micros(unix_micros(df[source.name]))
        elif isinstance(field.dataType, IntegralType) and isinstance(
            source.dataType, FractionalType
        ):
            value = F.round(nanvl(df[source.name], lit(None)))
        else:
            value = df[source.name]
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


class ParquetFile(NamedTuple):
    """A file with its schema fingerprint (``layout``), or an ``error`` if it is not valid Parquet."""

    file_url: str
    file_name: str
    layout: str | None
    error: str | None


PARQUET_FILE_SCHEMA = build_schema(**dict.fromkeys(ParquetFile._fields, STRING))


def _read_schema_fingerprint(url: str) -> tuple[str | None, str | None]:
    filesystem, path = _resolve_filesystem(url)
    try:
        columns = [
            (field.name, str(field.type))
            for field in pyarrow.parquet.read_schema(path, filesystem=filesystem)
        ]
    except pyarrow.ArrowInvalid as error:
        return None, str(error)
    return hashlib.sha256(repr(columns).encode()).hexdigest(), None


def inspect_parquet_files(files_df: DataFrame) -> DataFrame:
    """Read the footer of each ``file_url`` on the executors and return the ``ParquetFile`` fields as columns."""

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entries = [
                (url, name, *_read_schema_fingerprint(url))
                for url, name in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(entries, columns=PARQUET_FILE_SCHEMA.names)

    return files_df.select("file_url", "file_name").mapInPandas(
        read_footers, PARQUET_FILE_SCHEMA
    )


def iter_file_batches(
    files_df: DataFrame, batch_size: int
) -> Iterator[list[ParquetFile]]:
    """Yield materialized inspection results in batches of about ``batch_size``, never splitting a ``file_name``."""
    name_col = col("file_name")
    while (
        upper_bound := files_df.orderBy(name_col)
        .limit(batch_size)
        .agg(F.max(name_col))
        .first()[0]
    ) is not None:
        batch_df, files_df = files_df.where(name_col <= upper_bound), files_df.where(
            name_col > upper_bound
        )
        yield [
            ParquetFile(*row) for row in batch_df.select(*ParquetFile._fields).collect()
        ]


def read_parquet_files(
    spark: SparkSession, files: Iterable[ParquetFile], schema: StructType
) -> DataFrame:
    """Read files and conform them to ``schema`` plus ``file_name``, using one scan per distinct source schema."""
    files_by_fingerprint = defaultdict(list)
    for file in files:
        files_by_fingerprint[file.layout].append(file)

    output_schema = build_schema(*schema, file_name=STRING)
    dfs = [create_local_dataframe(spark, [], output_schema)]
    for file_group in files_by_fingerprint.values():
        df = spark.read.parquet(
            *(escape_glob(unquote(file.file_url)) for file in file_group)
        )
        df = df.withColumn("file_url", col("_metadata.file_path"))
        file_names_df = create_local_dataframe(spark, file_group, PARQUET_FILE_SCHEMA)
        dfs.append(
            conform_to_schema(
                lookup_join(
                    df, "file_url", file_names_df, "file_url", file_name="file_name"
                ),
                output_schema,
            )
        )
    return reduce(DataFrame.unionByName, dfs)


class FileLedger:
    """Track which files, keyed by ``file_name``, each numbered load has ingested into a table.

    A load is recorded here first, but is committed only once the table publishes its load number. A failure between
    the two steps therefore causes no data loss or duplicates. ``committed_loads`` holds the committed load numbers.
    """

    def __init__(self, lake: Lakehouse, table_name: str, committed_loads: range):
        self._ledger = lake.table(
            TableSpec(f"{table_name}_loads", _LEDGER_SCHEMA, partition_by="load_no")
        )
        self._finished = committed_loads

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return the rows of ``files_df`` whose ``file_name`` has not been ingested by a committed load."""
        committed_loads = [
            load_no for load_no in self._ledger.partitions if load_no in self._finished
        ]
        return (
            join_skewed(
                files_df, self._ledger.read(committed_loads), ["file_name"], "left_anti"
            )
            if committed_loads
            else files_df
        )

    def enter(self, files_df: DataFrame) -> bool:
        """Record the next load's files, replacing any from a failed attempt. Return False if there are no files."""
        load_no = self._finished.stop
        entries_df = files_df.select(
            "file_name", lit(load_no).alias("load_no")
        ).distinct()
        self._ledger.append(entries_df, replacing=[load_no], clustered=True)
        return load_no in self._ledger.partitions

"""Plain Parquet tables with atomic, manifest-based commits.

Overwriting Parquet in place loses data if a job fails midway, and prevents reading the rows being replaced. Instead,
each write goes to a new directory under ``data/`` and then commits a small manifest listing the table's directories.
Failed writes are never listed. Few storage systems can replace a file atomically, so manifests are versioned and the
latest one defines the table. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakeloom.plans.staging import create_scratch_dir
from lakeloom.sources.folders import Folder, escape_glob
from lakeloom.sources.schema import create_local_dataframe, with_descriptions

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "lakeloom_partition"
_NO_PARTITION = -1
_BULK_SHARE = 0.1
_MOST_ROWS_SORTED_IN_PLACE = 250_000
_SLICE, _SLICES = "lakeloom_slice", 8
_PERIOD_SQL = {
    "month": "year({0}) * 100 + month({0})",
    "day": "year({0}) * 10000L + month({0}) * 100 + day({0})",
}


class TableNotFound(LookupError):
    """Raised when a table was never created or has been dropped."""


class ProgressMarker(NamedTuple):
    """A writer's position, committed together with the data to make retries idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``name`` is dot-separated, such as ``silver.trip_data``. If ``schema`` is omitted, it is taken from the data.
    Changes rewrite only the affected partitions. There are three partitioning options:

    - ``partition_by``, an integer SQL expression over the columns;
    - ``period_of``, a time column, partitioned at ``period`` granularity;
    - ``bucket_by``, a column hashed into the given number of ``buckets``.

    The settings ``spark.lakeloom.period`` and ``spark.lakeloom.buckets`` override the declared values, and a table
    keeps the partitioning it was created with. ``sort_by`` sorts each file by the given column, which enables data
    skipping for filters on it.
    """

    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    period_of: str | None = None
    period: Literal["day", "month"] = "day"
    bucket_by: str | None = None
    buckets: int = 32
    sort_by: str | None = None

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def partition_sql(self, spark: SparkSession) -> str | None:
        if self.period_of:
            return _PERIOD_SQL[
                spark.conf.get("spark.lakeloom.period", self.period)
            ].format(self.period_of)
        if self.bucket_by:
            num_buckets = int(
                spark.conf.get("spark.lakeloom.buckets", str(self.buckets))
            )
            return f"pmod(xxhash64({self.bucket_by}), {num_buckets})"
        return self.partition_by


@dataclass(frozen=True)
class _Manifest:
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, int] = dataclasses.field(default_factory=dict)
    marks: dict[str, int] = dataclasses.field(default_factory=dict)


class Table:
    """A handle to a stored table that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = Folder(spark, path)
        self._number, self._manifest = 0, _Manifest()

    def _current(self) -> _Manifest:
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        version, step = self._number, 1
        while step:
            if self._folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._number:
            self._manifest = _Manifest(
                **json.loads(self._folder.read_text(_manifest_path(version)))
            )
            self._number = version
        return self._manifest

    def _existing(self) -> _Manifest:
        if not self.exists():
            raise TableNotFound(f"There is no table {self.spec.name} at {self.path}.")
        return self._manifest

    def _publish(self, manifest: _Manifest) -> None:
        self._folder.publish_text(
            _manifest_path(self._number + 1), json.dumps(dataclasses.asdict(manifest))
        )
        self._manifest, self._number = manifest, self._number + 1
        log.info("Published %s.", self.spec.name)

    def exists(self) -> bool:
        return self._current().schema is not None

    @property
    def schema(self) -> StructType:
        """The stored schema, including constraints and column descriptions."""
        return StructType.fromJson(self._existing().schema)

    @property
    def partition_sql(self) -> str | None:
        """The table's partitioning expression."""
        return self._existing().partition_by

    @property
    def partitions(self) -> set[int]:
        """The partitions that contain data files."""
        return set(self._current().folders.values())

    def position(self, writer: str) -> int:
        """Return the last position committed by ``writer``, or 0 if there is none."""
        return self._current().marks.get(writer, 0)

    def next_mark(self, writer: str) -> ProgressMarker:
        return ProgressMarker(writer, self.position(writer) + 1)

    def reached(self, mark: ProgressMarker | None) -> bool:
        return mark is not None and self.position(mark.writer) >= mark.position

    def partition_of_row(self) -> Column:
        return _partition_expr(self._existing())

    def count_by_partition(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` that belong to each partition of this table."""
        return dict(df.groupBy(self.partition_of_row()).count().collect())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the existing partitions that ``df`` maps to. No Spark job runs for an unpartitioned table."""
        if not self.partitions or self.partition_sql is None:
            return self.partitions
        return self.partitions & set(self.count_by_partition(df))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes do not affect the result."""
        manifest = self._existing()
        selected_partitions = None if partitions is None else set(partitions)
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{escape_glob(self.path)}/{folder}"
            for folder, partition in manifest.folders.items()
            if selected_partitions is None or partition in selected_partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def create(self) -> None:
        """Create an empty table from the spec if it does not already exist."""
        if not self.exists():
            self._publish(
                _Manifest(
                    self.spec.schema.jsonValue(), self.spec.partition_sql(self.spark)
                )
            )

    def replace(
        self,
        df: DataFrame,
        *,
        mark: ProgressMarker | None = None,
        clustered: bool = False,
    ) -> None:
        """Create or overwrite the table with ``df``, using the declared schema if there is one."""
        schema = self.spec.schema or df.schema.toNullable()
        empty_manifest = _Manifest(
            schema.jsonValue(),
            self.spec.partition_sql(self.spark),
            marks=self._current().marks,
        )
        self._write(empty_manifest, df, [mark], clustered, {})

    def append(
        self,
        df: DataFrame,
        *,
        replacing: Collection[int] = (),
        mark: ProgressMarker | None = None,
        second_mark: ProgressMarker | None = None,
        clustered: bool = False,
        sizes: Mapping[int, int] | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``df``, creating the table if needed.

        This is a no-op if either progress marker has been reached. Set ``clustered`` if each task holds rows from only
        a few partitions, to skip the shuffle that otherwise prevents small files.

        Each task buffers all of its rows to sort them by partition before writing. To bound memory use, pass the
        ``sizes`` from ``count_by_partition``. Each partition with a large share of the rows is then streamed to its
        files in a separate pass, which requires ``df`` to be deterministic. The remaining rows are rebalanced into
        tasks of bounded size, unless there are only a few.
        """
        if not self.exists():
            schema = self.spec.schema or df.schema.toNullable()
            manifest = _Manifest(
                schema.jsonValue(), self.spec.partition_sql(self.spark)
            )
        elif self.reached(mark) or self.reached(second_mark):
            return
        else:
            manifest, replaced_partitions = self._manifest, set(replacing)
            manifest = dataclasses.replace(
                manifest,
                folders={
                    k: v
                    for k, v in manifest.folders.items()
                    if v not in replaced_partitions
                },
            )
        self._write(manifest, df, [mark, second_mark], clustered, sizes or {})

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        markers: list[ProgressMarker | None],
        clustered: bool,
        sizes: Mapping[int, int],
    ) -> None:
        schema = StructType.fromJson(manifest.schema)
        missing_columns = sorted(set(schema.names) - set(df.columns))
        if missing_columns:
            raise ValueError(
                f"Rows for {self.spec.name} lack the columns {missing_columns}."
            )
        df = df.to(schema.toNullable())
        folder = f"data/{uuid.uuid4().hex}"
        sort_cols = [self.spec.sort_by] if self.spec.sort_by else []
        if manifest.partition_by is None:
            (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(
                f"{self.path}/{folder}"
            )
            new_folders = {folder: _NO_PARTITION}
        else:
            df = df.withColumn(_PARTITION_COLUMN, _partition_expr(manifest))
            total_rows = sum(sizes.values())
            large_partitions = {
                partition: size
                for partition, size in sizes.items()
                if size >= _BULK_SHARE * total_rows
            }
            remaining_df = (
                df.filter(~col(_PARTITION_COLUMN).isin(*large_partitions))
                if large_partitions
                else df
            )
            if total_rows - sum(large_partitions.values()) > _MOST_ROWS_SORTED_IN_PLACE:
                remaining_df = _rebalance_with_salt(remaining_df)
            elif not clustered:
                # Unlike repartitioning, rebalancing splits skewed partitions across tasks and coalesces small ones.
                remaining_df = remaining_df.hint("rebalance", _PARTITION_COLUMN)
            remaining_df.sortWithinPartitions(
                _PARTITION_COLUMN, *sort_cols
            ).write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
            for partition in large_partitions:
                partition_df = df.filter(col(_PARTITION_COLUMN) == partition).drop(
                    _PARTITION_COLUMN
                )
                partition_df = (
                    partition_df.sortWithinPartitions(*sort_cols)
                    if sort_cols
                    else partition_df
                )
                partition_df.write.parquet(
                    f"{self.path}/{folder}/{_PARTITION_COLUMN}={partition}"
                )
            partition_dirs = [
                name
                for name in self._folder.names(folder)
                if name.startswith(_PARTITION_COLUMN)
            ]
            new_folders = {
                f"{folder}/{name}": int(name.partition("=")[2])
                for name in partition_dirs
            }
        positions = manifest.marks | dict(filter(None, markers))
        self._publish(
            dataclasses.replace(
                manifest, folders=manifest.folders | new_folders, marks=positions
            )
        )

    def truncate(self) -> None:
        """Remove all rows and reset the progress markers, keeping the schema."""
        self._publish(dataclasses.replace(self._existing(), folders={}, marks={}))

    def describe(self, descriptions: Mapping[str, str]) -> None:
        """Update column descriptions without rewriting any data."""
        updated_schema = with_descriptions(self.schema, descriptions)
        self._publish(
            dataclasses.replace(self._existing(), schema=updated_schema.jsonValue())
        )

    def drop(self) -> None:
        """Drop the table. Data files remain until the storage retention policy deletes them."""
        if self.exists():
            self._publish(_Manifest())


def _manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _partition_expr(manifest: _Manifest) -> Column:
    return expr(
        f"coalesce(cast({manifest.partition_by or 'null'} as bigint), {_NO_PARTITION})"
    )


def _rebalance_with_salt(df: DataFrame) -> DataFrame:
    """Rebalance on a salted partition key, since a plain rebalance cannot divide a key's rows from one input split."""
    salted_df = df.withColumn(_SLICE, pmod(xxhash64(*df.columns), lit(_SLICES)))
    return salted_df.hint("rebalance", _PARTITION_COLUMN, _SLICE).drop(_SLICE)


class Lakehouse:
    """Named tables under one root directory: ``silver.trip_data`` is stored at ``<root>/silver/trip_data``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse on shared storage that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark))

    def table(self, spec: TableSpec | str) -> Table:
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        return Table(self.spark, f"{self.root}/{spec.name.replace('.', '/')}", spec)

    def read(self, spec: TableSpec | str) -> DataFrame:
        return self.table(spec).read()

    def save(self, spec: TableSpec | str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

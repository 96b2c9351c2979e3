"""Shared test helpers for comparing results with DuckDB, building small DataFrames and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.sources.folders import Folder
from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import create_local_dataframe


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, open_columns: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match the SQL, in any row order. ``open_columns`` must exist but are not compared."""
    assert set(open_columns) <= set(result.columns)
    actual, expected = result.drop(*open_columns).toArrow(), run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(pair for pair in row_pairs if pair[0][name] != pair[1][name])}"
            )


def make_df(
    spark: SparkSession, schema: str | StructType, *rows: Sequence
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def append_raw_file(folder: Path, table: InputTable, *rows: Sequence) -> str:
    """Append ``rows`` as one Parquet file to a raw table in ``folder``, and return the folder path."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return str(folder)


@contextlib.contextmanager
def stopped_before_publishing(*table_names: str) -> Iterator[None]:
    """Inject a failure between writing and committing data to any given table, and assert that the block raises it."""
    original_publish = Folder.publish_text
    path_suffixes = tuple("/" + name.replace(".", "/") for name in table_names)

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(path_suffixes) and "data/" in text:
            raise RuntimeError("stopped for the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def list_paths_recursive(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    assert row_multiset(df) == Counter(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextlib.contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

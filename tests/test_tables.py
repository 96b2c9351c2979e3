"""Tests for lakehouse table storage and mutations."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, length, lit

from lakeloom.cli import main
from lakeloom.operators import mutations
from lakeloom.sources.schema import (
    BIGINT,
    BOOLEAN,
    RUN_CLOCK,
    STRING,
    TIMESTAMP,
    column,
    build_schema,
)
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableNotFound, TableSpec
from tests.rows import at
from tests.support import (
    assert_rows,
    list_paths_recursive,
    make_df,
    settings,
    stopped_before_publishing,
)

SCHEMA = build_schema(id=BIGINT, value=STRING)
PARTITIONED_TABLE = TableSpec("test.items", SCHEMA, "id div 10")


@pytest.fixture(
    params=[TableSpec("test.items", SCHEMA), PARTITIONED_TABLE],
    ids=["plain", "partitioned"],
)
def table(request, spark, lake):
    table = lake.table(request.param)
    table.replace(make_df(spark, SCHEMA, (1, "a"), (11, "b"), (None, None)))
    return table


def test_replace_accepts_rows_read_from_same_table(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1").withColumn("value", lit("z")))
    assert_rows(table.read(), (1, "z"))
    assert snapshot_df.count() == 3


def test_interrupted_write_leaves_table_unchanged(spark, lake, table):
    with stopped_before_publishing("test.items"):
        mutations.upsert(table, make_df(spark, SCHEMA, (1, "new"), (2, "new")), ["id"])
    assert_rows(lake.read("test.items"), (1, "a"), (11, "b"), (None, None))


def test_append_with_progress_marker_is_idempotent_until_truncate(spark, lake, table):
    for handle in (table, lake.table(table.spec)):
        handle.append(make_df(spark, SCHEMA, (2, "c")), mark=ProgressMarker("feed", 1))
    assert table.read().count() == 4
    table.truncate()
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    table.append(make_df(spark, SCHEMA, (2, "c")), mark=ProgressMarker("feed", 1))
    assert_rows(table.read(), (2, "c"))


def test_new_table_handle_loads_latest_manifest(lake, table):
    for revision in range(11):
        table.describe({"id": f"Wording {revision}."})
        assert lake.table(table.spec).schema["id"].metadata == {
            "comment": f"Wording {revision}."
        }


def test_rewrite_compacts_partitions_and_preserves_rows(spark, lake, table):
    table.append(make_df(spark, SCHEMA, (2, "c")))
    main(["rewrite", "--lake", lake.root, table.spec.name])
    assert_rows(table.read(), (1, "a"), (2, "c"), (11, "b"), (None, None))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == len(
        table.partitions
    )


def test_partition_granularity_is_fixed_at_table_creation(spark, lake):
    spec = TableSpec("test.events", period_of="time", period="month")
    with settings(spark, {"spark.lakeloom.period": "day"}):
        lake.table(spec).append(
            make_df(spark, "time timestamp_ntz", (at("2025-03-04 23:59"),), (None,))
        )
    lake.table(spec).append(make_df(spark, "time timestamp_ntz", (at("2025-03-05"),)))
    assert lake.table(spec).partitions == {-1, 20250304, 20250305}


def test_restore_replaces_table_with_backup(spark, lake, table):
    backup = lake.table("backups.monday.items")
    backup.replace(table.read())
    mutations.delete_where(table, col("id") == 1)
    mutations.restore_from(table, backup)
    table.append(make_df(spark, SCHEMA, (2, "c")))
    assert_rows(lake.read("test.items"), (1, "a"), (2, "c"), (11, "b"), (None, None))
    assert not backup.exists()


def test_reading_missing_or_dropped_table_raises(lake, table):
    table.drop()
    for name in ("test.items", "test.never_written"):
        with pytest.raises(TableNotFound):
            lake.read(name)


def test_append_rejects_missing_columns(spark, table):
    with pytest.raises(ValueError, match="value"):
        table.append(spark.range(1))


def test_root_path_supports_spaces_and_glob_characters(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "my lake [1]"))
    assert_rows(
        lake.save(PARTITIONED_TABLE, make_df(spark, SCHEMA, (1, "a"))), (1, "a")
    )


def test_insert_missing_keeps_duplicates_and_matches_nulls_only_if_null_safe(
    spark, table
):
    source_df = make_df(
        spark, SCHEMA, (1, "ignored"), (2, "c"), (2, "c"), (None, "again")
    )
    mutations.insert_missing(table, source_df, ["id"], null_safe=True)
    assert_rows(table.read(), (1, "a"), (11, "b"), (None, None), (2, "c"), (2, "c"))
    mutations.insert_missing(table, source_df, ["id"])
    assert_rows(table.read().filter("id IS NULL"), (None, None), (None, "again"))


def test_upsert_replaces_whole_rows(spark, table):
    for _ in range(2):
        mutations.upsert(
            table, make_df(spark, SCHEMA, (1, None), (25, "c"), (None, "d")), ["id"]
        )
        assert_rows(table.read(), (1, None), (11, "b"), (25, "c"), (None, "d"))


def test_upsert_first_rewrites_only_partitions_with_replaced_rows(spark, lake):
    table = lake.table(PARTITIONED_TABLE)
    table.replace(make_df(spark, SCHEMA, (1, "m"), (11, "m"), (21, "m"), (31, "m")))
    files_before = set(table.read().inputFiles())
    mutations.upsert_first(
        table,
        make_df(spark, SCHEMA, (1, "a"), (1, "b"), (11, "z"), (22, "new")),
        ["id"],
        ["value"],
    )
    assert_rows(table.read(), (1, "a"), (11, "m"), (21, "m"), (22, "new"), (31, "m"))
    assert [
        Path(file).parent.name.partition("=")[2]
        for file in files_before - set(table.read().inputFiles())
    ] == ["0"]


def test_update_uses_original_values_and_null_predicate_is_noop(table):
    assignments = {"id": length("value") + 100, "value": col("id").cast("string")}
    assert mutations.update_where(table, col("id") > 5, assignments) == 1
    assert mutations.delete_where(table, col("id") < 5) == 1
    assert_rows(table.read(), (101, "11"), (None, None))
    paths_before = list_paths_recursive(table.path)
    assert mutations.delete_where(table, col("id") < 5) == 0
    assert list_paths_recursive(table.path) == paths_before


def test_insert_applies_defaults_and_rejects_nulls_in_required_columns(spark, lake):
    schema = build_schema(
        column("id", BIGINT, required=True),
        column("active", BOOLEAN, default=True),
        column("seen", TIMESTAMP, default=RUN_CLOCK),
        note=STRING,
    )
    lake.table(TableSpec("test.people", schema)).create()
    table = lake.table("test.people")
    now = at("2025-03-09 02:30")
    mutations.insert_into(table, make_df(spark, "id bigint", (1,)), now)
    mutations.insert_into(
        table, make_df(spark, "id bigint, active boolean", (2, None)), now
    )
    with pytest.raises(Exception, match="id:not_null"):
        mutations.insert_into(table, make_df(spark, "id bigint", (3,), (None,)), now)
    assert_rows(table.read(), (1, True, now, None), (2, None, now, None))


def test_upsert_skips_join_for_new_partitions(spark, lake):
    table = lake.table(PARTITIONED_TABLE)
    table.replace(make_df(spark, SCHEMA, (1, "b"), (2, "b")))
    source_df = make_df(
        spark, SCHEMA, (1, "a"), (2, "c"), (21, "y"), (21, "x"), (None, "z")
    )
    with mock.patch.object(
        mutations, "with_keys", wraps=mutations.with_keys
    ) as join_spy:
        mutations.upsert_first(table, source_df, ["id"], ["value"])
        mutations.upsert(table, make_df(spark, SCHEMA, (3, "d"), (31, "e")), ["id"])
    assert [call.args[1].count() for call in join_spy.call_args_list] == [2, 1]
    mutations.upsert_first(table, make_df(spark, SCHEMA, (41, "f")), ["id"], ["value"])
    assert_rows(
        table.read(),
        (1, "a"),
        (2, "b"),
        (3, "d"),
        (21, "x"),
        (31, "e"),
        (41, "f"),
        (None, "z"),
    )

"""Tests for the generic operators against brute-force reference implementations."""

import random
import statistics

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from lakeloom.operators import changes
from lakeloom.operators.dimensions import (
    DimensionMerge,
    merge_dimensions,
    build_unknown_member,
)
from lakeloom.operators.joins import asof_join
from lakeloom.operators.ordering import with_global_row_number
from lakeloom.operators.quality import ColumnTests, profile_columns, run_data_tests
from lakeloom.operators.series import RollingFeature, with_rolling_features
from lakeloom.sources.schema import BIGINT, STRING, build_schema
from lakeloom.sources.tables import TableSpec
from tests.support import (
    assert_rows,
    row_multiset,
    make_df,
    settings,
    stopped_before_publishing,
)


def test_asof_join_matches_latest_whole_row_without_lookahead(spark):
    rng = random.Random(1)
    views = [
        [
            (key, time, rng.choice([None, time]))
            for key in (1, 2, None)
            for time in rng.sample(range(30), 6)
        ]
        for _ in range(2)
    ]
    spine = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(-2, 33)]))
        for _ in range(300)
    ]

    def get_asof_value(view, key, time):
        candidates = [
            row
            for row in view
            if None not in (key, time) and row[0] == key and row[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    view_dfs = [
        make_df(spark, f"key int, time int, value_{n} int", *view)
        for n, view in enumerate(views)
    ]
    joined_df = asof_join(
        make_df(spark, "key int, asked int", *spine), view_dfs, ["key"], "asked", "time"
    )
    assert_rows(
        joined_df,
        *((*row, *(get_asof_value(view, *row) for view in views)) for row in spine),
    )


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("sizes", [(4, 12), (3, 5)])
def test_rolling_features_match_brute_force_windows(spark, sizes, include_current):
    rng = random.Random(2)
    values = (
        [rng.choice([None, 10**9 + rng.randint(-5, 5)]) for _ in range(40)]
        + [None] * 13
        + [-3] * 14
    )
    aggregates = {
        "avg": (statistics.fmean, 1),
        "max": (max, 1),
        "stddev_samp": (statistics.stdev, 2),
    }
    features = {
        f"{name}_{size}": RollingFeature(name, size)
        for name in aggregates
        for size in sizes
    }
    series_df = make_df(
        spark,
        "key int, day int, value bigint",
        *((1, 3 * n, value) for n, value in enumerate(values)),
    )
    rows = sorted(
        with_rolling_features(
            series_df,
            ["key"],
            "day",
            "value",
            features,
            include_current=include_current,
        ).collect()
    )
    for end, row in enumerate(rows, include_current):
        for feature, (name, size) in features.items():
            agg_fn, min_count = aggregates[name]
            non_null = [
                value for value in values[max(end - size, 0) : end] if value is not None
            ]
            assert row[feature] == (
                pytest.approx(agg_fn(non_null), abs=1e-6)
                if len(non_null) >= min_count
                else None
            )


def test_global_row_number_has_no_gaps_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            spark.range(200_000).selectExpr("xxhash64(id) AS value"),
            [desc("value")],
            "number",
        )
    numbered_pdf = numbered_df.withColumn("partition", spark_partition_id()).toPandas()
    assert numbered_pdf.partition.nunique() > 1
    assert numbered_pdf.number.tolist() == list(range(1, 200_001))
    assert numbered_pdf.value.is_monotonic_decreasing
    assert with_global_row_number(spark.range(0), ["id"], "number").isEmpty()


def test_shared_surrogate_key_sequence_survives_interrupted_merge(spark, lake):
    schema = build_schema(sk=BIGINT, id=BIGINT, label=STRING)

    def merge(**members):
        unknown_member = build_unknown_member(spark, schema, ["sk", "id"])
        tables = {
            name: lake.table(TableSpec(f"gold.{name}", schema)) for name in members
        }
        dfs = {
            name: make_df(spark, "id bigint, label string", *rows)
            for name, rows in members.items()
        }
        merge_dimensions(
            [
                DimensionMerge(tables[name], dfs[name], "id", "sk", unknown_member)
                for name in members
            ]
        )

    with stopped_before_publishing("gold.a"):
        merge(a=[(7, "x")], b=[(9, "x"), (8, "x"), (-1, "impostor")])
    merge(a=[(7, "x"), (None, "no id")], b=[(9, None), (2, "y")])
    assert_rows(lake.read("gold.a"), (-1, -1, "Unknown"), (4, 7, "x"))
    assert_rows(
        lake.read("gold.b"), (-1, -1, "Unknown"), (2, 8, "x"), (3, 9, None), (5, 2, "y")
    )


def test_merging_captured_changes_reproduces_new_snapshot(spark, lake):
    rng = random.Random(3)

    def make_snapshot():
        rows = (
            (key, rng.choice([None, "a", "A", "a "]))
            for key in rng.sample(range(80), 50)
        )
        return make_df(spark, "id bigint, value string", *rows)

    old_df = make_snapshot()
    new_df = make_snapshot()
    table = lake.table(TableSpec("test.items", bucket_by="id"))
    table.replace(old_df)
    changes.merge_changes(
        table, changes.capture_changes(old_df, new_df, ["id"]), ["id"]
    )
    assert row_multiset(table.read()) == row_multiset(new_df)


def test_merge_handles_all_change_types_for_existing_and_missing_keys(spark, lake):
    table = lake.table("test.items")
    table.replace(
        make_df(spark, "id bigint, value string", *((key, "old") for key in range(5)))
    )
    change_types = [
        ("INSERT", True),
        ("DELETE", False),
        ("DELETE", True),
        ("INSERT", False),
    ]
    rows = [
        (start + n, "new", *change_type)
        for start in (0, 10)
        for n, change_type in enumerate(change_types)
    ]
    changes_df = make_df(
        spark, "id bigint, value string, change_action string, is_update boolean", *rows
    )
    result = changes.merge_changes(table, changes_df, ["id"])
    assert (result.inserted, result.updated, result.deleted) == (2, 1, 1)
    assert_rows(
        table.read(),
        (0, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
        (10, "new"),
        (13, "new"),
    )


def test_data_tests_report_constraint_violations(spark):
    tables = {
        "parent": make_df(spark, "id int", (1,), (1,), (1,), (2,), (None,), (None,)),
        "child": make_df(
            spark,
            "parent_id int, name string",
            (1, None),
            (5, "a"),
            (5, "b"),
            (None, "c"),
        ),
        "empty": make_df(spark, "id int"),
    }
    tests_by_table = {
        "parent": {"id": ColumnTests(unique=True, not_null=True)},
        "child": {
            "parent_id": ColumnTests(references=("parent", "id")),
            "name": ColumnTests(unique=True),
        },
        "empty": {"id": ColumnTests(not_null=True)},
    }
    assert_rows(
        run_data_tests(tables, tests_by_table),
        ("parent", "id", "unique", 6, 1, "fail"),
        ("parent", "id", "not_null", 6, 2, "fail"),
        ("child", "parent_id", "relationships", 4, 2, "fail"),
        ("child", "name", "unique", 4, 0, "pass"),
        ("empty", "id", "not_null", 0, 0, "pass"),
    )


def test_profile_reports_exact_null_and_approximate_distinct_counts(spark):
    df = spark.range(300_000).selectExpr(
        "'one' AS file",
        "id",
        "id % 9000 / 7 AS fraction",
        "get(array('', ' ', 'a', 'A'), int(id % 5)) AS text",
        "double(NULL) AS nothing",
    )
    profile = {row.column_name: row for row in profile_columns(df, ["file"]).collect()}
    expected = {
        "id": (0, 300_000),
        "fraction": (0, 9000),
        "text": (60_000, 4),
        "nothing": (300_000, 0),
    }
    for name, (null_count, distinct_count) in expected.items():
        assert (profile[name].row_count, profile[name].null_rows) == (
            300_000,
            null_count,
        )
        assert profile[name].distinct_estimate == pytest.approx(
            distinct_count, rel=0.03
        )

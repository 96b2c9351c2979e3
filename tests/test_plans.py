"""Tests for the physical plan properties needed at scale: pushdown, broadcasts, shuffles and skew handling."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from lakeloom.demand.queries import demand_features_leak_free
from lakeloom.operators.joins import asof_join, join_skewed, lookup_join
from lakeloom.operators.ordering import (
    with_global_row_number,
    compute_quantile_boundaries,
    with_range_bucket,
)
from lakeloom.plans.staging import get_checkpoint_dir, create_scratch_dir
from lakeloom.search.index import build_postings, with_chunk_frequency
from lakeloom.taxi import dimensions, gold, inspection, trips
from lakeloom.taxi.inputs import TAXI_TRIPS
from lakeloom.taxi.queries.bronze import trip_counts_by_month, trip_early_pickups
from lakeloom.taxi.queries.raw import read_zones, read_valid_trips
from tests.rows import trip
from tests.support import append_raw_file, make_df, get_physical_plan, settings

# Simulate terabyte-scale inputs by disabling broadcast joins and shuffle partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.lakeloom.broadcastLimitBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, a third of which share one hot key."""
    df = spark.range(300_000, numPartitions=16)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS day", "xxhash64(id) AS payload"
    )


def max_partition_rows(df):
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "LessThan(tpep_pickup_datetime" in get_physical_plan(
        trip_early_pickups(spark, data_dir)
    )
    assert "struct<tpep_pickup_datetime:timestamp_ntz>" in get_physical_plan(
        trip_counts_by_month(spark, data_dir)
    )


def test_fact_table_uses_nine_broadcast_joins_and_no_shuffle(spark, lake, data_dir):
    gold.rebuild_gold(
        lake, read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    dimension_dfs = {
        dimension: lake.read(dimension.table) for dimension in dimensions.DIMENSIONS
    }
    plan = get_physical_plan(
        gold.with_fact_keys(read_valid_trips(spark, data_dir), dimension_dfs)
    )
    assert plan.count("BroadcastHashJoin") == 9
    assert not re.search(r"\bExchange", plan)


def test_large_lookup_table_is_not_broadcast(spark):
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10), "id", spark.range(10**9), "id", found="id")
    )


def test_trips_are_partially_deduplicated_before_shuffle(spark, data_dir):
    plan = get_physical_plan(trips.clean_trips(TAXI_TRIPS.read(spark, data_dir)))
    assert re.search(r"WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


def test_rolling_features_share_one_shuffle_and_one_sort(spark, data_dir):
    post_dedup_plan = get_physical_plan(
        demand_features_leak_free(spark, data_dir)
    ).partition("HashAggregate")[0]
    assert post_dedup_plan.count("Exchange") == post_dedup_plan.count("Sort [") == 1


def test_build_postings_does_not_shuffle(spark):
    schema = "relative_path string, chunk_no int, file_url string, chunk string, language string"
    assert "Exchange" not in get_physical_plan(
        build_postings(make_df(spark, schema, ("a", 0, "a", "text", "English")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_splits_hot_key_and_matches_unsalted_join(spark, skewed, how):
    left_df = skewed.selectExpr("nullif(key, 1) AS key", "payload")
    right_df = spark.range(50_000).selectExpr(
        "int(nullif(id, 1)) AS key", "-id AS partner"
    )
    expected_df = left_df.join(
        right_df.withColumnRenamed("key", "same"), expr("key <=> same"), how
    ).drop("same")
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(*))")
    with settings(spark, LARGE_TABLE_CONF):
        salted_df = join_skewed(left_df, right_df, ["key"], how)
        assert max_partition_rows(salted_df) < 50_000
        assert (
            salted_df.selectExpr(*checksum_exprs).first()
            == expected_df.selectExpr(*checksum_exprs).first()
        )


def test_salted_join_redistributes_duplicates_from_single_partition(spark):
    duplicates_df = spark.range(90_000, numPartitions=1).selectExpr(
        "if(id < 30000, 0, id) AS key"
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_rows(
                join_skewed(
                    duplicates_df, spark.range(1, 50).toDF("key"), ["key"], "left_anti"
                )
            )
            < 10_000
        )


def test_lookup_join_splits_hot_key_and_never_matches_null_keys(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("nullif(id, 1) AS id", "id AS name")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(
            skewed, expr("nullif(key, 2)"), lookup_df, "id", name="name"
        )
        assert max_partition_rows(joined_df) < 50_000
        assert joined_df.where(
            "NOT name <=> if(key < 1000 AND key NOT IN (1, 2), key, NULL)"
        ).isEmpty()


def test_global_row_number_stays_parallel_on_compressible_data(spark):
    compressible_df = spark.range(600_000, numPartitions=4).selectExpr(
        "1 AS value", "id"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        assert (
            max_partition_rows(
                with_global_row_number(compressible_df, ["value", "id"], "position")
            )
            < 150_000
        )


def test_asof_join_splits_hot_key(spark, skewed):
    view_df = spark.range(1000).selectExpr("id AS key", "0 AS since", "id AS feature")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_rows(asof_join(skewed, [view_df], ["key"], "day", "since"))
            < 50_000
        )


def test_chunk_frequency_splits_hot_term(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_rows(
                with_chunk_frequency(skewed.withColumnRenamed("key", "term"))
            )
            < 50_000
        )


def test_range_buckets_are_balanced_for_unevenly_spaced_commits(spark):
    log_df = spark.range(80_000).selectExpr("id * id AS commit_seq")
    bucketed_df = with_range_bucket(
        log_df,
        "commit_seq",
        compute_quantile_boundaries(log_df, "commit_seq", 8),
        "slice",
    )
    assert bucketed_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 16_000


def test_sort_distributes_duplicate_trips_across_partitions(spark, tmp_path):
    bronze_df = TAXI_TRIPS.read(
        spark, append_raw_file(tmp_path, TAXI_TRIPS, *[trip()] * 30_000)
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_rows(inspection.sort_trips_newest_first(bronze_df)) < 3000


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)

"""Tests for skewed joins and for recomputing sliced and salted stages after shuffle data loss."""

from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from riskloom.cli import discover_jobs
from riskloom.operators.profiles import with_merchant_profile
from riskloom.operators.skew import fits_broadcast, find_hot_keys, key_hash, lookup_join
from tests.support import assert_same_rows, settings, sql_result


@pytest.fixture
def payments(spark):
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN 0 ELSE id % 997 END AS key"
    return spark.range(12_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(600).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sliced, payments, names, how):
    joined_df = lookup_join(payments, names, "key", how)
    assert joined_df.columns[:2] == payments.columns
    assert_same_rows(
        joined_df, payments.join(names, "key", how).select(*joined_df.columns)
    )


def test_find_hot_keys_returns_only_skewed_keys(sliced, payments):
    hot_df = payments.join(
        find_hot_keys(payments, ["key"]), key_hash(["key"]) == col("_hot_key")
    )
    assert {row.key for row in hot_df.collect()} == {None, 0}


def test_salted_join_spreads_hot_key_across_partitions(spark, sliced, payments, names):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup_join(payments, names, "key").withColumn(
            "task", spark_partition_id()
        )
        assert joined_df.filter("key = 0").select("task").distinct().count() > 2


@pytest.mark.parametrize("size", [6_000, 24_000])
@pytest.mark.parametrize("hot_share", [0, 0.25], ids=["even", "hot"])
def test_merchant_join_partition_size_stays_bounded(spark, sliced, size, hot_share):
    hot_count = int(size * hot_share)
    df = spark.range(size, numPartitions=32).selectExpr(
        f"if(id < {hot_count}, 'hot', string(id div 10)) AS merchant_name",
        "2D AS amount",
    )
    is_correct = expr(
        f"merchant_txn_count = if(merchant_name = 'hot', {hot_count}, 10)"
    )
    with settings(
        spark, {"spark.riskloom.maxTaskRows": 500, "spark.sql.shuffle.partitions": 2}
    ):
        by_partition = with_merchant_profile(df, df).groupBy(spark_partition_id())
        row_counts = [
            count for _, count in by_partition.agg(count_if(is_correct)).collect()
        ]
    assert sum(row_counts) == size and max(row_counts) < 2_800


@pytest.mark.parametrize(
    ("n_rows", "threshold", "fits"),
    [
        (100, "800", True),
        (101, "800b", False),
        (2**17, "1m", True),
        (2**18, "1MB", False),
        (2**40, "2g", False),
        (0, "-1", False),
    ],
)
def test_fits_broadcast_compares_size_to_threshold(spark, n_rows, threshold, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(spark.range(n_rows)) == fits


def test_fits_broadcast_rejects_very_large_size_estimate(spark):
    assert not fits_broadcast(spark.range(2**50).join(spark.range(2**50), "id"))


def simulate_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering one map output per shuffle, forcing a partial rerun."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        # Shuffles from earlier tests may be empty or get cleaned up concurrently.
        with suppress(Py4JJavaError, PySparkException):
            tracker.unregisterMapOutput(shuffle_ids.next(), 0, block_manager_id)


@pytest.mark.parametrize(
    "name", ["attach_account", "merchant_features", "funds_check_replay"]
)
def test_lost_shuffle_output_is_recomputed_exactly(spark, sliced, awkward_dir, name):
    result_df = discover_jobs()[name](spark, awkward_dir)
    result_df.collect()
    simulate_shuffle_output_loss(spark)
    recomputed = [row.asDict() for row in result_df.collect()]
    assert_same_rows(recomputed, sql_result(name, awkward_dir).to_pylist())

"""Tests for joins and upserts that avoid shuffling most rows."""

import pytest
from riskloom.operators.key_filter import BloomKeyFilter
from riskloom.operators.updates import VERSIONED_FEATURES, assemble_feature_table
from riskloom.schemas import LONG, TEXT, record
from riskloom.sources.keyed_table import KeyedTable
from tests.support import (
    assert_rows,
    assert_same_rows,
    with_read_counter,
    physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def overfull(monkeypatch):
    """Shrink the Bloom filters to force a high false positive rate."""
    monkeypatch.setattr("riskloom.operators.key_filter._WORD_NO_BITS", 1)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    bloom_filter = BloomKeyFilter(df.filter("id % 4 = 0"), ["id"])
    assert bloom_filter.rejected(df).filter("id % 4 = 0").isEmpty()
    assert 25_000 <= bloom_filter.passing(df).count() < 25_100


def test_upsert_drops_replaced_groups_when_all_rows_change_group(
    spark, overfull, tmp_path
):
    schema = record(id=LONG, owner=LONG, value=TEXT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], replaced_together=["owner"]
    )
    for size, owner in (
        (900, "nullif(id div 3, 0)"),
        (150, "id div 3 + 1000"),
        (30, "id"),
    ):
        table.upsert(
            spark.range(size).selectExpr(
                "id", f"{owner} AS owner", f"'{size}' AS value"
            )
        )
        assert_same_rows(
            table.read(), KeyedTable(spark, str(tmp_path), schema, ["id"]).read()
        )
    assert table.read().count() == 900


@pytest.mark.parametrize(("threshold", "older_scans"), [("1m", 1), (-1, 2)])
def test_layers_are_rescanned_only_when_false_positives_exceed_broadcast_threshold(
    spark, overfull, tmp_path, threshold, older_scans
):
    schema = record(id=LONG, owner=LONG, value=TEXT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], replaced_together=["owner"]
    )
    for size, owner in (
        (900, "nullif(id div 3, 299)"),
        (450, "nullif(id div 3, 0)"),
        (30, "id"),
    ):
        table.upsert(
            spark.range(size).selectExpr(
                "id", f"{owner} AS owner", f"'{size}' AS value"
            )
        )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        settings(spark, {"spark.sql.maxMetadataStringLength": 1000}),
    ):
        df = table.read()
        plan = physical_plan(df)
        assert_same_rows(df, KeyedTable(spark, str(tmp_path), schema, ["id"]).read())
    assert [plan.count(f"writes-{n}-{n}") for n in (1, 2, 3)] == [
        older_scans,
        older_scans,
        1,
    ]


def test_grouped_upserts_preserve_null_and_duplicate_keys_and_allow_empty_batches(
    spark, tmp_path
):
    schema = record(id=LONG, owner=TEXT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], replaced_together=["owner"]
    )
    unchanged = [
        (None, "no id"),
        (2, "copies"),
        (2, "copies"),
        *((n, "") for n in range(9, 999)),
    ]
    updates = [(1, "new"), (1, "new"), (None, None)]
    for rows in ([*unchanged, (1, None)], [], updates, []):
        table.upsert(spark.createDataFrame(rows, schema))
    assert_rows(table.read(), *unchanged, *updates)


@pytest.mark.parametrize(("replaced", "together"), [(200, []), (3_000, ["owner"])])
def test_read_after_upsert_avoids_full_table_shuffle(
    spark, tmp_path, replaced, together
):
    padding_expr = (
        "array_join(transform(sequence(1, 40), n -> md5(concat(id, '-', n))), '')"
    )
    df = spark.range(4_000).selectExpr(
        "id", "id div 10 AS owner", f"{padding_expr} AS value"
    )
    table = KeyedTable(
        spark, str(tmp_path), df.schema, ["id"], replaced_together=together
    )
    table.upsert(df)
    table.upsert(df.filter(f"id < {replaced}"))
    bytes_before = get_shuffle_write_bytes(spark)
    actual = table.read().toArrow()
    assert sorted(actual["id"].to_pylist()) == list(range(4_000))
    assert get_shuffle_write_bytes(spark) - bytes_before < actual.nbytes / 5


def test_non_broadcast_merchants_keep_their_stats(spark):
    column_exprs = {
        "transaction_id": "id",
        "merchant_name": "string(nullif(id % 8, 7))",
    }
    columns = (
        f"{column_exprs.get(name, 0)} AS {name}" for name in VERSIONED_FEATURES.names
    )
    merchants = spark.range(6).selectExpr(
        "string(id) AS merchant_name",
        "id + 1 AS merchant_txn_count",
        "id / 2 merchant_avg_amount",
    )
    joined = assemble_feature_table(
        spark.range(40).selectExpr(*columns), merchants, broadcast_merchants=2
    )
    actual = joined.select(
        "transaction_id", "merchant_txn_count", "merchant_avg_amount"
    ).collect()
    expected = [
        (n, n % 8 + 1, n % 8 / 2) if n % 8 < 6 else (n, 0, 0) for n in range(40)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("broadcast_merchants", "passes"), [(7, 1), (2, 2)])
def test_features_are_rescanned_only_for_non_broadcast_merchants(
    spark, broadcast_merchants, passes
):
    column_exprs = {
        "transaction_id": "id",
        "merchant_name": "string(nullif(id % 8, 7))",
    }
    columns = (
        f"{column_exprs.get(name, 0)} AS {name}" for name in VERSIONED_FEATURES.names
    )
    features, read_counter = with_read_counter(spark.range(40).selectExpr(*columns))
    merchants = spark.range(6).selectExpr(
        "string(id) AS merchant_name",
        "id + 1 AS merchant_txn_count",
        "0D AS merchant_avg_amount",
    )
    joined = assemble_feature_table(features, merchants, broadcast_merchants)
    expected = [(n, n % 8 + 1 if n % 8 < 6 else 0) for n in range(40)]
    assert_rows(joined.select("transaction_id", "merchant_txn_count"), *expected)
    assert read_counter.value == 40 * passes

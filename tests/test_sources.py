"""Tests for file I/O, scratch directories and keyed table upserts."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from riskloom.cli import discover_jobs
from riskloom.plans.datasets import publish_dataset
from riskloom.schemas import CUSTOMER, DOUBLE, LONG, TEXT, record
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from riskloom.sources.text_files import read_csv, read_json, write_csv, write_json
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_csv_rows,
    make_df,
    physical_plan,
    settings,
    sql_result,
    read_parquet_records,
)

ENTRY_SCHEMA = record(key=LONG, value=TEXT)


def make_entries_df(spark, entries):
    return make_df(
        spark,
        [{"key": key, "value": value} for key, value in entries.items()],
        ENTRY_SCHEMA,
    )


def content(table, predicate=None):
    return {
        key: row["value"]
        for key, row in index_by_key(table.read(predicate), "key").items()
    }


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], cluster_by=["key"], max_layers=3
    )


def test_upserts_keep_latest_row_across_compactions(spark, table):
    expected = {}
    assert not table.exists() and content(table) == expected
    for version in range(8):
        updates = {0: f"v{version}", version + 1: None}
        table.upsert(make_entries_df(spark, updates))
        expected |= updates
        assert content(table) == expected
    assert content(table, col("key") < 2) == {0: "v7", 1: None}


def test_small_upserts_do_not_rewrite_large_table(spark, table, tmp_path):
    table.upsert(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for key in range(3):
        table.upsert(make_entries_df(spark, {key: "changed"}))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "writes-1-1",
        "writes-2-5",
    ]
    assert (table.read().count(), table.read().filter("value = 'changed'").count()) == (
        50_000,
        3,
    )


def test_compaction_retains_layers_from_previous_run(spark, table, tmp_path):
    replace(table).upsert(make_entries_df(spark, {0: "earlier"}))
    table.upsert(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "writes-1-1",
        "writes-1-3",
    ]


def test_uncommitted_write_is_ignored(spark, table, tmp_path):
    table.upsert(make_entries_df(spark, {1: "kept"}))
    table.upsert(make_entries_df(spark, {1: "half written"}))
    (tmp_path / "writes-2-2" / "_SUCCESS").unlink()
    table.upsert(make_entries_df(spark, {2: "later"}))
    assert content(table) == {1: "kept", 2: "later"}


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_dir = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        inner_dir = create_scratch_folder(spark, "inside")
    assert outer_dir.startswith(get_shared_folder(spark))
    assert [
        Path(urlparse(folder).path).exists() for folder in (outer_dir, inner_dir)
    ] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_json, read_json)]
)
def test_round_trip_preserves_arbitrary_strings_and_doubles(
    spark, tmp_path, write, read
):
    # The strings are synthetic fuzz data, deliberately built from special characters.
    rng, alphabet = random.Random(1), ",\"'\\\n\r\t #\0\x85\u2028\ufeffaé😀"

    def random_text():
        return rng.choice(
            [None] + ["".join(rng.choices(alphabet, k=rng.randrange(6)))] * 9
        )

    schema = record(first=TEXT, number=DOUBLE, last=TEXT)
    rows = [
        {
            "first": random_text(),
            "number": rng.lognormvariate(0, 30),
            "last": random_text(),
        }
        for _ in range(5000)
    ]
    write(make_df(spark, rows, schema), str(tmp_path / "files"))
    assert index_by_key(
        read(spark, str(tmp_path / "files"), schema), "number"
    ) == index_by_key(rows, "number")


@pytest.mark.parametrize(
    "name",
    ["publish_dataset", "inject_fraud_scenarios", "post_ledger", "validate_requests"],
)
def test_job_refuses_to_overwrite_input(spark, tmp_path, name):
    with pytest.raises(ValueError, match="would replace input tables"):
        discover_jobs()[name](spark, tmp_path, f"file://{tmp_path}/elsewhere/../")


def test_publish_overwrites_output_with_exact_sorted_data(
    spark, small_dir, awkward_dir, tmp_path
):
    publish_dataset(spark, small_dir, tmp_path)
    csv_df = (
        publish_dataset(spark, awkward_dir, tmp_path).orderBy("row_no").drop("row_no")
    )

    transactions = read_parquet_records(awkward_dir, "bank_transactions")
    transactions.sort(key=lambda row: (row["timestamp"], row["transaction_id"]))
    assert read_parquet_records(tmp_path, "bank_transactions") == transactions
    assert csv_df.toArrow().to_pylist() == transactions
    merchant_names = [
        row["merchant_name"]
        for row in read_csv_rows(tmp_path / "bank_transactions.csv")
    ]
    assert merchant_names == [row["merchant_name"] or "" for row in transactions]

    customers = index_by_key(
        read_parquet_records(awkward_dir, "bank_customers"), "customer_id"
    )
    assert (
        index_by_key(read_parquet_records(tmp_path, "bank_customers"), "customer_id")
        == customers
    )
    customer_csv_df = read_csv(spark, str(tmp_path / "bank_customers.csv"), CUSTOMER)
    assert index_by_key(customer_csv_df, "customer_id") == customers


def test_rows_are_numbered_across_files_without_shuffle(spark, awkward_dir):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxRecordsPerFile": 40,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, small_files_conf):
        published_df = publish_dataset(spark, awkward_dir)
        assert_same_rows(
            published_df, sql_result("publish_dataset", awkward_dir).to_pylist()
        )
    plan_above_scan, _ = physical_plan(published_df.select("*")).split("FileScan csv")
    assert "Exchange" not in plan_above_scan


def test_every_customer_type_is_reported(spark, tables_of, tmp_path, caplog):
    customers = [
        {"customer_id": str(n), "customer_type": f"type {n}"} for n in range(150)
    ]
    with caplog.at_level("INFO", "riskloom"):
        publish_dataset(
            spark, tables_of(bank_customers=customers, bank_transactions=[]), tmp_path
        )
    assert (
        caplog.text.count("Customers:")
        == len(read_csv_rows(tmp_path / "segment_counts.csv"))
        == 151
    )

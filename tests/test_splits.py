"""Tests for exact stratified and time-based train/validation/test splits."""

from collections import Counter
from contextlib import nullcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, quarter

from riskloom.operators.features import with_lag_features
from riskloom.operators.splits import (
    SplitFractions,
    time_split_train_predicate,
    with_stratified_split,
    with_time_split,
)
from riskloom.operators.timeline import Timeline
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    with_read_counter,
    physical_plan,
    to_records,
    force_skew_handling,
)


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (1, (1, 0, 0)),
        (3, (2, 0, 1)),
        (5, (3, 1, 1)),
        (15, (10, 2, 3)),
        (1000, (700, 100, 200)),
    ],
)
def test_split_sizes_are_exact_and_round_half_up(spark, size, expected):
    df = spark.range(size).selectExpr(
        "string(id) AS transaction_id", "true AS is_fraud"
    )
    split_counts = Counter(
        row["split"] for row in to_records(with_stratified_split(df))
    )
    assert (
        split_counts["train"],
        split_counts["validation"],
        split_counts["test"],
    ) == expected


def test_stratified_split_finds_boundaries_in_two_scans(spark, sliced):
    df = spark.range(5000).selectExpr(
        "id", "string(id) transaction_id", "id % 5 = 0 is_fraud"
    )
    instrumented_df, rows_read = with_read_counter(df)
    split_df = with_stratified_split(instrumented_df, copy_number="id")
    assert rows_read.value <= 2 * 5000
    assert_same_rows(split_df, with_stratified_split(df))


@pytest.mark.parametrize(
    ("size", "transaction_id", "shares"),
    [
        (0, "id", SplitFractions()),
        (3, "id", SplitFractions()),
        (300, "nullif(id % 20, 0)", SplitFractions()),
        (300, "NULL", SplitFractions()),
        (60, "id DIV 2", SplitFractions(validation=Fraction(0))),
        (60, "id DIV 2", SplitFractions(test=Fraction(0))),
    ],
    ids=["empty", "tiny", "copies", "one ticket", "no validation", "no test"],
)
def test_stratified_split_matches_full_ranking_on_edge_cases(
    spark, sliced, size, transaction_id, shares
):
    df = spark.range(size).selectExpr(
        "id",
        f"string({transaction_id}) transaction_id",
        "nullif(id % 7, 0) = 1 AS is_fraud",
    )
    split_df = with_stratified_split(df, shares, copy_number="id")
    assert_same_rows(split_df.drop("id"), with_stratified_split(df.drop("id"), shares))


def test_stratified_split_is_independent_of_time(spark, medium_dir):
    split_df = with_stratified_split(read_table(spark, medium_dir, "bank_transactions"))
    test_fraction = avg((col("split") == "test").cast("int"))
    for _, fraction in (
        split_df.groupBy(quarter("timestamp")).agg(test_fraction).collect()
    ):
        assert fraction == pytest.approx(0.2, abs=0.03)


def test_split_fractions_reject_empty_training_set():
    with pytest.raises(ValueError, match="train"):
        SplitFractions(Fraction(1, 2), Fraction(1, 2))


@pytest.mark.parametrize(
    ("size", "cut"), [(0, False), (1, False), (3, False), (100, True)]
)
def test_time_split_with_row_key_avoids_shuffle(spark, size, cut):
    # Split boundaries fall on tied timestamps and IDs, within the session time zone's DST gap.
    time_expr = (
        "timestampadd(MICROSECOND, id DIV 12, TIMESTAMP_NTZ '2024-03-10 02:30:00')"
    )
    df = spark.range(size + 1).selectExpr(
        "id",
        f"if(id < 2, NULL, {time_expr}) AS timestamp",
        "if(id % 12 < 6, NULL, 't') AS transaction_id",
        f"if(id < {size}, id % 5 = 0, NULL) AS is_fraud",
    )
    with force_skew_handling(spark) if cut else nullcontext():
        split_df = with_time_split(df, row_key=["id"])
    train_end = size * 7 // 10
    val_end = size * 8 // 10
    expected = (
        ["train"] * train_end
        + ["validation"] * (val_end - train_end)
        + ["test"] * (size - val_end)
    )
    assert sorted(split_df.select("id", "split").collect()) == list(enumerate(expected))
    assert "Exchange" not in physical_plan(split_df)


def test_train_predicate_ranks_few_rows_to_find_cutoff(spark, sliced, monkeypatch):
    ranked_counts = []
    original_measure = Timeline.measure

    def recording_measure(timeline, *measures):
        ranked_counts.append(timeline.rows.count())
        return original_measure(timeline, *measures)

    monkeypatch.setattr(Timeline, "measure", recording_measure)
    df = spark.range(1000).selectExpr(
        "string(id) AS transaction_id",
        "timestampadd(MINUTE, id * 20, TIMESTAMP_NTZ '2024-03-01 00:00:00') AS timestamp",
        "id % 5 = 0 AS is_fraud",
    )
    instrumented_df, rows_read = with_read_counter(df)
    train_rows = df.filter(time_split_train_predicate(instrumented_df)).collect()
    assert sorted(int(row.transaction_id) for row in train_rows) == list(range(700))
    assert rows_read.value <= 3 * 1000
    assert sum(ranked_counts) < 10


@pytest.mark.parametrize(
    ("size", "seconds_apart", "undated"),
    [(0, 1, 0), (2, 1, 0), (200, 900, 10), (200, 1, 10), (200, 3600, 180)],
    ids=["empty", "one label", "many hours", "one hour", "mostly undated"],
)
def test_train_predicate_matches_full_ranking_on_edge_cases(
    spark, sliced, size, seconds_apart, undated
):
    # Each ID has four rows: one unlabelled, two exact duplicates, and one whose label may differ.
    time_expr = f"timestampadd(SECOND, id DIV 8 * {seconds_apart}, TIMESTAMP_NTZ '1969-12-31 22:00:00')"
    df = spark.range(size).selectExpr(
        "if(id % 40 < 4, NULL, string(id DIV 4)) AS transaction_id",
        f"if(id < {undated}, NULL, {time_expr}) AS timestamp",
        "if(id % 4 = 0, NULL, id % 12 = 3) AS is_fraud",
    )
    train_df = with_time_split(df, distinct=True).filter("split = 'train'")
    train_keys = {
        (row["timestamp"], row["transaction_id"]) for row in to_records(train_df)
    }
    expected = [
        row
        for row in to_records(df)
        if row["is_fraud"] is not None
        and (row["timestamp"], row["transaction_id"]) in train_keys
    ]
    assert_same_rows(df.filter(time_split_train_predicate(df)), expected)

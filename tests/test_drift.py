"""Tests for drift (PSI) against a brute-force reference and for the cost of computing deciles."""

import math
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from riskloom.operators import drift
from riskloom.schemas import FEATURE_NAMES
from riskloom.sources.scratch import stage

NUM_ROWS = 12_000
DISTRIBUTION_EXPRS = {
    "amount": "sin(id) * 1000 + id / 7",
    "balance_before": "if(id % 400 = 1, id, 0)",
    "amount_change": "id % 20 + id / 1e12",
    "txn_count_1h": "id % 21",
}


def brute_force_psi(month_values, train_values):
    bin_edges, sorted_values = sorted(set(train_values)), sorted(train_values)
    if len(bin_edges) > 20:
        bin_edges = sorted(
            {
                sorted_values[math.ceil(k * len(sorted_values) / 10) - 1]
                for k in range(1, 10)
            }
        )

    def compute_bin_proportions(values):
        bin_counts = Counter(bisect_left(bin_edges, value) for value in values)
        return [
            max(bin_counts[i] / len(values), 0.0001) for i in range(len(bin_edges) + 1)
        ]

    return sum(
        (p - q) * math.log(p / q)
        for p, q in zip(
            compute_bin_proportions(month_values), compute_bin_proportions(train_values)
        )
    )


def test_deciles_are_exact_with_few_staged_rows(spark, monkeypatch):
    staged_dfs = []

    def stage_spy(df, purpose):
        staged_dfs.append(stage(df, purpose))
        return staged_dfs[-1]

    monkeypatch.setattr(drift, "stage", stage_spy)
    features_df = spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id % 5 != 0 AND id < 9000 AS trained",
        "make_timestamp_ntz(2024, int(id div 4000) + 1, 9, 0, 0, 0) AS timestamp",
        *(
            f"double({DISTRIBUTION_EXPRS.get(name, 0)}) AS {name}"
            for name in FEATURE_NAMES
        ),
    )
    psi_rows = drift.compute_monthly_psi(features_df, col("trained")).collect()
    assert len(psi_rows) == 3 * len(FEATURE_NAMES)
    assert sum(df.count() for df in staged_dfs) < NUM_ROWS / 4

    rounded_cols = (F.round(name, 6).alias(name) for name in DISTRIBUTION_EXPRS)
    rows = features_df.select(
        "trained", month("timestamp").alias("month"), *rounded_cols
    ).collect()
    for psi_row in (
        psi_row for psi_row in psi_rows if psi_row.feature in DISTRIBUTION_EXPRS
    ):
        month_values = [
            row[psi_row.feature]
            for row in rows
            if row.month == psi_row.month_start.month
        ]
        train_values = [row[psi_row.feature] for row in rows if row.trained]
        assert (psi_row.row_count, psi_row.train_count) == (
            len(month_values),
            len(train_values),
        )
        assert psi_row.psi == pytest.approx(
            brute_force_psi(month_values, train_values), abs=1e-12
        )


def test_fast_round_matches_decimal_rounding(spark):
    values_expr = "array((id - 5000.5) / 1e6, sin(id) * pow(10, id % 24 - 9), id / 128, double('inf'))"
    df = spark.range(10_000).selectExpr(f"explode({values_expr}) AS value")
    value = col("value")
    assert df.filter(drift._fast_round(value) != F.round(value, 6)).isEmpty()

"""Tests for running balances, the funds check and ledger posting."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow as pa

from riskloom.operators import funds_check
from riskloom.operators.funds_check import with_funds_check
from riskloom.operators.ledger import with_running_balance
from riskloom.operators.recurring import find_missed_payments
from riskloom.plans.ledger import funds_check_replay, post_ledger
from riskloom.schemas import CUSTOMER, LEDGER_ENTRY, TRANSACTION
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    make_df,
    to_records,
    settings,
    read_parquet_records,
    transaction,
)


def account(spark, opening_balance, signed_amounts):
    entries = [
        transaction(f"{i:05d}", amount=float(abs(amount)), is_credit=amount > 0)
        for i, amount in enumerate(signed_amounts)
    ]
    customers = [{"customer_id": "A", "initial_balance": opening_balance}]
    return make_df(spark, entries, LEDGER_ENTRY), make_df(spark, customers, CUSTOMER)


def column(df, name):
    return [row[name] for row in to_records(df.orderBy("transaction_id"))]


def test_running_balance_allows_overdraft(spark):
    posted = with_running_balance(*account(spark, 1000, [-600, -500, -400, 250]))
    assert column(posted, "balance_after") == [400, -100, -500, -250]


def test_amounts_round_half_up_before_summing(spark):
    posted = with_running_balance(*account(spark, None, [2.675, 0.005, -0.004]))
    assert column(posted, "balance_after") == [
        Decimal("2.68"),
        Decimal("2.69"),
        Decimal("2.69"),
    ]


def test_debit_equal_to_balance_succeeds_after_declined_debit(spark):
    posted = with_funds_check(*account(spark, 1000, [-600, -500, -400, 250]))
    assert column(posted, "balance_after") == [400, 400, 0, 250]
    assert column(posted, "status") == ["SUCCESS", "FAILED", "SUCCESS", "SUCCESS"]


def test_hot_account_balance_carries_across_slices_with_and_without_declines(
    spark, sliced
):
    rng = random.Random(3)
    net_debit, net_credit = (-60, 40), (-10, 30)
    amounts = [
        rng.randint(*bounds)
        for bounds in (net_debit, net_credit, net_debit, net_debit)
        for _ in range(500)
    ]
    balance, expected = 100, []
    for amount in amounts:
        balance += amount if balance + amount >= 0 else 0
        expected.append(balance)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        posted = with_funds_check(*account(spark, 100, amounts))
        assert column(posted, "balance_after") == expected


def test_slices_with_declines_trigger_no_extra_spark_jobs(spark, sliced, monkeypatch):
    def count_jobs(job_group, signed_amounts, closing_balance):
        spark.sparkContext.setJobGroup(job_group, job_group)
        posted = with_funds_check(*account(spark, 0, signed_amounts))
        assert column(posted, "balance_after")[-1] == closing_balance
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    monkeypatch.setattr(funds_check, "_MOVES_PER_PACK", 7)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert count_jobs("dry", [2, -3] * 400, 2) == count_jobs(
            "rich", [3, -2] * 400, 400
        )


def test_row_by_row_replay_starts_at_first_decline(monkeypatch):
    replayed = []
    monkeypatch.setattr(
        funds_check, "_post", lambda balance, amount: replayed.append(amount) or balance
    )
    entries = {
        "starts_slice": [True, False] * 2,
        "opening": [5] * 4,
        "move": [1, -6, -1, -9],
    }
    (posted,) = funds_check._replay_batches([pa.record_batch(entries)])
    assert (posted["after"].to_pylist(), replayed) == ([6, 0, 4, 4], [-9])


def test_recurring_payments_are_expected_from_first_to_last_active_month(spark):
    customer = {"customer_id": "A", "customer_type": "retired", "monthly_income": 900}
    customers = make_df(
        spark, [customer | {"has_emi": True, "emi_amount": 50}], CUSTOMER
    )
    transactions = [
        transaction("t1", "2023-12-31 23:59", transaction_type="PENSION"),
        transaction("t2", "2023-12-05 00:00", transaction_type="EMI", status="FAILED"),
        transaction("t3", "2024-02-01 00:00", transaction_type="PENSION"),
        transaction("t4", "2024-02-05 00:00", transaction_type="EMI", status="FAILED"),
        transaction("t5", "2024-02-06 00:00", transaction_type="EMI"),
    ]
    missed_df = find_missed_payments(
        customers, make_df(spark, transactions, TRANSACTION)
    )
    assert sorted(missed_df.collect()) == [
        ("A", date(2023, 12, 1), "EMI", 50, True),
        ("A", date(2024, 1, 1), "EMI", 50, False),
        ("A", date(2024, 1, 1), "PENSION", 900, False),
    ]


def test_posting_retains_declined_entries_by_category(spark, medium_dir, tmp_path):
    entries = {
        row["transaction_id"]: row
        for row in read_parquet_records(medium_dir, "ledger_entries")
    }
    replayed = index_by_key(funds_check_replay(spark, medium_dir))
    posted_df = post_ledger(spark, medium_dir, tmp_path)
    posted = index_by_key(posted_df)
    assert posted_df.schema == TRANSACTION

    for key, row in posted.items():
        replay = replayed[key]
        balances = {
            name: float(replay[name]) for name in ("balance_before", "balance_after")
        }
        outcome = {"status": replay["status"], "is_fraud": False, "fraud_type": None}
        assert row == entries[key] | balances | outcome

    retained = defaultdict(list)
    for key, entry in entries.items():
        category = (
            entry["merchant_category"] if replayed[key]["declined"] else "not declined"
        )
        retained[category].append(key in posted)
    assert (
        all(retained.pop("not declined"))
        and all(retained.pop("emi"))
        and not any(retained.pop("rent"))
    )
    other_flags = sum(retained.values(), [])
    assert (
        abs(sum(other_flags) - len(other_flags) / 10)
        <= 1.5 * math.sqrt(len(other_flags)) + 2
    )

    written = read_parquet_records(tmp_path, "bank_transactions")
    assert written == sorted(
        written, key=lambda row: (row["timestamp"], row["transaction_id"])
    )
    closing_balances = {row["customer_id"]: row["balance_after"] for row in written}
    for customer in read_parquet_records(tmp_path, "bank_customers"):
        expected = closing_balances.get(
            customer["customer_id"], customer["initial_balance"] or 0
        )
        assert float(customer["final_balance"]) == expected


def test_posting_does_not_depend_on_input_order(spark, awkward_dir, tmp_path):
    for name in ("ledger_entries", "bank_customers"):
        append_records(tmp_path, name, read_parquet_records(awkward_dir, name)[::-1])
    expected = to_records(post_ledger(spark, awkward_dir, tmp_path / "out"))
    assert_same_rows(post_ledger(spark, tmp_path, tmp_path / "out"), expected)

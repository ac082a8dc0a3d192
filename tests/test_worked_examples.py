"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime

from riskloom.plans import (
    datasets,
    evaluation,
    features,
    ledger,
    models,
    requests,
    screening,
)
from riskloom.sources import models as saved_models
from riskloom.streaming.context import stream_request_context
from tests.support import (
    assert_rows,
    request,
    make_score_record,
    make_stump_nodes,
    transaction,
)

JANUARY = date(2024, 1, 1)


def test_customer_profile(spark, tables_of):
    rows = [
        transaction(f"t{n}", f"2024-01-10 0{2 * n}:00", amount=10.0 * n)
        for n in (1, 2, 3)
    ]
    input_dir = tables_of(bank_transactions=[*rows, transaction("t4", customer_id="B")])
    assert_rows(
        features.customer_profile(spark, input_dir),
        ("A", 3, 20.0, 10.0, 4.0, 2.0),
        ("B", 1, 100.0, 1.0, 12.0, 1.0),
    )


def test_feature_class_profile(spark, tables_of):
    labels = {1: False, 3: False, 5: False, 7: True, 9: None}
    rows = [
        transaction(f"t{n}", amount=float(n), is_fraud=label)
        for n, label in labels.items()
    ]
    profile_df = features.feature_class_profile(
        spark, tables_of(bank_transactions=rows)
    )
    assert_rows(
        profile_df.filter("feature IN ('amount', 'customer_total_txns')"),
        ("amount", False, 3, 3.0, 2.0, 1.0, 5.0),
        ("amount", True, 1, 7.0, None, 7.0, 7.0),
        ("customer_total_txns", False, 3, 5.0, 0.0, 5.0, 5.0),
        ("customer_total_txns", True, 1, 5.0, None, 5.0, 5.0),
    )


def test_feature_drift(spark, tables_of):
    # The training set is four of the six rows: two with amount 1 and two with amount 2.
    amounts_by_month = {"01": [1, 1, 2, 2], "02": [2, 3]}
    rows = [
        transaction(f"t{month}{n}", f"2024-{month}-10", amount=float(amount))
        for month, amounts in amounts_by_month.items()
        for n, amount in enumerate(amounts)
    ]
    drift_df = features.feature_drift(spark, tables_of(bank_transactions=rows))
    assert_rows(
        drift_df.filter("feature = 'amount'"),
        ("amount", JANUARY, 4, 4, 0.0),
        ("amount", date(2024, 2, 1), 2, 4, 2 * 0.4999 * math.log(5000)),
    )


def test_high_amount_activity(spark, tables_of):
    # Eight amounts of 10 and one of 100 give a mean of 20 and a standard deviation of 30.
    timestamps = ["2024-01-09 11:59:59"] * 7 + ["2024-01-09 12:00:00"]
    rows = [transaction(f"t{n}", ts, amount=10.0) for n, ts in enumerate(timestamps)]
    input_dir = tables_of(bank_transactions=[*rows, transaction("big")])
    assert_rows(
        screening.high_amount_activity(spark, input_dir),
        ("big", "A", datetime(2024, 1, 10, 12), 100.0, 8 / 3, 2, 110.0),
    )


def test_fraud_pattern_alerts(spark, tables_of):
    rows = [transaction(f"t{n}", f"2024-01-10 02:0{n}") for n in range(4)]
    rows += [
        transaction(
            "away", "2024-01-10 03:03", amount=50.0, city="Pune", device_id="D2"
        ),
        transaction("refund", "2024-01-10 03:04", is_credit=True),
        transaction("large", "2024-01-20 12:00", amount=9000.0, merchant_name="M2"),
    ]
    assert_rows(
        screening.fraud_pattern_alerts(
            spark, tables_of(bank_transactions=rows + rows[:1])
        ),
        ("t3", "velocity_attack", "A", 100.0),
        ("away", "account_takeover", "A", 50.0),
        ("away", "card_cloning", "A", 50.0),
        ("large", "unusual_merchant", "A", 9000.0),
    )


def test_daily_review_queue(spark, tables_of):
    high_risk_txn = transaction("t3", customer_id="B", amount=900.0)
    input_dir = tables_of(
        bank_transactions=[
            transaction("t2"),
            transaction("t1"),
            high_risk_txn,
            high_risk_txn,
        ],
        bank_customers=[{"customer_id": "A", "customer_type": "student"}],
        model_nodes=make_stump_nodes(),
    )
    assert_rows(
        screening.daily_review_queue(spark, input_dir, size=2),
        (date(2024, 1, 10), 1, "t3", "B", None, 900.0, 0.8),
        (date(2024, 1, 10), 2, "t1", "A", "student", 100.0, 0.2),
    )


def test_build_alert_cases(spark, tables_of, tmp_path):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 0, 0, 0, 9),
        datetime(2024, 1, 3, 0, 0, 1),
    ]
    rows = [
        transaction(f"t{n}", str(ts), amount=600.0, is_fraud=label)
        for n, (ts, label) in enumerate(zip(timestamps, (True, None, False)))
    ]
    low_risk_txn = transaction("quiet", "2024-01-02 12:00")
    input_dir = tables_of(
        bank_transactions=[*rows, rows[0], low_risk_txn], model_nodes=make_stump_nodes()
    )
    assert_rows(
        screening.build_alert_cases(spark, input_dir, tmp_path),
        ("A", 1, timestamps[0], timestamps[1], 2, 1200.0, 0.8, "t0", 1, 1),
        ("A", 2, timestamps[2], timestamps[2], 1, 600.0, 0.8, "t2", 0, 0),
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerts.parquet"))
    assert_rows(
        alerts_df.select("transaction_id", "case_no"), ("t0", 1), ("t1", 1), ("t2", 2)
    )


def test_balance_chain_breaks(spark, tables_of):
    balances = [(5.0, 10.0), (10.004, 20.0), (17.0, None), (99.0, 0.0)]
    rows = [
        transaction(f"t{n}", balance_before=before, balance_after=after)
        for n, (before, after) in enumerate(balances)
    ]
    breaks_df = ledger.balance_chain_breaks(
        spark, tables_of(bank_transactions=rows * 2)
    )
    assert_rows(breaks_df, ("t2", "A", "t1", 20.0, 17.0, -3.0))


def test_inactive_account_has_payment_gaps_since_creation(spark, tables_of):
    salaried = {"customer_type": "salaried", "monthly_income": 7}
    input_dir = tables_of(
        bank_customers=[
            salaried | {"customer_id": "A", "account_created": datetime(2020, 1, 1)},
            salaried | {"customer_id": "B", "account_created": datetime(2024, 2, 20)},
            salaried | {"customer_id": "C", "account_created": datetime(2024, 3, 1)},
        ],
        bank_transactions=[
            transaction("t1", "2024-01-01", transaction_type="SALARY"),
            transaction("t2", "2024-02-29", customer_id="Z"),
        ],
    )
    expected_gaps = [
        (customer, date(2024, 2, 1), "SALARY", 7, False) for customer in "AB"
    ]
    assert_rows(ledger.recurring_payment_gaps(spark, input_dir), *expected_gaps)


def test_category_fraud_rates(spark, tables_of):
    fraud_txn = transaction("t0", merchant_category=None, is_fraud=True)
    rows = [
        fraud_txn,
        fraud_txn,
        transaction("t4", is_fraud=None),
        *map(transaction, ("t1", "t2", "t3")),
    ]
    assert_rows(
        datasets.category_fraud_rates(spark, tables_of(bank_transactions=rows)),
        ("grocery", 0.1, 3, 0, 0.0, 0.0, 0.0),
        (None, 0.2, 1, 1, 1.0, 100.0, 4.0),
    )


def test_request_balance_change_pct_is_exact(spark, tables_of):
    input_dir = tables_of(scoring_requests=[request(1, amount=0.1, balance_before=1e6)])
    assert (
        requests.request_features(spark, input_dir).first().balance_change_pct
        == -0.1 / 1e6
    )


def test_request_context_measures_elapsed_time(spark, tables_of):
    timestamps = ["01 00:00:00.1", "01 00:00:00.9", "01 00:00:01.1", "02 00:00:00.9"]
    rows = [request(n, f"2024-01-{ts}") for n, ts in enumerate(timestamps)]
    context_df = stream_request_context(spark, tables_of(scoring_requests=rows))
    assert_rows(
        context_df.select("request_id", "time_since_last_txn", "txn_count_24h"),
        *[(0, None, 1), (1, 0, 2), (2, 0, 3), (3, 86_399, 3)],
    )


def test_saved_models_are_evaluated_when_total_nodes_exceed_limit(
    spark, tables_of, monkeypatch
):
    monkeypatch.setattr(saved_models, "MAX_NODES", 3)
    cases = [
        (900.0, True),
        (900.0, False),
        (100.0, True),
        (100.0, False),
        (100.0, False),
    ]
    rows = [
        transaction(f"t{n}", amount=amount, is_fraud=label)
        for n, (amount, label) in enumerate(cases)
    ]
    nodes = make_stump_nodes() + make_stump_nodes(threshold=1000.0, name="candidate")
    assert_rows(
        models.evaluate_saved_models(
            spark, tables_of(bank_transactions=rows, model_nodes=nodes)
        ),
        ("live", 5, 2, 1, 1, 1, 0.6, 0.5, 0.5, 0.5, 7 / 12, 0.45),
        ("candidate", 5, 3, 0, 2, 0, 0.6, 0.0, 0.0, 0.0, 0.5, 0.4),
    )


def test_model_and_round_metrics_return_rows_without_labels(spark, tables_of):
    nodes = make_stump_nodes(name="candidate") + make_stump_nodes(
        name="candidate", tree_no=2
    )
    input_dir = tables_of(
        bank_transactions=[transaction("t1", is_fraud=None)], model_nodes=nodes
    )
    empty_metrics = ("candidate", *[0] * 5, *[0.0] * 4, None, None)
    assert_rows(models.evaluate_saved_models(spark, input_dir), empty_metrics)
    assert_rows(
        models.early_stopping_round(spark, input_dir), ("candidate", 2, None, 2, None)
    )
    expected_rounds = [(round_no, None, None, None) for round_no in (1, 2)]
    assert_rows(models.staged_model_metrics(spark, input_dir), *expected_rounds)


def test_score_log_reports(spark, tables_of):
    card_cloning_txn = transaction("t1", amount=70.0, fraud_type="card_cloning")
    outcomes = [(0.3, True), (0.5, False), (0.7, True), (None, True), (0.9, None)]
    input_dir = tables_of(
        score_log=[
            make_score_record(n, *outcome) for n, outcome in enumerate(outcomes, 1)
        ],
        bank_transactions=[card_cloning_txn, card_cloning_txn, transaction("t2")],
        bank_customers=[{"customer_id": "A", "customer_type": "student"}],
    )
    assert_rows(
        evaluation.risk_band_outcomes(spark, input_dir),
        ("s", "HIGH", 2, 1, 0.4, 0.5, 0.5),
        ("s", "CRITICAL", 1, 1, 0.7, 1.0, 0.5),
    )
    assert_rows(
        evaluation.recall_by_fraud_type(spark, input_dir),
        ("s", "card_cloning", 1, 0, 0.0, 70.0),
        ("s", None, 1, 1, 1.0, 0.0),
    )
    assert_rows(
        evaluation.segment_model_quality(spark, input_dir),
        ("s", JANUARY, "student", 2, 1, 0.0, 0.0, 0.0, 0.5),
        ("s", JANUARY, None, 1, 1, 1.0, 1.0, None, 1.0),
    )

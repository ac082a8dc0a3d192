"""Small test tables covering edge cases. All names, IDs and malformed documents are synthetic.

One hot account holds about half of the transactions, including a burst within a single second and
one transaction delivered 60 times. Timestamps cover window boundaries, fractional seconds and the
hour skipped by daylight saving time.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from riskloom.schemas import REQUEST_FIELDS
from tests.support import append_records

POOLED = "POOLED"
START = datetime(2024, 2, 9, 2, 30)
_LONG_GAP = timedelta(days=70)

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "Café",
    "Café",
    "मुंबई",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "three\r\nlines\rhere",
    '""',
    "#hash",
    "null",
    "x" * 2100,
]
_CUSTOMERS = [POOLED] * 6 + ["A", "B", "C", "D", "E", "UNKNOWN"]
_MERCHANTS = ["Cashpoint"] * 8 + ["Grocer", "grocer", None, *EDGE_CASE_STRINGS]
_CITIES = ["Mumbai"] * 6 + ["mumbai", "Jaipur", "Shimla", "", None]
_CATEGORIES = ["grocery", "rent", "emi", "income", "travel", "EMI", "", None]
_AMOUNTS = [0.0, 0.1, 2.675, 100.0, 250.5, 500.0, 3e7]
_WINDOW_BOUNDARY_SECONDS = [
    0,
    1,
    3600,
    3601,
    21_600,
    86_400,
    86_401,
    604_800,
    604_801,
    2_592_000,
    2_592_001,
]

_SPLIT_THRESHOLDS = {
    "amount": 400.3,
    "amount_zscore": 0.013,
    "amount_vs_max_30d": 0.37,
    "hour_of_day": 6.0,
    "day_of_week": 4.0,
    "txn_count_24h": 4.5,
    "amount_sum_24h": 2000.7,
    "unique_merchants_7d": 6.5,
    "balance_impact_ratio": 0.41,
    "merchant_txn_count": 30.5,
    "is_first_merchant_txn": 0.5,
    "category_risk_score": 0.12,
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    transactions = _make_transactions(rng, "T", 260)
    tables = {
        "bank_transactions": transactions,
        "bank_customers": _make_customers(rng),
        "transaction_updates": _make_updates(rng, transactions),
        "ledger_entries": _make_transactions(rng, "L", 200),
        "scoring_requests": [
            _make_request(rng, request_id, transactions) for request_id in range(150)
        ],
        "request_payloads": _make_payloads(rng, transactions),
        "score_log": _make_scores(rng, transactions),
        "model_nodes": [
            *_make_model_nodes(rng, "live", 8),
            *_make_model_nodes(rng, "candidate", 45),
        ],
        "saved_models": _make_saved_models(),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        for file_index in range(3):
            append_records(folder, name, records[file_index::3])


def _random_timestamp(rng: random.Random) -> datetime:
    seconds = sum(rng.choices(_WINDOW_BOUNDARY_SECONDS, k=rng.randint(1, 4)))
    return START + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 1, 500_000, 999_999])
    )


def _make_payment(rng: random.Random, transaction_id: str, **overrides: object) -> dict:
    amount = rng.choice(_AMOUNTS) if rng.random() < 0.3 else rng.lognormvariate(6, 1.5)
    balance = rng.choice([None, 0.0, -5.0, 1000.0, 10_000.0, rng.uniform(0, 50_000)])
    return {
        "transaction_id": transaction_id,
        "customer_id": rng.choice(_CUSTOMERS),
        "timestamp": _random_timestamp(rng),
        "amount": amount,
        "transaction_type": rng.choice(["UPI", "ATM", "PARENT_TRANSFER", "upi", None]),
        "merchant_name": rng.choice(_MERCHANTS),
        "merchant_category": rng.choice(_CATEGORIES),
        "mcc_code": rng.choice(["MCC_5411", None]),
        "city": rng.choice(_CITIES),
        "is_credit": amount < 1e6 and rng.random() < 0.3,
        "balance_before": balance,
        "balance_after": rng.choice(
            [None, 1000.004, 10_000.0, (balance or 0) - amount]
        ),
        "status": rng.choice(["SUCCESS"] * 8 + ["FAILED", "PENDING", "success", None]),
        "device_id": rng.choice(["D1", None, f"D{rng.randrange(50)}"]),
        "is_fraud": rng.choice([False] * 6 + [True, None]),
        "fraud_type": rng.choice(
            [None, "card_cloning", "velocity_attack", *EDGE_CASE_STRINGS[:2]]
        ),
    } | overrides


def _make_transactions(rng: random.Random, prefix: str, count: int) -> list[dict]:
    rows = [_make_payment(rng, f"{prefix}{i}") for i in range(count)]
    burst_start = START + timedelta(days=7)
    for i in range(70):
        timestamp = burst_start + timedelta(microseconds=rng.choice([0, 250_000]))
        rows.append(
            _make_payment(rng, f"{prefix}S{i}", customer_id=POOLED, timestamp=timestamp)
        )
    rows += [
        _make_payment(rng, f"{prefix}E{i}", customer_id="EQUAL", amount=0.1)
        for i in range(7)
    ]
    rows.append(_make_payment(rng, f"{prefix}ONLY", customer_id="SINGLE"))
    duplicate_row = _make_payment(
        rng, f"{prefix}FLOOD", customer_id=POOLED, merchant_name="Flood"
    )
    return rows + rng.sample(rows, 15) + [duplicate_row | {"is_fraud": False}] * 60


def _make_customers(rng: random.Random) -> list[dict]:
    balances = {
        POOLED: 9000,
        "A": 0,
        "B": None,
        "C": -20,
        "D": 10**8,
        "E": 700,
        "IDLE": 5,
    }
    return [
        {
            "customer_id": customer_id,
            "customer_type": rng.choice(["salaried", "Salaried", "", None]),
            "name": rng.choice(EDGE_CASE_STRINGS),
            "city": rng.choice(_CITIES),
            "initial_balance": balance,
            "account_created": rng.choice([None, _random_timestamp(rng)]),
            "has_emi": rng.choice([True, None]),
        }
        for customer_id, balance in balances.items()
    ]


def _make_updates(rng: random.Random, transactions: list[dict]) -> list[dict]:
    candidates = [
        row for row in transactions if row["customer_id"] in (POOLED, "A", "SINGLE")
    ]
    transaction_ids = [row["transaction_id"] for row in rng.sample(candidates, 12)] + [
        "N1",
        "N2",
        "TONLY",
    ]
    return [
        _make_payment(
            rng,
            rng.choice(transaction_ids),
            customer_id=rng.choice([POOLED, "B", "NEW"]),
        )
        | {"update_id": update_id, "received_at": datetime(2025, 1, rng.randint(1, 3))}
        for update_id in range(45)
    ]


def _make_request(
    rng: random.Random, request_id: int, transactions: list[dict]
) -> dict:
    base_transaction = rng.choice(transactions)
    fractional_seconds = request_id % 3 * 0.4
    row = _make_payment(rng, f"R{request_id // 2}")
    for name in (
        "transaction_type",
        "merchant_name",
        "merchant_category",
        "city",
        "device_id",
    ):
        row[name] = "Unheard of" if row[name] is None else row[name]
    row |= {
        "request_id": request_id,
        "received_at": START
        + timedelta(
            seconds=sum(rng.choices(_WINDOW_BOUNDARY_SECONDS[:7], k=4))
            + fractional_seconds
        ),
        "customer_id": rng.choice([base_transaction["customer_id"]] * 9 + ["STRANGER"]),
        "timestamp": rng.choice(
            [
                base_transaction["timestamp"],
                _random_timestamp(rng),
                _random_timestamp(rng) + _LONG_GAP,
            ]
        ),
        "balance_before": rng.choice([0.0, 1000.0, 80_000.0]),
        "hour_of_day": rng.choice([None, 0, 23]),
        "time_since_last_txn": rng.choice([None, 0.0, 12.5]),
        "txn_count_24h": rng.choice([None, 0, 9]),
        "amount_sum_24h": rng.choice([None, 0.0, 5000.0]),
        "is_new_merchant": rng.choice([None, True, False]),
        "is_new_city": rng.choice([None, True, False]),
    }
    invalid_overrides = [
        {"amount": math.nan},
        {"amount": math.inf, "city": None},
        {"balance_before": -0.01},
        {"hour_of_day": 24, "amount_sum_24h": math.nan},
        {"txn_count_24h": -1, "time_since_last_txn": -math.inf},
        {"timestamp": None, "customer_id": None, "transaction_id": None},
    ]
    return row | (rng.choice(invalid_overrides) if rng.random() < 0.1 else {})


def _make_payloads(rng: random.Random, transactions: list[dict]) -> list[dict]:
    def make_item(**overrides: object) -> dict:
        while True:
            row = _make_request(rng, rng.randrange(1000), transactions)
            float_values = [value for value in row.values() if isinstance(value, float)]
            if row["timestamp"] and all(map(math.isfinite, float_values)):
                fields = {name: row[name] for name in REQUEST_FIELDS.names}
                return fields | {"timestamp": row["timestamp"].isoformat()} | overrides

    edge_cases = [
        {"amount": "12.5", "is_new_city": "true", "txn_count_24h": "3"},
        {"timestamp": "2024-03-10 02:30:00.25+05:30", "extra": {"amount": -1}},
        {"timestamp": "2024-02-30T10:00:00"},
        {"txn_count_24h": 2.0},
        {"txn_count_24h": 2.5},
        {"hour_of_day": 10**12},
        {"customer_id": 17},
        {"is_new_city": 1},
        {"amount": "1,250.00", "balance_before": {"inr": 9}},
    ]
    single_items = [make_item() for _ in range(12)] + [
        make_item(**edge_case) for edge_case in edge_cases
    ]
    single_items += [[make_item()], {}, None]
    batches = [[make_item() for _ in range(size)] for size in (0, 1, 2, 3, 3, 12)]
    batches += [
        [make_item(), None],
        [make_item(), "text", 4, [make_item()]],
        [make_item(), make_item(**edge_cases[4])],
        None,
        {},
    ]
    bodies = [("single", json.dumps(body)) for body in single_items]
    bodies += [
        ("batch", json.dumps({"transactions": items}, indent=1)) for items in batches
    ]
    valid_json = json.dumps(make_item())
    for malformed_json in (
        None,
        "",
        valid_json[:-1],
        valid_json + " tail",
        valid_json + "]",
        valid_json + "," + valid_json,
    ):
        bodies += [("single", malformed_json), ("batch", malformed_json)]
    return [
        {"payload_id": payload_id, "received_at": START, "kind": kind, "body": body}
        for payload_id, (kind, body) in enumerate(
            [*bodies, bodies[0], ("batch", valid_json)]
        )
    ]


def _make_scores(rng: random.Random, transactions: list[dict]) -> list[dict]:
    rows = []
    for score_id in range(400):
        scorer = rng.choice(
            ["fine"] * 6 + ["coarse"] * 2 + ["no_fraud", "all_fraud", "silent"]
        )
        probability = rng.choice(
            [0.0, 0.1, 0.3, 0.5, 0.7, 1.0, 0.09999] + [rng.random()] * 20
        )
        labels_by_scorer = {"no_fraud": False, "all_fraud": True, "silent": None}
        transaction_id = rng.choice(
            [rng.choice(transactions)["transaction_id"], "GONE"]
        )
        logged_probability = (
            round(probability, 1) if scorer == "coarse" else probability
        )
        rows.append(
            {
                "score_id": score_id,
                "scorer": scorer,
                "transaction_id": transaction_id,
                "scored_at": _random_timestamp(rng),
                "probability": rng.choice([logged_probability] * 9 + [None]),
                "is_fraud": labels_by_scorer.get(
                    scorer, rng.random() < 0.1 + 0.7 * probability
                ),
            }
        )
    return rows


def _make_model_nodes(
    rng: random.Random, model_name: str, num_trees: int
) -> Iterator[dict]:
    for tree_no in range(1, num_trees + 1):
        num_splits = 0 if tree_no == 3 else 7
        for node_no in range(2 * num_splits + 1):
            feature = rng.choice(list(_SPLIT_THRESHOLDS))
            is_leaf = node_no >= num_splits
            yield {
                "model_name": model_name,
                "tree_no": tree_no,
                "node_no": node_no,
                "is_leaf": is_leaf,
                "feature": "" if is_leaf else feature,
                "threshold": 0.0 if is_leaf else _SPLIT_THRESHOLDS[feature],
                "left_no": -1 if is_leaf else 2 * node_no + 1,
                "right_no": -1 if is_leaf else 2 * node_no + 2,
                "leaf_value": rng.uniform(-1.1, 0.9) if is_leaf else 0.0,
                "gain": 0.0 if is_leaf else rng.uniform(1, 50),
            }


def _make_saved_models() -> list[dict]:
    valid_json = '{"roc_auc": 0.9, "recall": 1, "precision": null, "training_date": "2024-05-01"}'
    nested_json = '{"earlier": {"f1": 1}}'
    documents = [
        None,
        "",
        "{}",
        "[]",
        valid_json,
        valid_json[:30],
        f"[{valid_json}]",
        valid_json + "}",
        nested_json,
    ]
    return [
        {"model_name": f"run{i}", "model_file": f"store/{i}", "metrics_json": document}
        for i, document in enumerate(documents)
    ]

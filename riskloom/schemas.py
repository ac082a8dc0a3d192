"""Table schemas and the model's ordered feature list."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PAYMENT = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    timestamp=TIME,
    amount=DOUBLE,
    transaction_type=TEXT,
    merchant_name=TEXT,
    merchant_category=TEXT,
    mcc_code=TEXT,
    city=TEXT,
    is_credit=BOOLEAN,
)

LEDGER_ENTRY = record(_PAYMENT, status=TEXT, device_id=TEXT)

TRANSACTION = record(
    _PAYMENT,
    balance_before=DOUBLE,
    balance_after=DOUBLE,
    status=TEXT,
    device_id=TEXT,
    is_fraud=BOOLEAN,
    fraud_type=TEXT,
)

TRANSACTION_UPDATE = record(record(update_id=LONG, received_at=TIME), TRANSACTION)

CUSTOMER = record(
    customer_id=TEXT,
    customer_type=TEXT,
    name=TEXT,
    age=LONG,
    city=TEXT,
    city_tier=TEXT,
    monthly_income=LONG,
    initial_balance=LONG,
    account_created=TIME,
    has_emi=BOOLEAN,
    emi_amount=LONG,
    salary_day=LONG,
    avg_monthly_transactions=LONG,
)

REQUIRED_REQUEST_FIELDS = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    amount=DOUBLE,
    transaction_type=TEXT,
    merchant_name=TEXT,
    merchant_category=TEXT,
    city=TEXT,
    timestamp=TIME,
    balance_before=DOUBLE,
    device_id=TEXT,
)

REQUEST_FIELDS = record(
    REQUIRED_REQUEST_FIELDS,
    hour_of_day=INT,
    time_since_last_txn=DOUBLE,
    txn_count_24h=LONG,
    amount_sum_24h=DOUBLE,
    is_new_merchant=BOOLEAN,
    is_new_city=BOOLEAN,
)

SCORING_REQUEST = record(record(request_id=LONG, received_at=TIME), REQUEST_FIELDS)

REQUEST_PAYLOAD = record(payload_id=LONG, received_at=TIME, kind=TEXT, body=TEXT)

PREDICTION_FIELDS = record(
    fraud_probability=DOUBLE, prediction=TEXT, risk_level=TEXT, confidence=DOUBLE
)

RISK_FACTORS = ArrayType(record(feature=TEXT, value=DOUBLE, importance=DOUBLE))

RESPONSE = record(
    record(transaction_id=TEXT), PREDICTION_FIELDS, top_risk_factors=RISK_FACTORS
)

REQUEST_RESPONSE = record(record(request_id=LONG), RESPONSE)

# Single-request payloads populate the RESPONSE fields; batch payloads populate the last four.
PAYLOAD_RESPONSE = record(
    record(payload_id=LONG),
    RESPONSE,
    results=ArrayType(RESPONSE),
    total=LONG,
    fraud_count=LONG,
    processing_time_ms=DOUBLE,
)

SCORE_LOG = record(
    score_id=LONG,
    scorer=TEXT,
    transaction_id=TEXT,
    scored_at=TIME,
    probability=DOUBLE,
    is_fraud=BOOLEAN,
)

MODEL_NODE = record(
    model_name=TEXT,
    tree_no=INT,
    node_no=INT,
    is_leaf=BOOLEAN,
    feature=TEXT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    gain=DOUBLE,
)

SAVED_MODEL = record(model_name=TEXT, model_file=TEXT, metrics_json=TEXT)

QUALITY_METRICS = record(
    true_negatives=LONG,
    false_positives=LONG,
    false_negatives=LONG,
    true_positives=LONG,
    accuracy=DOUBLE,
    precision=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
    roc_auc=DOUBLE,
    pr_auc=DOUBLE,
)

METRICS_DOCUMENT = record(
    QUALITY_METRICS,
    confusion_matrix=ArrayType(ArrayType(LONG)),
    num_features=INT,
    feature_columns=ArrayType(TEXT),
)

TRAINING_METRICS = record(
    METRICS_DOCUMENT,
    training_date=TEXT,
    best_round=INT,
    train_samples=LONG,
    validation_samples=LONG,
    test_samples=LONG,
    test_fraud=LONG,
)

# Input features, in the order the model expects.
FEATURES = record(
    amount=DOUBLE,
    amount_zscore=DOUBLE,
    is_high_amount=INT,
    is_low_amount=INT,
    amount_change=DOUBLE,
    amount_vs_avg_7d=DOUBLE,
    amount_vs_max_30d=DOUBLE,
    hour_of_day=INT,
    day_of_week=INT,
    day_of_month=INT,
    is_weekend=INT,
    is_night=INT,
    is_salary_week=INT,
    time_since_last_txn=LONG,
    is_city_change=INT,
    is_same_merchant=INT,
    txn_sequence=INT,
    txn_count_1h=LONG,
    txn_count_6h=LONG,
    txn_count_24h=LONG,
    txn_count_7d=LONG,
    amount_sum_1h=DOUBLE,
    amount_sum_6h=DOUBLE,
    amount_sum_24h=DOUBLE,
    amount_sum_7d=DOUBLE,
    unique_merchants_7d=INT,
    unique_cities_7d=INT,
    balance_before=DOUBLE,
    balance_after=DOUBLE,
    balance_change_pct=DOUBLE,
    balance_impact_ratio=DOUBLE,
    is_low_balance=INT,
    is_large_withdrawal=INT,
    merchant_txn_count=LONG,
    merchant_avg_amount=DOUBLE,
    is_first_merchant_txn=INT,
    category_risk_score=DOUBLE,
    customer_total_txns=LONG,
    transaction_type_encoded=INT,
    status_encoded=INT,
    city_tier_encoded=INT,
    is_credit_encoded=INT,
)

FEATURE_NAMES = tuple(FEATURES.names)

FEATURE_TABLE = record(
    record(transaction_id=TEXT, customer_id=TEXT, timestamp=TIME),
    FEATURES,
    is_fraud=BOOLEAN,
)

"""Expected monthly recurring payments, derived from customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from riskloom.functions.clock import truncate_to_month
from riskloom.operators.ledger import is_posted

# Income transaction type for each customer type that has a regular income.
INCOME_TYPES = {
    "salaried": "SALARY",
    "retired": "PENSION",
    "student": "PARENT_TRANSFER",
}
INSTALMENT_TYPE = "EMI"


def get_due_payments(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each customer's expected income and loan instalment per month of ``transactions``.

    Payments are due from the month the account was opened, even if it has had no activity.
    """

    def payment_struct(txn_type: str, amount_col: str) -> Column:
        return struct(
            lit(txn_type).alias("transaction_type"), col(amount_col).alias("due_amount")
        )

    income_payments = (
        when(
            col("customer_type") == customer_type,
            payment_struct(txn_type, "monthly_income"),
        )
        for customer_type, txn_type in INCOME_TYPES.items()
    )
    has_loan = col("has_emi") & (col("emi_amount") > 0)
    expected_payments = array(
        *income_payments, when(has_loan, payment_struct(INSTALMENT_TYPE, "emi_amount"))
    )

    month = truncate_to_month("timestamp")
    month_bounds = transactions.agg(F.min(month), F.max(month)).first()
    first_month, last_month = (lit(bound).cast("date") for bound in month_bounds)
    start_month = greatest(truncate_to_month("account_created"), first_month)
    due_months = when(
        start_month <= last_month,
        sequence(start_month, last_month, expr("INTERVAL 1 MONTH")),
    )
    return (
        customers.select(
            "customer_id", "account_created", inline(array_compact(expected_payments))
        )
        .withColumn("month_start", explode(due_months))
        .select("customer_id", "month_start", "transaction_type", "due_amount")
    )


def find_missed_payments(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_due_payments` that never posted, with an ``attempted`` flag."""
    join_keys = ["customer_id", "month_start", "transaction_type"]
    attempts = (
        transactions.filter(
            col("transaction_type").isin(INSTALMENT_TYPE, *INCOME_TYPES.values())
        )
        .withColumn("month_start", truncate_to_month("timestamp"))
        .groupBy(*join_keys)
        .agg(bool_or(is_posted()).alias("settled"))
    )
    return (
        get_due_payments(customers, transactions)
        .join(attempts, join_keys, "left")
        .filter(~col("settled").eqNullSafe(True))
        .select(*join_keys, "due_amount", col("settled").isNotNull().alias("attempted"))
    )

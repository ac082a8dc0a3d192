"""Reconstruct exact account balances from opening balances and ledger entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from riskloom.functions.numeric import null_to_zero
from riskloom.operators.copies import once_each
from riskloom.operators.running import PreviousRow, RunningSums
from riskloom.operators.skew import lookup_join
from riskloom.operators.timeline import Timeline

MONEY_TYPE = "decimal(18,2)"
POSTING_ORDER = ("timestamp", "transaction_id")
POSTING_COLUMNS = ("customer_id", "timestamp", "amount", "is_credit", "status")


def is_posted() -> Column:
    """Return whether the payment channel accepted the entry (status SUCCESS)."""
    return col("status").eqNullSafe("SUCCESS")


def signed_amount() -> Column:
    """Return the amount rounded half up and negated for debits, or 0 if the entry is not posted."""
    amount = col("amount").cast(MONEY_TYPE)
    return when(~is_posted(), 0).when(col("is_credit"), amount).otherwise(-amount)


def opening_balance() -> Column:
    """Return ``initial_balance`` cast to ``MONEY_TYPE``, treating null as 0."""
    return null_to_zero("initial_balance").cast(MONEY_TYPE)


def with_opening_balance(
    df: DataFrame, customers: DataFrame, source: DataFrame
) -> DataFrame:
    """Add each account's ``opening_balance`` to ``df``, which is derived from ``source``."""
    accounts_df = customers.select("customer_id", "initial_balance")
    joined_df = lookup_join(df, accounts_df, "customer_id", source=source)
    return joined_df.withColumn("opening_balance", opening_balance()).drop(
        "initial_balance"
    )


def with_account(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer attributes, setting ``has_account`` to false for unmatched rows."""
    accounts_df = customers.select(
        "customer_id",
        lit(True).alias("has_account"),
        "customer_type",
        col("city").alias("home_city"),
        "city_tier",
        "monthly_income",
        "initial_balance",
    )
    return lookup_join(transactions, accounts_df, "customer_id").fillna(
        {"has_account": False}
    )


def with_running_balance(entries: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate entries and add the balance before and after each. Overdrafts are allowed."""
    timeline = Timeline.of(entries, ["customer_id"], POSTING_ORDER, distinct=True)
    net_flow_df = timeline.measure(RunningSums({"net_flow": signed_amount()}))
    balance_after = col("opening_balance") + col("net_flow")
    return with_opening_balance(net_flow_df, customers, entries).select(
        *entries.columns,
        (balance_after - signed_amount()).cast(MONEY_TYPE).alias("balance_before"),
        balance_after.cast(MONEY_TYPE).alias("balance_after"),
    )


def with_closing_balance(customers: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``opening_balance``, ``posted_count`` and ``final_balance`` to each customer."""
    posted_df = once_each(
        entries.filter(is_posted()), "customer_id", "amount", "is_credit", "status"
    )
    totals_df = posted_df.groupBy("customer_id").agg(
        count("*").alias("posted_count"), F.sum(signed_amount()).alias("net_flow")
    )
    return customers.join(totals_df, "customer_id", "left").select(
        *customers.columns,
        opening_balance().alias("opening_balance"),
        null_to_zero("posted_count").alias("posted_count"),
        (opening_balance() + null_to_zero("net_flow"))
        .cast(MONEY_TYPE)
        .alias("final_balance"),
    )


def find_balance_mismatches(
    transactions: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Find rows whose ``balance_before`` is over ``tolerance`` from the previous ``balance_after``.

    Duplicates are adjacent in posting order, so skipping rows with the same ID as the previous row
    deduplicates them without an extra shuffle.
    """
    timeline = Timeline.of(transactions, ["customer_id"], POSTING_ORDER)
    gaps_df = timeline.measure(
        PreviousRow("previous", ("transaction_id", "balance_after"))
    ).select(
        "transaction_id",
        "customer_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.balance_after").alias("previous_balance_after"),
        "balance_before",
        (col("balance_before") - col("previous.balance_after")).alias("gap"),
    )
    is_first_occurrence = col("transaction_id") != col("previous_transaction_id")
    return gaps_df.filter(is_first_occurrence & (F.abs("gap") > tolerance))

"""Jobs that post payments to accounts and reconcile balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.columns import build_cast_exprs
from riskloom.operators import ledger
from riskloom.operators.export import sort_by_time
from riskloom.operators.funds_check import sample_declines, with_funds_check
from riskloom.operators.recurring import find_missed_payments
from riskloom.operators.summaries import summarise_transactions
from riskloom.plans.support import log_summary, resolve_separate_output_folder
from riskloom.rules import SEED
from riskloom.schemas import TRANSACTION
from riskloom.sources.scratch import scratch_scope, stage
from riskloom.sources.tables import read_table, write_table


def post_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Post pending payments with a funds check and write them as a transactions table.

    Declined payments are downsampled. Customers are also written, with their final balances.
    """
    output_dir = resolve_separate_output_folder(spark, data_dir, output_dir, "ledger")
    customers_df = read_table(spark, data_dir, "bank_customers")
    entries_df = read_table(spark, data_dir, "ledger_entries")
    default_labels = {"is_fraud": lit(False), "fraud_type": lit(None)}
    with scratch_scope(spark):
        sampled_df = sample_declines(
            with_funds_check(entries_df, customers_df), seed=seed
        )
        # Materialize first: sorting scans its input twice, once to sample range partition bounds.
        posted_df = stage(
            sampled_df.withColumns(default_labels).selectExpr(
                *build_cast_exprs(TRANSACTION)
            ),
            "posted",
        )
        stored_df = write_table(
            sort_by_time(posted_df), output_dir, "bank_transactions"
        )
    balances_df = ledger.with_closing_balance(customers_df, stored_df)
    write_table(
        balances_df.select(*customers_df.columns, "final_balance"),
        output_dir,
        "bank_customers",
    )
    log_summary("Posted", summarise_transactions(stored_df))
    return stored_df


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance before and after each ledger entry, without a funds check.

    Only successful entries affect the balance, and duplicate entries are posted once.
    """
    return ledger.with_running_balance(
        *_read_postings_and_customers(spark, data_dir)
    ).select("transaction_id", "customer_id", "balance_before", "balance_after")


def funds_check_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance before and after each entry, declining debits with insufficient funds.

    A declined debit leaves the balance unchanged, so a later, smaller debit can still succeed.
    """
    return with_funds_check(*_read_postings_and_customers(spark, data_dir)).select(
        "transaction_id",
        "customer_id",
        "declined",
        "status",
        "balance_before",
        "balance_after",
    )


def closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's balance after all their successful ledger entries.

    No funds check is applied. Duplicates are counted once, and unknown customers are excluded.
    """
    entries_df, customers_df = _read_postings_and_customers(spark, data_dir)
    return ledger.with_closing_balance(customers_df, entries_df).select(
        "customer_id", "opening_balance", "posted_count", "final_balance"
    )


def attach_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each transaction to its customer record."""
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return ledger.with_account(
        transactions_df.select("transaction_id", "customer_id", "amount"),
        read_table(spark, data_dir, "bank_customers"),
    )


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose reported opening balance differs from the previous closing balance.

    A mismatch indicates a missing, late or modified row. Duplicates are counted once.
    """
    return ledger.find_balance_mismatches(
        read_table(spark, data_dir, "bank_transactions")
    )


def recurring_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a customer's recurring income or loan instalment was missed.

    Missing income may have been diverted, and a failed instalment often follows a drained account.
    A customer's first and last months are included even if the data only partially covers them.
    """
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return find_missed_payments(
        read_table(spark, data_dir, "bank_customers"), transactions_df
    )


def _read_postings_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries_df = read_table(spark, data_dir, "ledger_entries")
    postings_df = entries_df.select("transaction_id", *ledger.POSTING_COLUMNS)
    return postings_df, read_table(spark, data_dir, "bank_customers")

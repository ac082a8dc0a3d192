"""Jobs that publish, label and summarise the base tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from riskloom.operators.export import sort_by_time, with_row_number
from riskloom.operators.scenarios import FRAUD_RATE, inject_fraud, with_fraud_plan
from riskloom.operators.summaries import (
    count_segments,
    fraud_by_category,
    summarise_transactions,
)
from riskloom.plans.support import log, log_summary, resolve_separate_output_folder
from riskloom.rules import SEED
from riskloom.schemas import TRANSACTION
from riskloom.sources.folders import join_path
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.text_files import read_csv, write_csv


def publish_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers and time-ordered transactions as Parquet and as human-readable CSV.

    Customer and transaction summaries are logged and also written in full as CSV. Returns the
    transactions read back from the CSV files, with row numbers in file order.
    """
    output_dir = resolve_separate_output_folder(spark, data_dir, output_dir, "dataset")
    customers_df = read_table(spark, data_dir, "bank_customers")
    transactions_df = read_table(spark, data_dir, "bank_transactions")

    def publish_csv(df: DataFrame, name: str) -> DataFrame:
        path = join_path(output_dir, f"{name}.csv")
        write_csv(df, path)
        return read_csv(spark, path, df.schema)

    publish_csv(
        write_table(customers_df, output_dir, "bank_customers"), "bank_customers"
    )
    sorted_df = sort_by_time(transactions_df)
    stored_df = write_table(sorted_df, output_dir, "bank_transactions")
    published_df = publish_csv(sorted_df, "bank_transactions")
    log_summary(
        "Customers", publish_csv(count_segments(customers_df), "segment_counts")
    )
    log_summary(
        "Transactions",
        publish_csv(summarise_transactions(stored_df), "transaction_summary"),
    )
    return with_row_number(published_df, stored_df)


def select_fraud_targets(
    spark: SparkSession, data_dir: str, rate: float = FRAUD_RATE, seed: int = SEED
) -> DataFrame:
    """Return the deterministic sample of transactions for fraud injection, with their scenarios.

    The sample size is exactly ``rate`` times the number of distinct transactions, rounded down.
    """
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    candidates_df = transactions_df.select("transaction_id", "is_credit", "is_fraud")
    plan_df = with_fraud_plan(candidates_df, rate, seed=seed)
    return plan_df.filter("drawn").select("transaction_id", "skipped", "planned_type")


def inject_fraud_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = FRAUD_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Write a copy of the transactions with labelled synthetic fraud injected into a sample.

    This allows testing detection when real labels are scarce. Duplicates are counted once.
    """
    output_dir = resolve_separate_output_folder(spark, data_dir, output_dir, "labelled")
    plan_df = with_fraud_plan(
        read_table(spark, data_dir, "bank_transactions"), rate, seed=seed
    )
    observation = Observation()
    count_exprs = (count_if(name).alias(name) for name in ("drawn", "planted"))
    labelled_df = (
        inject_fraud(plan_df, seed)
        .observe(observation, *count_exprs)
        .select(*TRANSACTION.names, "planted")
    )
    stored_df = write_table(labelled_df, output_dir, "bank_transactions")
    log.info("Planted fraud: drawn=%(drawn)d, planted=%(planted)d", observation.get)
    return stored_df


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by type and in total."""
    return count_segments(read_table(spark, data_dir, "bank_customers"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all transactions: outcomes, fraud rate and a balance check."""
    return summarise_transactions(read_table(spark, data_dir, "bank_transactions"))


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant category's static risk score with its observed fraud rate.

    This shows which scores need revising. Only labelled rows are used, and duplicates are counted
    once.
    """
    return fraud_by_category(read_table(spark, data_dir, "bank_transactions"))

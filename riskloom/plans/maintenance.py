"""Incrementally apply late-arriving and corrected transactions to the stored tables.

The first run creates the transaction and feature tables under ``output_dir``. Later runs with the
same ``output_dir`` write only the affected rows. An interrupted run can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import updates
from riskloom.plans.support import resolve_output_folder
from riskloom.schemas import TRANSACTION
from riskloom.sources.folders import join_path
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.tables import read_table

_KEY_COLUMNS = ["transaction_id"]


def merge_transaction_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections, confirmed labels and late-arriving rows into the stored transactions.

    The most recently received update wins. ``change_kind`` indicates whether a row was inserted,
    updated or unchanged.
    """
    transactions = _open_transaction_table(
        spark, data_dir, resolve_output_folder(spark, output_dir, "merge")
    )
    _merge(transactions, read_table(spark, data_dir, "transaction_updates"))
    return transactions.read().select(*TRANSACTION.names, "change_kind")


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the updates and upsert the affected feature rows. The result matches a full rebuild.

    The two merchant features are stored in a separate table and joined at read time, so an update
    for a large merchant rewrites only one customer's rows and one merchant profile.
    """
    output_dir = resolve_output_folder(spark, output_dir, "refresh")
    transactions = _open_transaction_table(spark, data_dir, output_dir)
    features = KeyedTable(
        spark,
        join_path(output_dir, "features"),
        updates.VERSIONED_FEATURES,
        _KEY_COLUMNS,
        replaced_together=["customer_id"],
    )
    merchants = KeyedTable(
        spark,
        join_path(output_dir, "merchants"),
        updates.MERCHANT_STATS,
        ["merchant_name"],
    )
    with scratch_scope(spark):
        # Feature rows track which updates have been applied, so they are always written last.
        if not (merchants.exists() and features.exists()):
            merchants.upsert(updates.compute_merchant_stats(transactions.read()))
            features.upsert(updates.build_versioned_features(transactions.read()))
        _merge(transactions, read_table(spark, data_dir, "transaction_updates"))
        if upserts := updates.compute_feature_upserts(
            features.read(), transactions.read()
        ):
            merchants.upsert(upserts[0])
            features.upsert(upserts[1])
    return updates.assemble_feature_table(features.read(), merchants.read())


def _open_transaction_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> KeyedTable:
    path = join_path(output_dir, "transactions")
    table = KeyedTable(spark, path, updates.VERSIONED_TRANSACTION, _KEY_COLUMNS)
    if not table.exists():
        table.upsert(
            updates.build_initial_versions(
                read_table(spark, data_dir, "bank_transactions")
            )
        )
    return table


def _merge(transactions: KeyedTable, updates_df: DataFrame) -> None:
    transactions.upsert(updates.resolve_upserts(transactions.read(), updates_df))

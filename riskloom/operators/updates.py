"""Compute the rows to upsert when a batch of transaction updates arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.operators.copies import without_copies
from riskloom.operators.features import assemble_features
from riskloom.operators.key_filter import BloomKeyFilter, bloom_prefilter
from riskloom.operators.profiles import profile_merchants
from riskloom.operators.skew import fits_broadcast, lookup_join
from riskloom.schemas import (
    DOUBLE,
    FEATURE_TABLE,
    LONG,
    TEXT,
    TIME,
    TRANSACTION,
    record,
)
from riskloom.sources.scratch import stage

# Each stored transaction records its source update, so that an older update cannot overwrite it.
VERSIONED_TRANSACTION = record(
    TRANSACTION, change_kind=TEXT, received_at=TIME, update_id=LONG
)

# One update changes these for all of its merchant's rows, so they are stored once per merchant.
MERCHANT_STATS = record(
    merchant_name=TEXT, merchant_txn_count=LONG, merchant_avg_amount=DOUBLE
)

# Each stored feature row records the merchant and transaction version it was computed from.
_PROVENANCE = record(merchant_name=TEXT, update_id=LONG)
VERSIONED_FEATURES = record(
    StructType(
        [field for field in FEATURE_TABLE if field.name not in MERCHANT_STATS.names]
    ),
    _PROVENANCE,
)

_MAX_BROADCAST_MERCHANTS = 300_000


def build_initial_versions(transactions: DataFrame) -> DataFrame:
    """Deduplicate the transactions and add version columns that mark them as unchanged."""
    return without_copies(transactions).withColumns(
        {
            "change_kind": lit("unchanged"),
            "received_at": lit(None).cast(TIME),
            "update_id": lit(None).cast(LONG),
        }
    )


def resolve_upserts(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the versioned rows to upsert into ``stored_df`` to apply ``updates_df``.

    The latest ``received_at`` wins, with ties broken by the higher ``update_id``. Applying updates
    is therefore idempotent and order-independent.
    """
    version = struct("received_at", "update_id")
    latest_df = (
        updates_df.groupBy("transaction_id")
        .agg(max_by(struct(*updates_df.columns), version).alias("row"))
        .select("row.*")
    )
    candidates_df = bloom_prefilter(stored_df, updates_df, ["transaction_id"])
    existing_df = candidates_df.join(updates_df, "transaction_id", "left_semi").select(
        "transaction_id",
        version.alias("held_version"),
        col("change_kind").alias("held_kind"),
    )
    change_kind = when(col("held_kind") != "inserted", "updated").otherwise("inserted")
    return (
        latest_df.join(existing_df, "transaction_id", "left")
        .filter(col("held_kind").isNull() | (version > col("held_version")))
        .withColumn("change_kind", change_kind)
        .select(*VERSIONED_TRANSACTION.names)
    )


def build_versioned_features(stored_df: DataFrame) -> DataFrame:
    """Build feature rows from versioned transactions, excluding merchant statistics.

    ``stored_df`` must contain the full history of every customer in it.
    """
    null_stats = {name: lit(None) for name in MERCHANT_STATS.names[1:]}
    features_df = assemble_features(
        stored_df, lambda df: df.withColumns(null_stats), keep=_PROVENANCE.names
    )
    return features_df.select(*VERSIONED_FEATURES.names)


def compute_merchant_stats(stored_df: DataFrame) -> DataFrame:
    """Compute :data:`MERCHANT_STATS` for every merchant with a non-null name."""
    with_merchant_df = stored_df.filter(col("merchant_name").isNotNull())
    return profile_merchants(with_merchant_df).select(*MERCHANT_STATS.names)


def assemble_feature_table(
    features_df: DataFrame,
    merchants_df: DataFrame,
    broadcast_merchants: int = _MAX_BROADCAST_MERCHANTS,
) -> DataFrame:
    """Join the stored feature rows with merchant statistics to produce the feature table.

    If the merchant table is too large to broadcast, only the top merchants by transaction count
    are broadcast and the unmatched rows are shuffled. That requires a second scan, which is
    skipped if there are fewer than ``broadcast_merchants`` merchants.
    """
    join_key = "merchant_name"
    if fits_broadcast(merchants_df):
        joined_df = lookup_join(features_df, merchants_df, join_key)
    else:
        ranked_df = merchants_df.orderBy(desc("merchant_txn_count"))
        top_merchants_df = stage(ranked_df.limit(broadcast_merchants), "busiest")
        joined_df = features_df.join(broadcast(top_merchants_df), join_key, "left")
        if top_merchants_df.count() == broadcast_merchants:
            is_resolved = isnull(join_key) | isnotnull("merchant_txn_count")
            remaining_df = joined_df.filter(~is_resolved).select(*features_df.columns)
            # Hot keys are among the top merchants, so there is no need to scan these rows for skew.
            remaining_df = lookup_join(
                remaining_df, merchants_df, join_key, source=merchants_df
            )
            joined_df = joined_df.filter(is_resolved).unionByName(remaining_df)
    return joined_df.fillna(0, MERCHANT_STATS.names).select(*FEATURE_TABLE.names)


def compute_feature_upserts(
    features_df: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return the merchant statistics and feature rows to upsert, or None if they are up to date.

    Changes are detected by comparing versions with ``stored_df``, so the result is correct after
    any number of merges or interrupted refreshes. The customers and merchants of both the old and
    the new version of a changed transaction are recomputed. Customers are selected without a
    shuffle by a :class:`BloomKeyFilter`; a rare false positive just rewrites identical rows.
    """
    entity_keys = ("customer_id", "merchant_name")
    is_updated = col("update_id").isNotNull()
    changed_df = stored_df.filter(is_updated).join(
        features_df.filter(is_updated), ["transaction_id", "update_id"], "left_anti"
    )
    changed_df = stage(changed_df.select("transaction_id", *entity_keys), "changed")
    candidates_df = bloom_prefilter(features_df, changed_df, ["transaction_id"])
    stale_df = candidates_df.join(changed_df, "transaction_id", "left_semi")
    affected_df = stage(
        changed_df.select(*entity_keys).unionByName(stale_df.select(*entity_keys)),
        "touched",
    )
    if affected_df.isEmpty():
        return None

    affected_merchants_df = affected_df.select("merchant_name").distinct()
    return (
        compute_merchant_stats(stored_df).join(
            affected_merchants_df, "merchant_name", "left_semi"
        ),
        build_versioned_features(
            BloomKeyFilter(affected_df, ["customer_id"]).passing(stored_df)
        ),
    )

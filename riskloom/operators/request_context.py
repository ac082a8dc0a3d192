"""Derive request hints from earlier requests, so that callers do not have to supply them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.clock import (
    SECONDS_PER_DAY,
    MICROSECONDS_PER_SECOND,
    to_epoch_microseconds,
)
from riskloom.operators.features import MERCHANT_LAST_SEEN
from riskloom.operators.running import PreviousRow
from riskloom.operators.timeline import Timeline
from riskloom.operators.trailing import RollingAggregates
from riskloom.schemas import BOOLEAN, DOUBLE, LONG, record

ARRIVAL_ORDER = ("received_at", "request_id")

CONTEXT_SCHEMA = record(
    time_since_last_txn=LONG,
    txn_count_24h=LONG,
    amount_sum_24h=DOUBLE,
    is_new_merchant=BOOLEAN,
    is_new_city=BOOLEAN,
)


def with_request_context(requests: DataFrame) -> DataFrame:
    """Replace the hints of valid requests with values derived from the customer's earlier requests.

    Requests are ordered by ``received_at`` at microsecond precision. Rolling windows include the
    current request and earlier arrivals. ``time_since_last_txn`` is truncated to whole seconds.
    """
    base_df = requests.drop(*CONTEXT_SCHEMA.names)
    timestamped = base_df.withColumn("instant", to_epoch_microseconds("received_at"))
    day_micros = SECONDS_PER_DAY * MICROSECONDS_PER_SECOND
    windowed = Timeline.of(
        timestamped, ["customer_id"], ["instant", "request_id"]
    ).measure(
        PreviousRow("previous", ("instant", "city")),
        MERCHANT_LAST_SEEN,
        RollingAggregates(
            "amount",
            counts={"txn_count_24h": day_micros},
            sums={"amount_sum_24h": day_micros},
        ),
    )
    derived_cols = {
        "time_since_last_txn": expr(
            f"(instant - previous.instant) div {MICROSECONDS_PER_SECOND}"
        ),
        "is_new_merchant": col(MERCHANT_LAST_SEEN.name).isNull(),
        "is_new_city": (col("city") != col("previous.city")).eqNullSafe(True),
    }
    return windowed.withColumns(derived_cols).select(
        *base_df.columns, *CONTEXT_SCHEMA.names
    )

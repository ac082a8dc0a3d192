"""Replay a ledger, declining debits for which the account has insufficient funds.

Whether a debit succeeds depends on which earlier debits were declined, so this is a fold rather
than a running sum. It processes one Arrow batch at a time, in integer paise. The two are equivalent
until an account's first decline in a batch, so NumPy's cumulative sum is used up to that point.

Hot accounts are split into slices like any other skewed key. The slices are replayed in parallel
once :func:`_compute_slice_opening_balances` has determined their opening balances.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from riskloom.functions.columns import map_lookup
from riskloom.functions.draws import Draws
from riskloom.operators.ledger import (
    MONEY_TYPE,
    POSTING_ORDER,
    is_posted,
    signed_amount,
    with_opening_balance,
)
from riskloom.operators.timeline import SLICE_COLUMN, Timeline
from riskloom.rules import SEED
from riskloom.schemas import LONG, record
from riskloom.session import register_pickle_by_value
from riskloom.sources.scratch import scratch_scope, stage

register_pickle_by_value(__name__)

# Probability that a declined payment is kept as a failed transaction, by merchant category.
DECLINE_SAMPLE_RATES = {"emi": 1.0, "rent": 0.0}
DEFAULT_DECLINE_SAMPLE_RATE = 0.1

_ACCOUNT_SLICE_KEY = ["customer_id", SLICE_COLUMN]
_MOVES_PER_PACK = 10_000


def with_funds_check(entries: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate entries, add ``declined`` and before/after balances, and mark declines FAILED."""
    rows = with_opening_balance(entries, customers, entries).select(
        *entries.columns,
        (col("opening_balance") * 100).cast(LONG).alias("opening"),
        (signed_amount() * 100).cast(LONG).alias("move"),
    )
    timeline = Timeline.of(
        rows, ["customer_id"], POSTING_ORDER, source=entries, distinct=True
    )
    rows = timeline.rows
    if timeline.cuts:
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        rows = rows.join(
            broadcast(_compute_slice_opening_balances(timeline)),
            _ACCOUNT_SLICE_KEY,
            "left",
        )
        rows = rows.withColumn("opening", coalesce("known", "opening")).drop("known")

    is_declined = is_posted() & ~col("is_credit") & (col("before") < -col("move"))
    return (
        _replay_balances(timeline.shuffled(rows), timeline)
        .withColumn("declined", is_declined)
        .withColumn("status", when(col("declined"), "FAILED").otherwise(col("status")))
        .selectExpr(
            *entries.columns,
            "declined",
            f"CAST(before * 0.01 AS {MONEY_TYPE}) AS balance_before",
            f"CAST(after * 0.01 AS {MONEY_TYPE}) AS balance_after",
        )
    )


def sample_declines(
    replayed_df: DataFrame,
    sample_rates: Mapping[str, float] = DECLINE_SAMPLE_RATES,
    default_rate: float = DEFAULT_DECLINE_SAMPLE_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Sample declined entries at their merchant category's rate and keep all other entries."""
    sample_rate = map_lookup("merchant_category", sample_rates, default_rate)
    return replayed_df.filter(
        ~col("declined") | (Draws(seed).uniform("retention") < sample_rate)
    )


def _post(balance: int, move: int) -> int:
    return balance + move if move >= 0 or balance >= -move else balance


def _replay_balances(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``before`` and ``after`` balances in paise, starting each slice from its ``opening``."""
    is_first = row_number().over(timeline.whole_slice.orderBy(*POSTING_ORDER)) == 1
    flagged_df = rows.withColumn("starts_slice", is_first)
    sorted_df = flagged_df.sortWithinPartitions(*timeline.partition, *POSTING_ORDER)
    return sorted_df.mapInArrow(
        _replay_batches, record(sorted_df.schema, before=LONG, after=LONG)
    )


def _compute_running_balances(opening: int, moves: np.ndarray) -> np.ndarray:
    """Return ``opening`` and the balance after each movement, vectorized up to the first decline."""
    balances = np.cumsum(np.append(opening, moves))
    overdraft_indices = np.flatnonzero((balances[1:] < 0) & (moves < 0))
    if len(overdraft_indices):
        first_decline = overdraft_indices[0]
        remaining_balances = accumulate(
            moves[first_decline:].tolist(), _post, initial=int(balances[first_decline])
        )
        balances[first_decline:] = list(remaining_balances)
    return balances


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    balance = 0
    for batch in batches:
        is_slice_start = batch["starts_slice"].to_numpy(zero_copy_only=False)
        moves = batch["move"].to_numpy()
        boundaries = np.union1d(np.flatnonzero(is_slice_start), [0, len(batch)])
        starts, ends = boundaries[:-1], boundaries[1:]
        openings = np.where(
            is_slice_start[starts], batch["opening"].to_numpy()[starts], balance
        )

        running_sum = np.cumsum(moves)
        after = running_sum + np.repeat(
            openings - running_sum[starts] + moves[starts], ends - starts
        )
        has_decline = np.logical_or.reduceat((after < 0) & (moves < 0), starts)
        for start, end, opening in zip(
            starts[has_decline], ends[has_decline], openings[has_decline]
        ):
            after[start:end] = _compute_running_balances(opening, moves[start:end])[1:]
        before = np.roll(after, 1)
        before[starts], balance = openings, after[-1]
        output_batch = batch.append_column("before", pa.array(before))
        yield output_batch.append_column("after", pa.array(after))


def _compute_slice_opening_balances(timeline: Timeline) -> DataFrame:
    """Compute the opening balance of each hot-account slice, returned in the ``known`` column.

    Balances must be carried through an account's packs (chunks of movements) sequentially, so that
    step is kept small. A pack whose opening balance rules out declines just adds its net flow.
    Declines can only raise a balance, so the running sum is a lower bound; if that bound already
    rules out declines, the pack's movements are left out of the shuffle.
    """
    spark = timeline.rows.sparkSession
    pack_key = [*_ACCOUNT_SLICE_KEY, "pack_no"]
    with scratch_scope(spark):
        packs_df = stage(_pack_slice_movements(timeline), "hot-accounts")
        running_window = Window.partitionBy("customer_id").orderBy(
            SLICE_COLUMN, "pack_no"
        )
        min_opening = (
            col("opening") + F.sum("net_flow").over(running_window) - col("net_flow")
        )
        summary_df = packs_df.drop("moves").withColumn(
            "at_risk", min_opening < col("enough")
        )
        at_risk_df = packs_df.select(*pack_key, "moves").join(
            summary_df.filter("at_risk"), pack_key, "left_semi"
        )
        partitioned_df = summary_df.join(at_risk_df, pack_key, "left").repartition(
            "customer_id"
        )
        schema = f"customer_id string, {SLICE_COLUMN} long, known long"
        openings_df = partitioned_df.sortWithinPartitions(*pack_key).mapInArrow(
            _carry_balances_forward, schema
        )
        return spark.createDataFrame(openings_df.toArrow())


def _carry_balances_forward(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    customer_id, balance = None, 0
    for pack in (pack for batch in batches for pack in batch.to_struct_array()):
        if pack["customer_id"].as_py() != customer_id:
            customer_id = pack["customer_id"].as_py()
            balance = pack["opening"].as_py()
        if pack["pack_no"].as_py() == 0:
            opening_row = {
                "customer_id": customer_id,
                SLICE_COLUMN: pack[SLICE_COLUMN].as_py(),
                "known": balance,
            }
            yield pa.RecordBatch.from_pylist([opening_row])
        if balance >= pack["enough"].as_py():
            balance += pack["net_flow"].as_py()
        else:
            balance = int(
                _compute_running_balances(balance, pack["moves"].values.to_numpy())[-1]
            )


def _pack_slice_movements(timeline: Timeline) -> DataFrame:
    """Chunk hot slices into ordered movement arrays; a balance of ``enough`` avoids any decline."""
    slice_window = Window.partitionBy(*_ACCOUNT_SLICE_KEY).orderBy(*POSTING_ORDER)
    running_cols = {
        "place": row_number().over(slice_window),
        "flow": F.sum("move").over(slice_window),
    }
    pack_no = floor(col("place") / _MOVES_PER_PACK).alias("pack_no")
    flow_before = min_by(col("flow") - col("move"), "place")
    return (
        timeline.shuffled(timeline.hot_rows)
        .withColumns(running_cols)
        .groupBy(*_ACCOUNT_SLICE_KEY, "opening", pack_no)
        .agg(
            sort_array(collect_list(struct("place", "move")))["move"].alias("moves"),
            F.sum("move").alias("net_flow"),
            (flow_before - F.min("flow")).alias("enough"),
        )
    )

"""Inject synthetic, labelled fraud into a sample of real transactions."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    format_string,
    hour,
    least,
    lit,
    make_dt_interval,
    when,
)

from riskloom.functions.columns import ColumnMap, is_at_or_before
from riskloom.functions.draws import Draws
from riskloom.operators.copies import once_each
from riskloom.operators.running import RowNumber
from riskloom.operators.timeline import Timeline
from riskloom.rules import SEED, TIER_1_CITIES, TIER_2_CITIES

FRAUD_RATE = 0.001

# Share of injected fraud assigned to each scenario.
SCENARIO_SHARES = {
    "account_takeover": 0.4,
    "card_cloning": 0.3,
    "unusual_merchant": 0.2,
    "velocity_attack": 0.1,
}

# Minimum and maximum amount multiplier for each scenario.
AMOUNT_MULTIPLIER_RANGES = {
    "account_takeover": (3.0, 10.0),
    "card_cloning": (1.5, 5.0),
    "unusual_merchant": (5.0, 20.0),
}

# High-risk merchants and their category codes.
RISKY_MERCHANTS = {
    "Crypto Exchange": "MCC_6051",
    "Foreign Wire": "MCC_4829",
    "Casino Online": "MCC_7995",
    "Adult Content": "MCC_5967",
}

MAX_BALANCE_SHARE = 0.95
VELOCITY_AMOUNT_RANGE = (100.0, 500.0)
TAKEOVER_HOURS = (1, 2, 3, 4, 5)


def with_fraud_plan(
    transactions: DataFrame,
    rate: float = FRAUD_RATE,
    scenario_shares: Mapping[str, float] = SCENARIO_SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Deduplicate transactions and add ``drawn``, ``skipped`` and ``planned_type``.

    Exactly ``floor(rate * n)`` of the ``n`` transactions are sampled. Sampled credits and known
    fraud are skipped and not replaced; the rest are assigned a scenario.
    """
    draws = Draws(seed)
    sample_key = {"ticket": draws.uniform("target")}
    is_sampled = _exact_sample_predicate(
        transactions.withColumns(sample_key), Fraction(str(rate))
    )
    is_ineligible = col("is_credit") | col("is_fraud").eqNullSafe(True)
    plan_columns = {
        "drawn": is_sampled,
        "skipped": is_sampled & is_ineligible,
        "planned_type": when(
            is_sampled & ~is_ineligible, draws.weighted("scenario", scenario_shares)
        ),
    }
    return (
        once_each(transactions)
        .withColumns(sample_key)
        .withColumns(plan_columns)
        .drop(*sample_key)
    )


def inject_fraud(planned_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply each row's ``planned_type`` scenario, label it as fraud and flag it as ``planted``.

    Rows without a scenario keep their values. Changes do not propagate to the account's later
    balances.
    """
    scenario = col("planned_type")
    is_injected = scenario.isNotNull()
    override_columns: ColumnMap = {}
    for name, overrides in _scenario_overrides(Draws(seed)).items():
        for column, value in overrides.items():
            fallback = override_columns.get(column, col(column))
            override_columns[column] = when(scenario == name, value).otherwise(fallback)

    fraud_values = {
        "balance_after": _clip_at_zero(col("balance_before") - col("amount")),
        "is_fraud": lit(True),
        "fraud_type": scenario,
    }
    fraud_columns = {
        column: when(is_injected, value).otherwise(col(column))
        for column, value in fraud_values.items()
    }
    return planned_df.withColumns(override_columns).withColumns(
        fraud_columns | {"planted": is_injected}
    )


def _scenario_overrides(draws: Draws) -> dict[str, ColumnMap]:
    """Return the column overrides for each scenario."""
    max_amount = _clip_at_zero(col("balance_before") * MAX_BALANCE_SHARE)
    inflated_amounts = {
        name: least(
            col("amount") * draws.uniform("amount", *multiplier_range), max_amount
        )
        for name, multiplier_range in AMOUNT_MULTIPLIER_RANGES.items()
    }
    cities = lit([*TIER_1_CITIES, *TIER_2_CITIES])
    hour_offset = draws.element("hour", lit(list(TAKEOVER_HOURS))) - hour("timestamp")
    device_id = format_string("DEV%08X", draws.integer("device", 16**8))
    return {
        "account_takeover": {
            "amount": inflated_amounts["account_takeover"],
            "timestamp": col("timestamp") + make_dt_interval(hours=hour_offset),
            "city": draws.element("city", cities),
            "device_id": device_id,
        },
        "card_cloning": {
            "amount": inflated_amounts["card_cloning"],
            "city": draws.element("city", array_except(cities, array("city"))),
        },
        "unusual_merchant": {
            "amount": inflated_amounts["unusual_merchant"],
            "merchant_name": draws.element("merchant", lit(list(RISKY_MERCHANTS))),
            "mcc_code": draws.element("merchant", lit(list(RISKY_MERCHANTS.values()))),
        },
        "velocity_attack": {"amount": draws.uniform("amount", *VELOCITY_AMOUNT_RANGE)},
    }


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)


def _exact_sample_predicate(df: DataFrame, rate: Fraction) -> Column:
    """Return a predicate that samples exactly ``floor(rate * n)`` of ``n`` distinct transactions.

    It selects the lowest values of the random key ``ticket``. Only candidates below a threshold
    are ranked and only the cutoff row is collected, which avoids a full sort or a join.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The fraud rate must lie between 0 and 1, not {float(rate)}")
    total = df.select("transaction_id").distinct().count()
    sample_size = math.floor(total * rate)
    if sample_size == 0:
        return lit(False)

    order_by = ["ticket", "transaction_id"]
    # Oversample by six standard deviations; double the threshold in the rare case it falls short.
    threshold = (sample_size + 6 * math.sqrt(sample_size) + 20) / total
    while True:
        candidates_df = df.select(*order_by).filter(col("ticket") < threshold)
        ranked_df = Timeline.of(
            candidates_df.distinct(), [], order_by, source=candidates_df
        ).measure(RowNumber("place"))
        cutoff_row = ranked_df.filter(col("place") == sample_size).first()
        if cutoff_row is not None:
            return is_at_or_before(cutoff_row, order_by)
        threshold *= 2

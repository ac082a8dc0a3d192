"""Expressions that derive scoring response fields from a fraud probability."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, when

from riskloom.functions.columns import ColumnMap
from riskloom.rules import FRAUD_THRESHOLD, RISK_LEVELS

FRAUD = "FRAUD"
LEGITIMATE = "LEGITIMATE"

_DISPLAY_DECIMALS = 4


def is_flagged(probability: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Check whether ``probability`` is at or above the fraud threshold."""
    return probability >= threshold


def prediction(probability: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Return the predicted label, ``FRAUD`` or ``LEGITIMATE``."""
    return when(is_flagged(probability, threshold), FRAUD).otherwise(LEGITIMATE)


def risk_level(
    probability: Column, thresholds: Mapping[str, float] = RISK_LEVELS
) -> Column:
    """Return the highest risk level whose threshold ``probability`` meets."""
    levels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *(when(probability >= thresholds[level], level) for level in levels_desc)
    )


def verdict_columns(probability: Column) -> ColumnMap:
    """Return the four prediction columns. Thresholds are applied to the unrounded probability."""
    return {
        "fraud_probability": bround(probability, _DISPLAY_DECIMALS),
        "prediction": prediction(probability),
        "risk_level": risk_level(probability),
        "confidence": bround(2 * F.abs(probability - 0.5), _DISPLAY_DECIMALS),
    }

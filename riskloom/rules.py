"""Business rules: lookup tables and thresholds used for features and predictions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SEED = 42

# Fixed prior risk of each merchant category.
CATEGORY_RISK = {
    "income": 0.01,
    "utilities": 0.05,
    "education": 0.05,
    "rent": 0.05,
    "emi": 0.05,
    "grocery": 0.1,
    "healthcare": 0.1,
    "food_delivery": 0.15,
    "fuel": 0.15,
    "entertainment": 0.2,
    "travel": 0.25,
    "ecommerce": 0.3,
    "investment": 0.3,
    "p2p_transfer": 0.35,
}

# Categorical encodings that the saved models were trained with.
TYPE_CODES = {
    "UPI": 1,
    "DEBIT_CARD": 2,
    "CREDIT_CARD": 3,
    "NEFT": 4,
    "IMPS": 5,
    "ATM": 6,
    "SALARY": 7,
    "PENSION": 8,
    "EMI": 9,
    "REFUND": 10,
    "PARENT_TRANSFER": 11,
}
STATUS_CODES = {"FAILED": 0, "SUCCESS": 1}

# Tier 1 and tier 2 cities; all others default to tier 3.
TIER_1_CITIES = (
    "Ahmedabad",
    "Bangalore",
    "Chennai",
    "Delhi",
    "Hyderabad",
    "Kolkata",
    "Mumbai",
    "Pune",
)
TIER_2_CITIES = (
    "Agra",
    "Bhopal",
    "Coimbatore",
    "Guwahati",
    "Indore",
    "Jaipur",
    "Kanpur",
    "Lucknow",
    "Ludhiana",
    "Nagpur",
    "Nashik",
    "Patna",
    "Ranchi",
    "Vadodara",
    "Visakhapatnam",
)
CITY_TIERS = dict.fromkeys(TIER_1_CITIES, 1) | dict.fromkeys(TIER_2_CITIES, 2)


@dataclass(frozen=True)
class FeatureRules:
    """Feature engineering settings. A model must be scored with the rules it was trained with."""

    category_risk: Mapping[str, float] = field(default_factory=CATEGORY_RISK.copy)
    other_category_risk: float = 0.2
    type_codes: Mapping[str, int] = field(default_factory=TYPE_CODES.copy)
    other_type_code: int = 0
    status_codes: Mapping[str, int] = field(default_factory=STATUS_CODES.copy)
    other_status_code: int = 2
    city_tiers: Mapping[str, int] = field(default_factory=CITY_TIERS.copy)
    other_city_tier: int = 3
    last_night_hour: int = 5
    last_salary_day: int = 7
    outlier_zscore: float = 2.0
    low_balance: float = 10_000.0
    large_withdrawal_share: float = 0.3


DEFAULT_RULES = FeatureRules()

# A payment is classified as fraud at or above this probability.
FRAUD_THRESHOLD = 0.5

# Minimum fraud probability for each risk level.
RISK_LEVELS = {"LOW": 0.0, "MEDIUM": 0.1, "HIGH": 0.3, "CRITICAL": 0.7}

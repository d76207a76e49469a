"""Bucketing expressions for ages, chronic condition counts and risk scores."""

from collections.abc import Mapping

# Band label -> inclusive (lower, upper) bounds.
AGE_BANDS = {"18-34": (17, 34), "35-49": (35, 49), "50-64": (50, 64), "65+": (65, 120)}
CHRONIC_BANDS = {"0-1": (-1, 1), "2-3": (2, 3), "4+": (4, 99)}

# Inclusive lower probability thresholds for the medium and high risk buckets.
MEDIUM_RISK = 0.3
HIGH_RISK = 0.6
RISK_BUCKETS = ("low", "medium", "high")


def _band(column: str, bands: Mapping[str, tuple[int, int]]) -> str:
    cases = " ".join(
        f"WHEN {column} BETWEEN {lower} AND {upper} THEN '{label}'"
        for label, (lower, upper) in bands.items()
    )
    return f"CASE {cases} ELSE 'Unknown' END"


def age_band(age: str = "age") -> str:
    """Map an age to its band, or to Unknown if it is null or out of range."""
    return _band(age, AGE_BANDS)


def chronic_band(condition_count: str = "chronic_conditions_count") -> str:
    """Map a chronic condition count to its band, or to Unknown if it is null or out of range."""
    return _band(condition_count, CHRONIC_BANDS)


def risk_bucket(probability: str = "probability") -> str:
    """Map a probability to low, medium or high. Pass the unrounded value: 0.29996 is low."""
    return (
        f"CASE WHEN {probability} >= {HIGH_RISK}D THEN 'high' "
        f"WHEN {probability} >= {MEDIUM_RISK}D THEN 'medium' "
        f"WHEN {probability} IS NOT NULL THEN 'low' END"
    )

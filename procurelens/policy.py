"""The buyer's business rules: the weights, tolerances and thresholds used for scores and risk flags."""

from __future__ import annotations

import json
import math
from dataclasses import astuple, dataclass, replace
from datetime import date

# Default as-of dates for evaluating open invoices: the end of financial year 2024-25,
# and the end of the following month, which the incremental change loads cover.
YEAR_END = date(2025, 3, 31)
NEXT_MONTH_END = date(2025, 4, 30)

# Tiers from best to worst.
TIERS = ("Excellent", "Good", "Average", "Poor")


@dataclass(frozen=True)
class Weights:
    """The weight of each dimension in the composite score."""

    payment: float = 0.25
    delivery: float = 0.30
    quality: float = 0.25
    gst: float = 0.20

    def __post_init__(self) -> None:
        weights = astuple(self)
        if min(weights) < 0 or not math.isclose(sum(weights), 1):
            raise ValueError(
                f"weights must be non-negative and add up to 1, got {weights}"
            )


@dataclass(frozen=True)
class Policy:
    """Configuration for vendor scoring, invoice reconciliation and risk flags. Amounts are in rupees."""

    # Scoring
    weights: Weights = Weights()
    tier_floors: tuple[float, float, float] = (90, 75, 60)
    neutral_score: float = 50
    late_after_days: int = 30
    paid_statuses: tuple[str, ...] = ("Paid",)
    score_match_ratio: float = 0.01

    # Reconciliation
    mismatch_ratio: float = 0.05
    mismatch_amount: float = 5000

    # Risk flags
    min_composite_score: float = 60
    min_delivery_score: float = 65
    min_gst_score: float = 70
    max_itc_at_risk: float = 10000
    concentration_vendors: int = 2
    max_concentration_pct: float = 35

    def __post_init__(self) -> None:
        floors = list(self.tier_floors)
        if len(floors) != len(TIERS) - 1 or floors != sorted(floors, reverse=True):
            raise ValueError(
                f"tier_floors must be {len(TIERS) - 1} descending scores, got {floors}"
            )

    def amended(self, **overrides: object) -> Policy:
        """Return a copy of this policy with the given fields overridden. None values are ignored."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Parse a policy from a JSON object, using the defaults for missing fields."""
        overrides = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in json.loads(text).items()
        }
        return cls(**{**overrides, "weights": Weights(**overrides.get("weights", {}))})


DEFAULT_POLICY = Policy()

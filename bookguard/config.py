"""Settings shared by the pipeline stages.

The defaults are the values the fraud workload was built with: the labelled
window, the lead-time cap, the whitelist limits, the risky agency prefixes and
destination countries, and the model settings.  Every stage takes a
``FraudConfig`` so a team can rerun the pipeline on another window or with
other limits without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Risky agency prefixes of the client reference, compared after upper-casing.
AGENCY_PREFIXES = ("AGY", "BDT", "HOLIDAYS", "ARAS")

# Destination countries with the highest fraud rates in the bed-bank catalogue.
RISKY_COUNTRIES = ("AE", "ID", "MY", "TH")

# Payment-type indicator columns the models read, in sorted value order.
PAYMENT_TYPES = ("0", "BookNowPayLater", "Credit", "PayWithCreditCard")


@dataclass(frozen=True)
class FraudConfig:
    """Parameters of the feature pipeline."""

    window_start: dt.date = dt.date(2023, 8, 1)
    window_end: dt.date = dt.date(2024, 10, 30)
    max_lead_days: int = 302
    web_application: str = "evolution"
    default_application: str = "evolution"
    bedbank_company: str = "HBD"
    bedbank_unit: str = "B"
    gross_flag: str = "Gross"
    booking_operation: str = "Booking"
    ledger_since: dt.date = dt.date(2023, 1, 1)
    whitelist_max_prior: int = 20
    whitelist_max_days: int = 20
    login_window_hours: int = 24
    agency_prefixes: tuple[str, ...] = AGENCY_PREFIXES
    risky_countries: tuple[str, ...] = RISKY_COUNTRIES
    exclude_modifications: bool = False
    modification_flags: tuple[str, ...] = ("S", "Y")


@dataclass(frozen=True)
class ForestConfig:
    """Settings of the class-weighted random forest."""

    num_trees: int = 200
    max_depth: int = 10
    min_instances_per_node: int = 12
    impurity: str = "gini"
    negative_weight: float = 1.0
    positive_weight: float = 1000.0
    seed: int = 42
    max_bins: int = 256
    feature_subset_strategy: str = "sqrt"


@dataclass(frozen=True)
class GridConfig:
    """The tuning grid: every combination is fitted and reported."""

    num_trees: tuple[int, ...] = (200, 150, 100)
    max_depth: tuple[int, ...] = (10,)
    min_samples_split: tuple[int, ...] = (2,)
    min_instances_per_node: tuple[int, ...] = (12, 15, 20, 25)
    criterion: tuple[str, ...] = ("gini", "entropy", "log_loss")
    class_weights: tuple[tuple[float, float], ...] = ((689.0, 3360347.0), (1.0, 1000.0), (1.0, 10000.0))
    sample_sizes: tuple[float, ...] = (0.7,)
    seed: int = 42
    extra: dict = field(default_factory=dict)


DEFAULT = FraudConfig()

"""Decision policy: the parameters every job takes, checked once."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from dataclasses import dataclass, field, fields


@dataclass(frozen=True)
class Policy:
    """Run parameters of the category decision jobs.

    Defaults are the shipped policy: housewares as the main category against
    two comparison categories, fixed scoring weights and thresholds, a
    +/-5% pricing grid under three assumed elasticities, and the November
    2017 event week against the four weeks before it.
    """

    version: str = "category-decision-v2"
    main_category: str = "housewares"
    comparison_categories: tuple[str, ...] = ("bed_bath_table", "furniture_decor")
    delivered_status: str = "delivered"
    # Price band edges (lower edges inclusive) and the band codes they delimit.
    band_edges: tuple[float, ...] = (25.0, 50.0, 100.0)
    band_labels: tuple[str, ...] = ("low", "mid", "mid_high", "high")
    # Scorecard weights: gmv, velocity, review, freight (freight inverted).
    weights: tuple[tuple[str, float], ...] = (
        ("gmv", 0.35),
        ("velocity", 0.25),
        ("review", 0.25),
        ("freight", 0.15),
    )
    delist_percentile: float = 0.15
    review_floor: float = 3.0
    review_min_items: int = 3
    gap_threshold: float = 1.25
    onboarding_review_floor: float = 4.5
    onboarding_limit: int = 15
    price_moves: tuple[float, ...] = (-0.05, 0.0, 0.05)
    elasticities: tuple[float, ...] = (-0.8, -1.2, -1.6)
    headroom_probe_move: float = 0.05
    event_start: dt.date = dt.date(2017, 11, 20)
    event_end: dt.date = dt.date(2017, 11, 26)
    baseline_start: dt.date = dt.date(2017, 10, 23)
    baseline_end: dt.date = dt.date(2017, 11, 19)
    baseline_periods: float = 4.0
    tolerance: float = 0.01
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        names = [name for name, _ in self.weights]
        if sorted(names) != ["freight", "gmv", "review", "velocity"]:
            raise ValueError(f"weights must name gmv, velocity, review and freight, got {names}")
        if abs(sum(w for _, w in self.weights) - 1.0) > 1e-9:
            raise ValueError("scoring weights must sum to 1")
        if not self.comparison_categories:
            raise ValueError("at least one comparison category is required")
        if self.main_category in self.comparison_categories:
            raise ValueError("the main category cannot also be a comparison category")
        if not 0.0 < self.delist_percentile < 1.0:
            raise ValueError("delist percentile must lie strictly between 0 and 1")
        if len(self.band_labels) != len(self.band_edges) + 1:
            raise ValueError("there must be one more band label than band edges")
        if list(self.band_edges) != sorted(self.band_edges):
            raise ValueError("band edges must be ascending")
        if self.gap_threshold <= 0 or not math.isfinite(self.gap_threshold):
            raise ValueError("gap threshold must be positive")
        if self.headroom_probe_move not in self.price_moves:
            raise ValueError("the headroom probe move must be one of the price moves")
        if self.event_end < self.event_start or self.baseline_end < self.baseline_start:
            raise ValueError("windows must end on or after their start")
        if self.baseline_periods <= 0:
            raise ValueError("baseline periods must be positive")

    @property
    def categories(self) -> tuple[str, ...]:
        return (self.main_category, *self.comparison_categories)

    @property
    def fingerprint(self) -> str:
        """SHA-256 of all parameters: runs with equal fingerprints followed the same rules."""
        values = {f.name: getattr(self, f.name) for f in fields(self) if f.compare}
        return hashlib.sha256(json.dumps(values, default=str, sort_keys=True).encode()).hexdigest()

    def weight(self, name: str) -> float:
        return dict(self.weights)[name]

    @property
    def event_window(self) -> tuple[dt.date, dt.date]:
        """Half-open [start, end + 1 day) window of the event."""
        return self.event_start, self.event_end + dt.timedelta(days=1)

    @property
    def baseline_window(self) -> tuple[dt.date, dt.date]:
        """Half-open [start, end + 1 day) window of the baseline."""
        return self.baseline_start, self.baseline_end + dt.timedelta(days=1)


#: The keys of a policy file, and the ``Policy`` fields that they set.
POLICY_FILE = {
    "policy_version": "version",
    "main_category": "main_category",
    "benchmark_categories": "comparison_categories",
    "scoring_weights": "weights",
    "thresholds": {
        "delist_percentile": "delist_percentile",
        "hard_review_floor": "review_floor",
        "hard_review_min_items": "review_min_items",
        "gap_ratio": "gap_threshold",
        "intro_review_floor": "onboarding_review_floor",
        "intro_seller_limit": "onboarding_limit",
    },
    "pricing": {"price_moves": "price_moves", "elasticities": "elasticities"},
    "promotion_windows": {
        "event_start": "event_start",
        "event_end": "event_end",
        "baseline_start": "baseline_start",
        "baseline_end": "baseline_end",
        "baseline_weeks": "baseline_periods",
    },
    "reconciliation_tolerance": "tolerance",
}


def policy_from_file_text(text: str) -> Policy:
    """A policy from the text of a policy file: every key of ``POLICY_FILE`` must be there.

    Further keys are allowed, for notes.  Values that contradict each other
    raise ``ValueError``, like a key that is missing.
    """
    return Policy(**_field_values(_fields_of_file(_json_object(text), POLICY_FILE, "")))


def _fields_of_file(given: dict, form: dict, within: str) -> dict:
    if missing := sorted(form.keys() - given.keys()):
        raise ValueError(f"the policy file lacks {', '.join(within + m for m in missing)}")
    values = {}
    for key, field_name in form.items():
        if isinstance(field_name, str):
            values[field_name] = given[key]
        elif isinstance(given[key], dict):
            values |= _fields_of_file(given[key], field_name, f"{within}{key}.")
        else:
            raise ValueError(f"{within}{key} must be an object")
    return values


def _json_object(text: str) -> dict:
    given = json.loads(text)
    if not isinstance(given, dict):
        raise ValueError("a policy must be a JSON object")
    return given


def policy_from_json(text: str) -> Policy:
    """A policy from a whole policy file, or from a JSON object of the ``Policy`` fields that differ from the defaults.

    Dates are ISO strings and ``weights`` an object by measure.  Unknown fields
    are refused, so a misspelt one cannot leave a default in force unnoticed.
    """
    given = _json_object(text)
    if given.keys() & (POLICY_FILE.keys() - {f.name for f in fields(Policy)}):
        return policy_from_file_text(text)
    known = {f.name for f in fields(Policy)} - {"extra"}
    if unknown := sorted(given.keys() - known):
        raise ValueError(f"unknown policy fields: {', '.join(unknown)}")
    return Policy(**_field_values(given))


def _field_values(given: dict) -> dict:
    values = {}
    for name, value in given.items():
        if name.startswith(("event_", "baseline_")) and name != "baseline_periods":
            value = dt.date.fromisoformat(value)
        elif name == "weights":
            value = tuple((measure, float(weight)) for measure, weight in value.items())
        elif isinstance(value, list):
            value = tuple(value)
        values[name] = value
    return values


DEFAULT_POLICY = Policy()

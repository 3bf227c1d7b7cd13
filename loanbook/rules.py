"""Validation and scoring rules.

A rule set names the fields that must not be NULL, the fields checked for
three-sigma outliers, and the ordered score weights.  A band set maps a score
to a label through inclusive upper edges.  Both default to the standard loan
job's configuration and can be loaded from the ``rule_sets`` and
``risk_bands`` tables, which are small configuration tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Standard loan job configuration: required fields, outlier-checked fields and
# score weights (in summation order).
DEFAULT_REQUIRED = (
    "loan_id",
    "customer_id",
    "loan_amount",
    "start_date",
    "end_date",
    "interest_rate",
    "payment_frequency",
)
DEFAULT_NUMERIC = ("loan_amount", "interest_rate", "credit_score", "debt_to_income_ratio")
DEFAULT_WEIGHTS = (
    ("credit_score", -0.4),
    ("debt_to_income_ratio", 0.3),
    ("payment_history_score", -0.2),
    ("loan_amount", 0.1),
)
# Standard risk bands: label and inclusive upper score edge; the last band has no edge.
DEFAULT_BAND_EDGES = (("Low Risk", 30.0), ("Medium Risk", 70.0), ("High Risk", None))

# Canonical category values of the loan table.
PAYMENT_FREQUENCIES = ("MONTHLY", "WEEKLY", "BIWEEKLY")
LOAN_PURPOSES = ("DEBT_CONSOLIDATION", "HOME_IMPROVEMENT", "MAJOR_PURCHASE", "BUSINESS", "EDUCATION")


@dataclass(frozen=True)
class BandSet:
    """Ordered bands: ``(label, upper_bound)``; a score takes the first band whose
    bound is not NULL and is at least the score, else the first band without a bound."""

    name: str = "default"
    bands: tuple = DEFAULT_BAND_EDGES

    @property
    def labels(self) -> tuple:
        return tuple(label for label, _ in self.bands)

    @property
    def fallback(self) -> str:
        open_ended = [label for label, upper in self.bands if upper is None]
        if not open_ended:
            raise ValueError(f"band set {self.name!r} has no open-ended band")
        return open_ended[0]


@dataclass(frozen=True)
class Rules:
    """Required fields, numeric (outlier-checked) fields and ordered weights."""

    name: str = "default"
    required: tuple = DEFAULT_REQUIRED
    numeric: tuple = DEFAULT_NUMERIC
    weights: tuple = DEFAULT_WEIGHTS
    sigmas: float = 3.0
    bands: BandSet = field(default_factory=BandSet)


DEFAULT_RULES = Rules()
DEFAULT_BANDS = BandSet()


def rules_from_table(rule_sets: DataFrame, name: str, bands: BandSet = DEFAULT_BANDS) -> Rules:
    """Build one rule set from the ``rule_sets`` configuration table.

    The table is a few dozen rows of configuration, so it is collected once to
    build column expressions; the loan data itself never leaves the executors.
    """
    rows = (
        rule_sets.where(rule_sets.rule_set == name)
        .select("role", "field", "weight", "rule_order")
        .dropDuplicates()
        .collect()
    )
    if not rows:
        raise ValueError(f"rule set {name!r} not found")
    by_role: dict = {"required": [], "numeric": [], "weight": []}
    for r in sorted(rows, key=lambda r: (r.role, r.rule_order)):
        if r.role in by_role:
            by_role[r.role].append(r)
    return Rules(
        name=name,
        required=tuple(r.field for r in by_role["required"]),
        numeric=tuple(r.field for r in by_role["numeric"]),
        weights=tuple((r.field, float(r.weight)) for r in by_role["weight"]),
        bands=bands,
    )


def all_rules_from_table(rule_sets: DataFrame, bands: BandSet = DEFAULT_BANDS) -> list:
    """Every rule set of the configuration table, in name order."""
    names = sorted(r.rule_set for r in rule_sets.select("rule_set").distinct().collect())
    return [rules_from_table(rule_sets, n, bands) for n in names]


def band_sets_from_table(risk_bands: DataFrame) -> list:
    """Every band set of the ``risk_bands`` configuration table, in name order."""
    rows = risk_bands.select("band_set", "label", "upper_bound", "band_order").dropDuplicates().collect()
    sets: dict = {}
    for r in sorted(rows, key=lambda r: (r.band_set, r.band_order)):
        sets.setdefault(r.band_set, []).append((r.label, None if r.upper_bound is None else float(r.upper_bound)))
    return [BandSet(name=k, bands=tuple(v)) for k, v in sorted(sets.items())]


def band_set_from_table(risk_bands: DataFrame, name: str) -> BandSet:
    for bs in band_sets_from_table(risk_bands.where(risk_bands.band_set == name)):
        return bs
    raise ValueError(f"band set {name!r} not found")

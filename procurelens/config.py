"""Business constants: table layouts, scoring weights, tiers, tolerances and flag thresholds.

Every value here is part of the result definition; changing one changes answers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Required business columns of each landed table kind, in their canonical order.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "vendors": [
        "vendor_id", "vendor_name", "category", "gstin", "state", "city",
        "onboarded_date", "payment_terms_days", "contact_email",
    ],
    "invoices": [
        "invoice_id", "vendor_id", "invoice_date", "due_date", "invoice_amount",
        "taxable_amount", "gst_rate", "gst_amount", "total_amount",
        "payment_date", "status", "po_number",
    ],
    "gstr2a": [
        "gstin", "supplier_gstin", "invoice_number", "invoice_date",
        "taxable_amount", "gst_amount", "total_amount", "filing_status", "filing_date",
    ],
    "deliveries": [
        "delivery_id", "vendor_id", "po_number", "promised_date", "actual_date",
        "quantity_ordered", "quantity_delivered", "quality_score", "defect_rate_pct",
    ],
}

# Raw record tables (already split into text fields) per table kind.
RAW_TABLES: dict[str, str] = {
    "vendors": "vendor_master",
    "invoices": "invoices",
    "gstr2a": "gstr2a_lines",
    "deliveries": "deliveries",
}

# File order of a record: landed file path, then line within the file.
FILE_ORDER = ("source_file", "source_line")

# Field texts that mean "missing" in landed CSV files (an empty field is missing too).
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#NA", "<NA>",
]

# GSTIN layout: 2-digit state code, 5 letters, 4 digits, a letter, an entity digit, 'Z', a check character.
GSTIN_PATTERN = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]$"

# Dimension weights of the composite score, in evaluation order.
WEIGHTS: list[tuple[str, float]] = [
    ("payment_score", 0.25),
    ("delivery_score", 0.30),
    ("quality_score", 0.25),
    ("gst_score", 0.20),
]
DIMENSIONS = [name for name, _ in WEIGHTS]

# Tier floors on the rounded composite, best first; anything lower is 'Poor'.
TIERS: list[tuple[str, float]] = [("Excellent", 90.0), ("Good", 75.0), ("Average", 60.0)]
TIER_ORDER = ["Excellent", "Good", "Average", "Poor"]

SEVERITY_ORDER = ["High", "Medium", "Low"]

# Reconciliation statuses.
GSTIN_INVALID = "GSTIN Invalid"
MISSING_IN_2A = "Missing in GSTR-2A"
AMOUNT_MISMATCH = "Amount Mismatch"
MATCHED = "Matched"

CRORE = 10_000_000


@dataclass(frozen=True)
class ScoringRules:
    """Parameters of the four dimension scores."""

    late_after_days: int = 30          # paid more than this many days after the invoice date is late
    late_weight: float = 60.0
    overdue_weight: float = 40.0
    on_time_weight: float = 60.0
    fill_weight: float = 40.0
    default_fill_pct: float = 100.0    # a vendor whose fill rates are all missing
    default_quality: float = 3.0       # a vendor whose ratings are all missing
    default_defect_pct: float = 0.0    # a vendor whose defect rates are all missing
    quality_weight: float = 70.0
    defect_weight: float = 30.0
    max_rating: float = 5.0
    defect_scale_pct: float = 10.0
    gst_match_tolerance: float = 0.01  # relative difference still counted as a filing match
    missing_dimension: float = 50.0    # a vendor with no activity on a dimension


@dataclass(frozen=True)
class ReconRules:
    """Tolerances of the invoice-to-filing reconciliation."""

    abs_tolerance: float = 5000.0
    rel_tolerance: float = 0.05


@dataclass(frozen=True)
class FlagRules:
    """Default thresholds of the risk rules."""

    low_score: float = 60.0
    itc_at_risk: float = 10000.0
    poor_delivery: float = 65.0
    gst_compliance: float = 70.0
    top_n: int = 2
    concentration_pct: float = 35.0


SCORING = ScoringRules()
RECON = ReconRules()
FLAGS = FlagRules()


@dataclass(frozen=True)
class OutputTables:
    """Names of the tables a full run writes, in build order."""

    cleaned: tuple[str, ...] = ("vendors", "invoices", "gstr2a", "deliveries")
    derived: tuple[str, ...] = ("scorecard", "gst_recon", "itc_summary", "risk_flags")
    report: tuple[str, ...] = field(
        default=("vendors", "invoices", "deliveries", "scorecard", "gst_recon", "itc_summary", "risk_flags")
    )

    @property
    def all(self) -> tuple[str, ...]:
        return self.cleaned + self.derived


OUTPUTS = OutputTables()

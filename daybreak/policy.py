"""Thresholds, defaults and allowed values for the business rules."""

from decimal import Decimal

# Currencies. Securities missing from the security master default to USD.
BASE_CURRENCY = "CAD"
DEFAULT_CURRENCY = "USD"
DEFAULT_RATE = Decimal("1.35")

# Maximum price change as a fraction of the previous price; larger moves are considered implausible.
MAX_PRICE_MOVE = Decimal("0.25")
PREFERRED_PRICE_SOURCE = "VENDOR"

# Position breaks: the quantity tolerance and the minimum impact for each severity.
QUANTITY_TOLERANCE = Decimal("0.01")
HIGH_IMPACT = 1_000_000
MEDIUM_IMPACT = 100_000
SEVERITIES = ("HIGH", "MEDIUM", "LOW")
BREAK_TYPES = ("QUANTITY_MISMATCH", "MISSING_IN_CUSTODIAN", "MISSING_IN_INTERNAL")

# Cash breaks: each difference must be strictly below its limit.
CASH_IDENTITY_LIMIT = Decimal("0.05")
CASH_SETTLEMENT_LIMIT = Decimal("1")
CASH_CONTINUITY_LIMIT = Decimal("0.05")

# Fund accounting.
BASIS_POINTS = 10_000
FEE_DAYS_PER_YEAR = 365
OPENING_CASH_SHARE = Decimal("0.03")
SETTLEMENT_LAG_DAYS = 2
HOLDINGS_TIE_OUT_SHARE = Decimal("0.0001")

# Data-quality score bands.
HEALTHY_SCORE = 95
WATCH_SCORE = 90

# Triage: the number of recent trades to consider, and the allowed values for an analysis.
RECENT_TRADES = 6
ROOT_CAUSES = (
    "UNSETTLED_TRADE",
    "CORPORATE_ACTION",
    "PRICING_ERROR",
    "TIMING_DIFFERENCE",
    "DATA_ENTRY_ERROR",
    "FX_MISMATCH",
    "UNKNOWN",
)
OWNER_TEAMS = (
    "Trade Settlement",
    "Pricing",
    "Fund Accounting",
    "Custody",
    "Data Management",
)
PRIORITIES = ("P1", "P2", "P3")

"""Classification expressions shared by several jobs."""

from daybreak import policy
from daybreak.functions.expressions import translate

# Highlight levels for report rows, keyed by severity or status.
SEVERITY_HIGHLIGHTS = {"HIGH": "high", "MEDIUM": "warn"}
TRADE_HIGHLIGHTS = {"FAILED": "high", "PENDING": "warn"}
CASH_HIGHLIGHTS = {"BREAK": "high"}


def classify_severity(impact: str) -> str:
    """Classify a break's severity by its ``impact`` in the base currency."""
    return (
        f"CASE WHEN {impact} >= {policy.HIGH_IMPACT} THEN 'HIGH' "
        f"WHEN {impact} >= {policy.MEDIUM_IMPACT} THEN 'MEDIUM' ELSE 'LOW' END"
    )


def score_band(score: str) -> str:
    """Classify a data-quality score as Healthy, Watch or Poor."""
    return (
        f"CASE WHEN {score} >= {policy.HEALTHY_SCORE} THEN 'Healthy' "
        f"WHEN {score} >= {policy.WATCH_SCORE} THEN 'Watch' ELSE 'Poor' END"
    )


def highlight_level(value: str, levels: dict[str, str]) -> str:
    """Look up a report row's highlight level in ``levels``, defaulting to 'none'."""
    return translate(value, levels, otherwise="none")

"""Assign a probable root cause, owner team, priority and resolution note to each open break.

Triage is advisory only: a break stays open until it is resolved manually.
"""

from pyspark.sql import DataFrame

from daybreak.functions.expressions import case_when, text, translate
from daybreak.policy import PRIORITIES, SEVERITIES

TRIAGE_RESULT_COLUMNS = ("root_cause", "owner_team", "priority", "resolution_note")

# Stored with the triage result: its source and the original rule-based root cause.
PROVENANCE_FIELDS = {
    "mode": "STRING",
    "analysis_id": "BIGINT",
    "rule_root_cause": "STRING",
}

# (evidence condition, root cause, owner team). The first matching rule applies.
RULES = (
    ("break_type = 'MISSING_IN_INTERNAL'", "DATA_ENTRY_ERROR", "Data Management"),
    ("has_pending_trade", "UNSETTLED_TRADE", "Trade Settlement"),
    ("fx_missing", "FX_MISMATCH", "Pricing"),
    ("price_missing OR price_bad", "PRICING_ERROR", "Pricing"),
    ("break_type = 'MISSING_IN_CUSTODIAN'", "TIMING_DIFFERENCE", "Custody"),
    ("break_type = 'QUANTITY_MISMATCH'", "TIMING_DIFFERENCE", "Fund Accounting"),
    ("true", "UNKNOWN", "Fund Accounting"),
)

RESOLUTION_NOTES = {
    "UNSETTLED_TRADE": "A recent trade is still pending. Ask whether the custodian has booked it.",
    "CORPORATE_ACTION": "Look for a split or similar event that only one of the books reflects.",
    "PRICING_ERROR": "Today's quote is absent or suspect. Get a sound price, then size the break again.",
    "TIMING_DIFFERENCE": "Nothing points to bad data. Compare the two books' cut-off times.",
    "DATA_ENTRY_ERROR": "Only the custodian shows this holding. Find the missing or misplaced booking.",
    "FX_MISMATCH": "No rate came for this currency today. Obtain it, then size the break again.",
    "UNKNOWN": "The evidence explains nothing. Trace the holding back day by day.",
}


def with_empty_triage(exceptions: DataFrame) -> DataFrame:
    """Add null triage columns so that new exceptions match the exception table schema."""
    column_types = {
        **dict.fromkeys(TRIAGE_RESULT_COLUMNS, "STRING"),
        **PROVENANCE_FIELDS,
    }
    return exceptions.selectExpr(
        "*",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()),
    )


def apply_rules(exceptions: DataFrame) -> DataFrame:
    """Populate the triage columns of open exceptions from ``RULES``. The input must include the evidence flags."""
    root_cause = case_when({condition: text(cause) for condition, cause, _ in RULES})
    return _update_open_exceptions(
        exceptions,
        "true",
        root_cause=root_cause,
        owner_team=case_when({condition: text(team) for condition, _, team in RULES}),
        priority=translate(
            "severity", dict(zip(SEVERITIES, PRIORITIES)), otherwise=PRIORITIES[-1]
        ),
        resolution_note=case_when(
            {condition: text(RESOLUTION_NOTES[cause]) for condition, cause, _ in RULES}
        ),
        mode="'rule_based'",
        analysis_id="NULL",
        rule_root_cause=root_cause,
    )


def apply_external_triage(exceptions: DataFrame) -> DataFrame:
    """Overwrite all triage result columns of open exceptions with the external ``opinion``, where present."""
    overrides = {
        field: f"opinion.{field}" for field in (*TRIAGE_RESULT_COLUMNS, "analysis_id")
    }
    return _update_open_exceptions(
        exceptions, "opinion IS NOT NULL", mode="'llm'", **overrides
    ).drop("opinion")


def _update_open_exceptions(
    exceptions: DataFrame, condition: str, **updates: str
) -> DataFrame:
    """Apply ``updates`` to open exceptions matching ``condition``, leaving other rows and columns unchanged."""
    return exceptions.selectExpr(
        *(
            (
                f"IF(status = 'OPEN' AND {condition}, {updates[name]}, {name}) AS {name}"
                if name in updates
                else name
            )
            for name in exceptions.columns
        )
    )

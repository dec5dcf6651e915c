"""Manual break resolutions and the backlog of unresolved breaks.

Users refer to a break by ID, but an ID is only a sequence number within the day, and a rerun on corrected feeds
may reassign it. Resolutions are therefore stored with the break's natural key: its date, holding, type and both
quantities. A resolution applies to exactly the exceptions that match on that key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, struct

from daybreak.functions.dates import date_array_literal, count_days_before, is_in_days
from daybreak.functions.expressions import to_columns
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join
from daybreak.operators.triage import TRIAGE_RESULT_COLUMNS, PROVENANCE_FIELDS
from daybreak.sources.scratch import checkpoint

# User-submitted fields. The ticket is an optional case number from an external system.
RESOLUTION_FIELDS = {
    "break_id": "STRING",
    "resolved_by": "STRING",
    "resolved_at": "TIMESTAMP_NTZ",
    "note": "STRING",
    "ticket": "BIGINT",
}
IDENTITY = (
    "run_date",
    "pool_id",
    "security_id",
    "break_type",
    "internal_qty",
    "custodian_qty",
)
TRIAGE_COLUMNS = (*TRIAGE_RESULT_COLUMNS, *PROVENANCE_FIELDS)

# Wrapping the join keys in a struct makes the comparison null-safe.
_IDENTITY_STRUCT = f"struct({', '.join(IDENTITY)}) AS identity"
_RESOLUTION_STRUCT = f"struct({', '.join(RESOLUTION_FIELDS)}) AS statement"
_TEAM_KEYS = ["owner_team", "severity"]


def normalize_resolutions(resolutions: DataFrame) -> DataFrame:
    """Cast and deduplicate ``resolutions``, and parse ``run_date`` from the break ID (null if unparseable)."""
    source_exprs = {
        name: name if name in resolutions.columns else "NULL"
        for name in RESOLUTION_FIELDS
    }
    cast_exprs = (
        f"try_cast({source_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in RESOLUTION_FIELDS.items()
    )
    date_expr = "concat_ws('-', substr(break_id, 4, 4), substr(break_id, 8, 2), substr(break_id, 10, 2))"
    return (
        resolutions.selectExpr(*cast_exprs)
        .distinct()
        .selectExpr("*", f"try_cast({date_expr} AS DATE) AS run_date")
    )


def judge(
    submissions: DataFrame, exceptions: DataFrame, resolution_log: DataFrame
) -> DataFrame:
    """Validate the output of :func:`normalize_resolutions`, adding the break's natural key, triage and an ``outcome``.

    Submissions are matched against ``resolution_log`` on their own fields, so resubmitting is idempotent even after
    the break ID has been reassigned.
    """
    recorded_df = resolution_log.selectExpr(_RESOLUTION_STRUCT, "true AS known")
    breaks_df = exceptions.selectExpr(
        "break_id", *IDENTITY, *TRIAGE_COLUMNS, "true AS stored"
    )
    joined_df = lookup_join(
        submissions.selectExpr("*", _RESOLUTION_STRUCT), recorded_df, ["statement"]
    )
    outcome_expr = """CASE WHEN known THEN 'ALREADY_RECORDED'
                      WHEN stored IS NULL THEN 'UNKNOWN_BREAK'
                      WHEN coalesce(trim(resolved_by), '') = '' OR resolved_at IS NULL THEN 'INCOMPLETE'
                      ELSE 'RECORDED' END AS outcome"""
    return lookup_join(joined_df, breaks_df, ["run_date", "break_id"]).selectExpr(
        *RESOLUTION_FIELDS, *IDENTITY, *TRIAGE_COLUMNS, outcome_expr
    )


def with_resolution(exceptions: DataFrame, resolution_log: DataFrame) -> DataFrame:
    """Add each exception's earliest ``resolution``, using ticket and then break number as tiebreakers."""
    sortable_struct = struct(
        "resolved_at",
        "ticket",
        length("break_id").alias("id_length"),
        "break_id",
        "resolved_by",
        "note",
        *TRIAGE_COLUMNS,
    )
    earliest_df = resolution_log.groupBy(expr(_IDENTITY_STRUCT)).agg(
        F.min(sortable_struct).alias("resolution")
    )
    return lookup_join(
        exceptions.selectExpr("*", _IDENTITY_STRUCT), earliest_df, ["identity"]
    ).drop("identity")


def apply_resolutions(exceptions: DataFrame, resolution_log: DataFrame) -> DataFrame:
    """Mark ``exceptions`` that have a resolution as RESOLVED and restore their triage as of that resolution."""
    overrides = {"status": "'RESOLVED'"} | {
        name: f"resolution.{name}" for name in TRIAGE_COLUMNS
    }
    return with_resolution(exceptions, resolution_log).selectExpr(
        *(
            f"IF(resolution IS NULL, {name}, {overrides.get(name, name)}) AS {name}"
            for name in exceptions.columns
        )
    )


def build_resolution_history(
    resolution_log: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """List all recorded resolutions with ``current_break_id``, which is null if a rerun removed or changed the break."""
    min_break_id = expr(
        "min_by(break_id, struct(length(break_id), break_id)) AS current_break_id"
    )
    current_ids_df = exceptions.groupBy(expr(_IDENTITY_STRUCT)).agg(min_break_id)
    joined_df = lookup_join(
        resolution_log.selectExpr("*", _IDENTITY_STRUCT), current_ids_df, ["identity"]
    )
    return joined_df.select(
        *RESOLUTION_FIELDS, *IDENTITY, "root_cause", "current_break_id"
    )


def with_resolved_on(exceptions: DataFrame, resolution_log: DataFrame) -> DataFrame:
    """Add the ``resolved_on`` date, which is never earlier than ``run_date`` and is null for open exceptions."""
    resolved_on_expr = "IF(resolution IS NULL, NULL, greatest(date(resolution.resolved_at), run_date)) AS resolved_on"
    return with_resolution(exceptions, resolution_log).selectExpr(
        *exceptions.columns, resolved_on_expr
    )


def find_missed_deadlines(exceptions: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_resolved_on` to HIGH severity exceptions not resolved on their run date."""
    overdue_df = exceptions.filter("severity = 'HIGH' AND NOT resolved_on <=> run_date")
    return overdue_df.select(
        "break_id", *IDENTITY[:4], "mv_impact_cad", "owner_team", "resolved_on"
    )


def compute_backlog(exceptions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute each team's new and open breaks at the end of each day from the output of :func:`with_resolved_on`.

    A running total avoids exploding each exception into one row per open day. An exception is added at the index
    (``place``) of its first day in ``days`` and subtracted at the index of its resolution date.
    """
    close_index_expr = f"IF(resolved_on IS NULL, {len(days)}, {count_days_before('resolved_on', days)}) AS closes"
    agg_exprs = (
        "count(*) AS breaks",
        "count_if(resolved_on = run_date) AS cleared",
        "sum(mv_impact_cad) AS impact",
    )
    intervals_df = checkpoint(
        exceptions.groupBy(*_TEAM_KEYS, "run_date", expr(close_index_expr)).agg(
            *to_columns(*agg_exprs)
        )
    )
    intervals_df = intervals_df.selectExpr(
        "*", f"{count_days_before('run_date', days)} AS opens"
    )
    event_dfs = [
        intervals_df.selectExpr(*_TEAM_KEYS, "opens AS place", "breaks", "impact"),
        intervals_df.selectExpr(
            *_TEAM_KEYS, "closes AS place", "-breaks AS breaks", "-impact AS impact"
        ),
        intervals_df.filter(is_in_days("run_date", days)).selectExpr(
            *_TEAM_KEYS, "opens AS place", "breaks AS raised", "cleared"
        ),
        intervals_df.groupBy(*_TEAM_KEYS).agg(
            expr(f"explode(sequence(min(opens), {len(days)})) AS place")
        ),
        _find_oldest_open_day(intervals_df),
    ]
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("breaks", "impact", "raised", "cleared")
    )
    running_window = f"OVER (PARTITION BY {', '.join(_TEAM_KEYS)} ORDER BY as_of)"
    return (
        union_all(event_dfs)
        .filter(f"place < {len(days)}")
        .groupBy(expr(f"get({date_array_literal(days)}, place) AS as_of"), *_TEAM_KEYS)
        .agg(*to_columns(*sum_exprs, "min(oldest) AS oldest"))
        .selectExpr(
            "as_of",
            *_TEAM_KEYS,
            "raised",
            "cleared AS cleared_same_day",
            f"sum(breaks) {running_window} AS open_breaks",
            f"sum(impact) {running_window} AS open_impact_cad",
            "datediff(as_of, oldest) AS oldest_days",
            "severity = 'HIGH' AND raised > cleared AS deadline_missed",
        )
    )


def _find_oldest_open_day(intervals_df: DataFrame) -> DataFrame:
    """Find the ``oldest`` run date with open breaks at each day index.

    A run date becomes the oldest once all breaks from earlier dates are resolved.
    """
    preceding_window = f"PARTITION BY {', '.join(_TEAM_KEYS)} ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        intervals_df.groupBy(*_TEAM_KEYS, "run_date", "opens")
        .agg(expr("max(closes) AS closes"))
        .selectExpr(
            "*", f"greatest(opens, max(closes) OVER ({preceding_window})) AS leads"
        )
        .filter("leads < closes")
        .selectExpr(
            *_TEAM_KEYS,
            "explode(sequence(leads, closes - 1)) AS place",
            "run_date AS oldest",
        )
    )

"""External analyses of breaks, accepted only if they conform to the triage schema and its allowed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from daybreak.functions.expressions import pushdown_barrier, string_literals
from daybreak.operators.joins import lookup_join
from daybreak.operators.triage import TRIAGE_RESULT_COLUMNS, apply_external_triage
from daybreak.policy import OWNER_TEAMS, PRIORITIES, ROOT_CAUSES

POSITION_DAY_KEYS = ["run_date", "pool_id", "security_id"]

# Spark's JSON readers stop after the first value, so they would accept trailing text. Each response is
# therefore wrapped in an array with its digest as a sentinel, which is only reached if the response ends cleanly.
_PARSED_RESPONSE_EXPR = """from_json(
    concat('[', response, ',{"seal":"', md5(response), '"}]'),
    'ARRAY<STRUCT<root_cause: STRING, owner_team: STRING, priority: STRING, resolution_note: VARIANT, seal: STRING>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""

_IS_SINGLE_OBJECT = "size(parsed) = 2 AND get(parsed, 0) IS NOT NULL AND get(parsed, 1).seal = md5(response)"

_VERDICT_EXPR = f"""CASE
    WHEN ({_IS_SINGLE_OBJECT}) IS NOT TRUE THEN 'NOT_JSON'
    WHEN (parsed[0].root_cause IN ({string_literals(ROOT_CAUSES)})) IS NOT TRUE THEN 'BAD_ROOT_CAUSE'
    WHEN (parsed[0].owner_team IN ({string_literals(OWNER_TEAMS)})) IS NOT TRUE THEN 'BAD_OWNER_TEAM'
    WHEN (parsed[0].priority IN ({string_literals(PRIORITIES)})) IS NOT TRUE THEN 'BAD_PRIORITY'
    WHEN NOT schema_of_variant(parsed[0].resolution_note) <=> 'STRING' THEN 'BAD_NOTE'
    ELSE 'VALID' END"""


def validate_responses(analyses: DataFrame) -> DataFrame:
    """Replace each JSON ``response`` with a validation ``verdict`` and, if it is valid, its four parsed fields."""
    passthrough_columns = [name for name in analyses.columns if name != "response"]
    return (
        analyses.selectExpr("*", f"{pushdown_barrier(_PARSED_RESPONSE_EXPR)} AS parsed")
        .selectExpr("*", f"{_VERDICT_EXPR} AS verdict")
        .selectExpr(
            *passthrough_columns,
            "verdict",
            *(
                f"IF(verdict = 'VALID', CAST(parsed[0].{field} AS STRING), NULL) AS {field}"
                for field in TRIAGE_RESULT_COLUMNS
            ),
        )
    )


def get_latest_opinions(analyses: DataFrame) -> DataFrame:
    """Return the most recently received valid ``opinion`` per position and day. Supports streaming DataFrames."""
    return (
        validate_responses(
            analyses.filter("pool_id IS NOT NULL AND security_id IS NOT NULL")
        )
        .filter("verdict = 'VALID'")
        .groupBy(*POSITION_DAY_KEYS)
        .agg(
            F.max(struct("received_at", "analysis_id", *TRIAGE_RESULT_COLUMNS)).alias(
                "opinion"
            )
        )
    )


def merge_opinions(exceptions: DataFrame, opinions: DataFrame) -> DataFrame:
    """Override the triage of matching exceptions with the output of :func:`get_latest_opinions`."""
    return apply_external_triage(
        lookup_join(exceptions, opinions, POSITION_DAY_KEYS)
    ).selectExpr(*exceptions.columns)

"""LLM-assisted triage of breaks.

An *assistant* is a picklable function that takes the system prompt and a JSON request and returns the
model's reply as text. It runs on the executors, so it should load its credentials there.

A *reply provider* serves one round of requests, by calling an assistant or replaying recorded replies. It
takes the system prompt, the breaks with their ``evidence`` and the 1-based round number. For each break it
can handle, it returns the ``response``, the ``attempt`` number and a ``may_retry`` flag.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from daybreak.functions.expressions import to_columns
from daybreak.operators.analyses import POSITION_DAY_KEYS, validate_responses
from daybreak.operators.evidence import FLAG_COLUMNS
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join
from daybreak.operators.triage import TRIAGE_RESULT_COLUMNS, apply_external_triage
from daybreak.sources.chat_service import RESPONSE_SCHEMA
from daybreak.sources.scratch import checkpoint, checkpoint_with_count

Assistant = Callable[[str, str], str]
ReplyProvider = Callable[[str, DataFrame, int], DataFrame]

PARALLEL_CALLS = 16

SYSTEM_PROMPT = f"""\
The request lists disagreements between a fund manager's book and its custodian's on one day, each
with the evidence at hand. Answer with one JSON object that fits this schema, and nothing else:
{json.dumps(RESPONSE_SCHEMA)}
Priorities are listed with the most urgent first; the priority normally follows the severity.
resolution_note tells the owner team, in a sentence or two, what to check first.
Judge from the evidence alone, and answer UNKNOWN where it supports nothing else."""

_CODE_FENCE_PATTERN = r"(?s)\A```[^\n]*\n(.*\n)```(?:\r?\n)?(?!.)"
_SHOULD_RETRY = "verdict <> 'VALID' AND may_retry"

REQUEST_FIELDS = (
    "break_id",
    "pool_id",
    "security_id",
    "security_name",
    "currency",
    "break_type",
    "qty_diff",
    "mv_impact_cad",
    "severity",
    *FLAG_COLUMNS,
    "recent_trades",
)


def apply_assistant_triage(
    triaged: DataFrame, reply_provider: ReplyProvider
) -> DataFrame:
    """Override the rule-based triage of open exceptions with replies from ``reply_provider``.

    ``triaged`` must include the evidence columns. An attempt fails if the call fails, or if the reply omits the
    break or violates the schema; a surrounding code fence is allowed. A break that exhausts its attempts keeps
    its rule-based triage. Adds ``attempts`` and ``outcome``: ANSWERED, RETRIED, FAILED or SKIPPED (no attempt).
    Replies are checkpointed, so downstream steps neither repeat paid calls nor see different results.
    """
    evidence_expr = f"to_json(struct({', '.join(REQUEST_FIELDS)})) AS evidence"
    pending = requests = triaged.filter("status = 'OPEN'").selectExpr(
        "break_id", *POSITION_DAY_KEYS, evidence_expr
    )
    round_results, has_pending = [], True
    while has_pending:
        replies = _validate_replies(
            reply_provider(SYSTEM_PROMPT, pending, len(round_results) + 1)
        )
        replies, has_pending = checkpoint_with_count(replies, _SHOULD_RETRY)
        round_results.append(replies.filter(f"NOT ({_SHOULD_RETRY})"))
        pending = requests.join(replies.filter(_SHOULD_RETRY), "break_id", "left_semi")

    opinion_expr = f"IF(verdict = 'VALID', struct({', '.join(TRIAGE_RESULT_COLUMNS)}, CAST(NULL AS BIGINT) AS analysis_id), NULL)"
    final_replies = union_all(round_results).selectExpr(
        "break_id", "attempt", f"{opinion_expr} AS opinion"
    )
    with_outcomes = triaged.join(final_replies, "break_id", "left").selectExpr(
        "* EXCEPT (attempt)",
        "coalesce(attempt, 0) AS attempts",
        """CASE WHEN attempt IS NULL THEN 'SKIPPED' WHEN opinion IS NULL THEN 'FAILED'
                WHEN attempt = 1 THEN 'ANSWERED' ELSE 'RETRIED' END AS outcome""",
    )
    return apply_external_triage(with_outcomes)


def count_attempts(triage_results: DataFrame, *keys: str) -> DataFrame:
    """Count breaks, attempts, failed attempts and rule fallbacks by ``keys`` in :func:`apply_assistant_triage` output."""
    answered_count = "count_if(outcome IN ('ANSWERED', 'RETRIED'))"
    return triage_results.groupBy(*keys).agg(
        *to_columns(
            "count(*) AS breaks",
            "sum(attempts) AS attempts",
            f"sum(attempts) - {answered_count} AS failed_attempts",
            f"count_if(status = 'OPEN') - {answered_count} AS fallbacks",
        )
    )


def make_live_provider(
    assistant: Assistant,
    parallel_calls: int = PARALLEL_CALLS,
    breaks_per_call: int = 25,
    max_attempts: int = 3,
    initial_backoff_seconds: float = 1.0,
) -> ReplyProvider:
    """Create a reply provider that calls a live ``assistant``, with exponential backoff between rounds."""

    def get_replies(system_prompt: str, requests: DataFrame, attempt: int) -> DataFrame:
        if attempt > 1:
            time.sleep(initial_backoff_seconds * 2 ** (attempt - 2))
        return (
            requests.select("run_date", "break_id", "evidence")
            .repartition(parallel_calls, "break_id")
            .sortWithinPartitions("run_date", "break_id")
            .mapInArrow(
                _make_partition_caller(assistant, system_prompt, breaks_per_call),
                "break_id STRING, response STRING",
            )
            .selectExpr(
                "*", f"{attempt}L AS attempt", f"{attempt < max_attempts} AS may_retry"
            )
        )

    return get_replies


def make_replay_provider(analyses: DataFrame) -> ReplyProvider:
    """Create a reply provider that replays the recorded ``analyses`` of a break's position and day, one per attempt.

    A position may have any number of recordings, so the second round does not iterate over them. It skips
    to the first valid one, or the last if none is valid, and counts those in between as failed attempts.
    """
    recordings = analyses.dropna(subset=POSITION_DAY_KEYS).selectExpr(
        *POSITION_DAY_KEYS,
        "response",
        "struct(received_at, analysis_id, response) AS recording",
    )
    first_and_final = (
        _validate_replies(recordings)
        .groupBy(*POSITION_DAY_KEYS)
        .agg(
            *to_columns(
                "min(recording).response AS first_response",
                "coalesce(min(recording) FILTER (WHERE verdict = 'VALID'), max(recording)) AS last",
            )
        )
    )
    first_and_final = checkpoint(first_and_final)
    cutoffs = first_and_final.selectExpr(
        *POSITION_DAY_KEYS, "struct(last.received_at, last.analysis_id) AS last"
    )
    attempts = lookup_join(analyses, cutoffs, POSITION_DAY_KEYS, "inner").filter(
        "struct(received_at, analysis_id) <= last"
    )
    replay_lookup = checkpoint(
        first_and_final.join(
            attempts.groupBy(*POSITION_DAY_KEYS).count(), POSITION_DAY_KEYS
        )
    )

    def get_replies(
        system_prompt: str, requests: DataFrame, round_number: int
    ) -> DataFrame:
        response, attempt = (
            ("first_response", "1L")
            if round_number == 1
            else ("last.response", "count")
        )
        return lookup_join(
            requests, replay_lookup, POSITION_DAY_KEYS, "inner"
        ).selectExpr(
            "break_id",
            f"{response} AS response",
            f"{attempt} AS attempt",
            f"{attempt} < count AS may_retry",
        )

    return get_replies


def _validate_replies(replies: DataFrame) -> DataFrame:
    return validate_responses(
        replies.withColumn(
            "response", regexp_replace("response", _CODE_FENCE_PATTERN, "$1")
        )
    )


def _make_partition_caller(
    assistant: Assistant, system_prompt: str, breaks_per_call: int
):
    """Build the function that submits a partition's breaks. It is a closure so executors need not import this package."""

    def call_assistant(evidence: dict[str, str]) -> list[str | None]:
        request = '{"breaks": [' + ", ".join(evidence.values()) + "]}"
        try:
            analyses = json.loads(
                re.sub(_CODE_FENCE_PATTERN, r"\1", assistant(system_prompt, request))
            )["analyses"]
            responses_by_id = {
                str(item.get("break_id")): json.dumps(item)
                for item in analyses
                if isinstance(item, dict)
            }
        except Exception as error:
            logging.getLogger("daybreak").warning(
                "the call about %d breaks failed: %r", len(evidence), error
            )
            responses_by_id = {}
        return [responses_by_id.get(break_id) for break_id in evidence]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, day_rows in groupby(rows, key=lambda row: row["run_date"]):
            while evidence := {
                row["break_id"]: row["evidence"]
                for row in islice(day_rows, breaks_per_call)
            }:
                yield pa.record_batch(
                    {
                        "break_id": list(evidence),
                        "response": pa.array(call_assistant(evidence), pa.string()),
                    }
                )

    return process_partition

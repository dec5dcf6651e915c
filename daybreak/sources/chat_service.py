"""LLM client for the chat completions API, which most model servers support."""

import json
import os
import urllib.request
from collections.abc import Callable

from pyspark.sql import SparkSession

from daybreak.policy import OWNER_TEAMS, PRIORITIES, ROOT_CAUSES

URL_SETTING = "spark.daybreak.assistant.url"
MODEL_SETTING = "spark.daybreak.assistant.model"
PARALLEL_CALLS_SETTING = "spark.daybreak.assistant.parallelCalls"
# Read on the executors so the API key never appears in the Spark config, query plans or event logs.
API_KEY_ENV_VAR = "DAYBREAK_ASSISTANT_KEY"

TIMEOUT_SECONDS = 120


def _strict_object_schema(**properties: dict) -> dict:
    return {
        "type": "object",
        "properties": properties,
        "required": list(properties),
        "additionalProperties": False,
    }


# The JSON Schema that responses must conform to.
RESPONSE_SCHEMA = _strict_object_schema(
    analyses={
        "type": "array",
        "items": _strict_object_schema(
            break_id={"type": "string"},
            root_cause={"type": "string", "enum": list(ROOT_CAUSES)},
            owner_team={"type": "string", "enum": list(OWNER_TEAMS)},
            priority={"type": "string", "enum": list(PRIORITIES)},
            resolution_note={"type": "string"},
        ),
    }
)


def get_configured_assistant(spark: SparkSession) -> Callable[[str, str], str] | None:
    """Return the assistant defined in the session config, or None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    return create_chat_client(url, spark.conf.get(MODEL_SETTING)) if url else None


def create_chat_client(url: str, model: str) -> Callable[[str, str], str]:
    """Create a client that posts each prompt to ``url`` and requests structured output matching ``RESPONSE_SCHEMA``."""
    response_format = {
        "type": "json_schema",
        "json_schema": {"name": "analyses", "strict": True, "schema": RESPONSE_SCHEMA},
    }

    def get_completion(system_prompt: str, user_prompt: str) -> str:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": user_prompt},
        ]
        body = json.dumps(
            {"model": model, "messages": messages, "response_format": response_format}
        ).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return get_completion

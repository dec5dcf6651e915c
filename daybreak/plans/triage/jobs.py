"""Jobs that triage exceptions using rules, external analyses or a model."""

import logging
import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.dates import day_literal, is_in_days
from daybreak.operators import analyses, learning
from daybreak.operators.assistant import (
    PARALLEL_CALLS,
    Assistant,
    ReplyProvider,
    count_attempts,
    make_live_provider,
    apply_assistant_triage,
    make_replay_provider,
)
from daybreak.operators.calendar import distinct_days
from daybreak.operators.evidence import FLAG_COLUMNS
from daybreak.operators.triage import (
    TRIAGE_RESULT_COLUMNS,
    PROVENANCE_FIELDS,
    apply_rules,
)
from daybreak.plans import tables
from daybreak.plans.book import Book
from daybreak.plans.reconciliation.jobs import publish_exceptions
from daybreak.sources.chat_service import (
    PARALLEL_CALLS_SETTING,
    get_configured_assistant,
)
from daybreak.sources.scratch import checkpoint, checkpoint_with_count
from daybreak.sources.store import Change, Store, Table
from daybreak.sources.tables import read_table

log = logging.getLogger(__name__)

# Table.replace to overwrite specific date partitions, or Table.rebuild to overwrite the whole table.
ChangeBuilder = Callable[[Table, DataFrame, list[date]], Change]

_MODEL_NAME = "root_cause_model"


def break_evidence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each break as a nested JSON record with its recent trades and its price and FX rate signals."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    evidence = checkpoint(
        book.with_evidence(
            book.exceptions.drop(*TRIAGE_RESULT_COLUMNS, *PROVENANCE_FIELDS)
        )
    )
    store.publish(tables.EVIDENCE.rebuild(evidence, book.days))
    return evidence.select(
        "break_id",
        "run_date",
        "security_id",
        "security_name",
        "currency",
        *FLAG_COLUMNS,
        "recent_trades",
    )


def break_triage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply rule-based triage to the stored exceptions, running reconciliation first if the table is missing."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    if not store.has(tables.EXCEPTIONS):
        publish_exceptions(book, store)
    store.publish(
        tables.EXCEPTIONS.replace(
            book.triage(store.read(tables.EXCEPTIONS)), store.days(tables.EXCEPTIONS)
        )
    )
    return store.read(tables.EXCEPTIONS).selectExpr(
        "break_id", "run_date", *TRIAGE_RESULT_COLUMNS, "status"
    )


def validate_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each external analysis against the strict triage schema."""
    return analyses.validate_responses(
        read_table(spark, data_dir, "break_analyses").select("analysis_id", "response")
    )


def triage_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Override rule-based triage in the stored exceptions with each break's latest valid external analysis."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    ensure_triaged(book, store)
    opinions = analyses.get_latest_opinions(book.break_analyses)
    merged = analyses.merge_opinions(store.read(tables.EXCEPTIONS), opinions)
    store.publish(tables.EXCEPTIONS.replace(merged, store.days(tables.EXCEPTIONS)))
    return store.read(tables.EXCEPTIONS).selectExpr(
        "break_id",
        "run_date",
        "mode",
        "analysis_id",
        "root_cause",
        "owner_team",
        "priority",
        "IF(mode = 'llm', resolution_note, NULL) AS analysis_note",
        "status",
    )


def assisted_triage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    assistant: Assistant | None = None,
) -> DataFrame:
    """Triage exceptions with an LLM and publish them, falling back to rule-based triage on failure.

    Uses ``assistant`` if given, otherwise the service in the session config. If neither is set, no requests
    are sent and every break keeps its rule-based triage, as recorded in the ``mode`` column.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    publish_triaged_exceptions(
        book, store, assistant or get_configured_assistant(spark), Table.rebuild
    )
    return store.read(tables.EXCEPTIONS).selectExpr(
        "break_id", "run_date", "mode", *TRIAGE_RESULT_COLUMNS, "status"
    )


def replay_assistant_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the same triage as :func:`assisted_triage`, replaying recorded analyses instead of calling the LLM.

    Returns counts of breaks, attempts and failed attempts by day, outcome and final root cause.
    """
    book = Book.open(spark, data_dir)
    triaged = _publish_with_call_stats(
        book,
        Store(spark, store_dir),
        make_replay_provider(book.break_analyses),
        Table.rebuild,
    )
    return count_attempts(triaged, "run_date", "outcome", "root_cause").drop(
        "fallbacks"
    )


def learned_root_cause(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    held_out_days: int = 10,
) -> DataFrame:
    """Train a root-cause model on external analyses from earlier days and score the last ``held_out_days`` days.

    The model is saved in the store, along with its accuracy against the analyses for the holdout period.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    holdout_dates = book.days[-held_out_days:]
    rule_triaged = checkpoint(
        apply_rules(book.with_evidence(book.exceptions, ["status"]))
    )
    opinions = analyses.get_latest_opinions(book.break_analyses)
    dataset = checkpoint(
        analyses.merge_opinions(
            learning.with_features(rule_triaged, book.trades), opinions
        )
    )

    model = learning.train(
        dataset.filter(
            f"mode = 'llm' AND run_date < {day_literal(min(holdout_dates, default=None))}"
        )
    )
    predictions = learning.predict(
        model, dataset.filter(is_in_days("run_date", holdout_dates))
    )
    model_path = model and f"models/root_cause/{uuid.uuid4().hex}"
    if model:
        model.save(f"{store.root}/{model_path}")
    accuracy = learning.evaluate_accuracy(predictions.filter("mode = 'llm'"))
    store.publish(
        tables.MODEL_ACCURACY.replace(accuracy), notes={_MODEL_NAME: model_path}
    )
    return predictions.select(
        "break_id", "run_date", "predicted_root_cause", "confidence"
    )


def load_root_cause_model(store: Store) -> PipelineModel | None:
    """Load the most recently trained root-cause model from ``store``, if any, for scoring new breaks."""
    model_path = store.note(_MODEL_NAME)
    return model_path and PipelineModel.load(f"{store.root}/{model_path}")


def publish_triaged_exceptions(
    book: Book,
    store: Store,
    assistant: Assistant | None = None,
    build_change: ChangeBuilder = Table.replace,
) -> None:
    """Publish the book's exceptions, triaging open ones with the rules and then with the assistant, if given."""
    if assistant is None:
        store.publish(
            build_change(
                tables.EXCEPTIONS, book.triage(book.exceptions_for(store)), book.days
            )
        )
    else:
        parallel_calls = int(
            book.spark.conf.get(PARALLEL_CALLS_SETTING, str(PARALLEL_CALLS))
        )
        _publish_with_call_stats(
            book, store, make_live_provider(assistant, parallel_calls), build_change
        )


def ensure_triaged(
    book: Book, store: Store, days: Collection[date] | None = None
) -> None:
    """Ensure the exceptions table exists and its open exceptions (limited to ``days``, if given) are triaged."""
    if not store.has(tables.EXCEPTIONS):
        publish_triaged_exceptions(book, store)
        return
    needs_triage = "status = 'OPEN' AND mode IS NULL"
    if pending_days := distinct_days(
        store.read(tables.EXCEPTIONS, days).filter(needs_triage), "run_date"
    ):
        exceptions = store.read(tables.EXCEPTIONS, pending_days)
        updated = book.triage(exceptions.filter(needs_triage)).unionByName(
            exceptions.filter(f"({needs_triage}) IS NOT TRUE")
        )
        store.publish(tables.EXCEPTIONS.replace(updated, pending_days))


def _publish_with_call_stats(
    book: Book, store: Store, provider: ReplyProvider, build_change: ChangeBuilder
) -> DataFrame:
    """Triage and publish the exceptions with daily attempt, failure and fallback counts. Return the triaged rows."""
    rule_triaged = checkpoint(
        apply_rules(book.with_evidence(book.exceptions_for(store)))
    )
    triaged = apply_assistant_triage(rule_triaged, provider).select(
        *book.exceptions.columns, "attempts", "outcome"
    )
    triaged, failed_count = checkpoint_with_count(triaged, "outcome = 'FAILED'")
    store.publish(
        build_change(
            tables.EXCEPTIONS, triaged.select(*book.exceptions.columns), book.days
        ),
        build_change(
            tables.ASSISTANT_CALLS, count_attempts(triaged, "run_date"), book.days
        ),
    )
    if failed_count:
        log.warning(
            "%d breaks stay with the rules; the table %s has the counts",
            failed_count,
            tables.ASSISTANT_CALLS.name,
        )
    return triaged

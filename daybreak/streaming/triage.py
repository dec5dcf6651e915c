"""Streaming triage updates from external break analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators.analyses import (
    POSITION_DAY_KEYS,
    merge_opinions,
    get_latest_opinions,
)
from daybreak.operators.calendar import distinct_days
from daybreak.plans.book import Book
from daybreak.plans.tables import EXCEPTIONS
from daybreak.plans.triage.jobs import ensure_triaged
from daybreak.sources.store import Change, Store, Table
from daybreak.streaming.runner import Pace, BatchUpdate, run_stream, read_stream

ACTIVE_ANALYSES = Table("live/standing_opinions", "run_date")


def stream_triage_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Update the stored exceptions from valid analyses and flag overrides of the rule-based root cause.

    The latest analysis per position and day is kept in Spark's state store and in a table partitioned by day.
    Analyses are applied to days where one changed and to days whose exceptions have since been written, so
    the result is the same whether an analysis arrives before or after its day is processed.
    """
    store = Store(spark, store_dir)
    ensure_triaged(Book.open(spark, data_dir), store)
    if overwritten_days := _find_overwritten_days(store):
        store.publish(
            *_apply_analyses(
                store, store.read(ACTIVE_ANALYSES, overwritten_days), overwritten_days
            )
        )

    def upsert_analyses(updates: DataFrame) -> BatchUpdate:
        days = _find_overwritten_days(store).union(distinct_days(updates, "run_date"))
        ensure_triaged(Book.open(spark, data_dir), store, days)
        if store.has(ACTIVE_ANALYSES):
            updates = (
                store.read(ACTIVE_ANALYSES, days)
                .join(updates, POSITION_DAY_KEYS, "left_anti")
                .unionByName(updates)
            )
        return BatchUpdate(_apply_analyses(store, updates, days))

    latest_analyses = get_latest_opinions(
        read_stream(spark, data_dir, "break_analyses", trigger)
    )
    run_stream(
        latest_analyses,
        store,
        "triage_updates",
        upsert_analyses,
        trigger,
        stateful=True,
    )
    return (
        store.read(EXCEPTIONS)
        .filter("analysis_id IS NOT NULL")
        .selectExpr(
            "break_id",
            "analysis_id",
            "root_cause",
            "owner_team",
            "priority",
            "rule_root_cause",
            "root_cause <> rule_root_cause AS overruled",
        )
    )


def _find_overwritten_days(store: Store) -> set[date]:
    """Return the days whose exceptions were last committed without their active analyses."""
    exception_commits = store.publications(EXCEPTIONS)
    return {
        day
        for day, commit in store.publications(ACTIVE_ANALYSES).items()
        if exception_commits.get(day, commit) != commit
    }


def _apply_analyses(store: Store, analyses: DataFrame, days: set[date]) -> list[Change]:
    stored_days = days & store.days(EXCEPTIONS)
    updated_exceptions = merge_opinions(store.read(EXCEPTIONS, stored_days), analyses)
    return [
        ACTIVE_ANALYSES.replace(analyses, days),
        EXCEPTIONS.replace(updated_exceptions, stored_days),
    ]

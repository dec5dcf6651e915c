"""Daily summary metrics, and the run log, escalations and rollups derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.dates import day_literal, is_business_day
from daybreak.functions.expressions import to_columns, text
from daybreak.functions.money import divide_rounded
from daybreak.operators.calendar import business_date_range, create_days_df
from daybreak.operators.frames import union_all
from daybreak.operators.quality import build_scorecard
from daybreak.policy import WATCH_SCORE

# (rule name, owner to notify the same day, monitored metric, trigger condition)
ESCALATION_RULES = (
    ("HIGH_BREAK", "Reconciliation team lead", "breaks_high", "> 0"),
    ("LOW_DQ_SCORE", "Data Management", "dq_score", f"< {WATCH_SCORE}"),
)
FAILED_STEP_OWNER = "Pipeline owner"


def aggregate_quality_by_day(check_results: DataFrame) -> DataFrame:
    """Return the rounded and unrounded quality score and the failed record count per day."""
    return build_scorecard(check_results).selectExpr(
        "run_date", "overall_score AS dq_score", "trend_score", "failed_records"
    )


def aggregate_breaks_by_day(breaks: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate break counts by severity, total impact and any ``extra_aggs`` per day."""
    return breaks.groupBy("run_date").agg(
        *to_columns(
            "count(*) AS breaks",
            "count_if(severity = 'HIGH') AS breaks_high",
            "count_if(severity = 'MEDIUM') AS breaks_medium",
            "count_if(severity = 'LOW') AS breaks_low",
            "sum(mv_impact_cad) AS mv_impact_cad",
            *extra_aggs,
        )
    )


def aggregate_nav_by_day(nav: DataFrame) -> DataFrame:
    """Return the total NAV and pool count per day."""
    return nav.groupBy(expr("nav_date AS run_date")).agg(
        *to_columns("sum(nav_cad) AS total_nav", "count(*) AS pool_count")
    )


def aggregate_trades_by_day(trades: DataFrame) -> DataFrame:
    """Count total, failed and pending trade reports per day."""
    return trades.groupBy(expr("feed_date AS run_date")).agg(
        *to_columns(
            "count(*) AS trades_total",
            "count_if(status = 'FAILED') AS trades_failed",
            "count_if(status = 'PENDING') AS trades_pending",
        )
    )


def combine_daily_metrics(date_spine: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Combine ``metric_dfs`` into one row per ``run_date`` in ``date_spine``, filling missing metrics with 0."""
    metric_fields = [
        field for df in metric_dfs for field in df.dtypes if field[0] != "run_date"
    ]
    agg_exprs = [
        f"coalesce(max({name}), CAST(0 AS {dtype})) AS {name}"
        for name, dtype in metric_fields
    ]
    return (
        union_all([date_spine.selectExpr("run_date", "true AS wanted"), *metric_dfs])
        .groupBy("run_date")
        .agg(*to_columns("any(wanted) AS wanted", *agg_exprs))
        .filter("wanted")
        .drop("wanted")
    )


def compute_daily_metrics(
    days: Sequence[date],
    check_results: DataFrame,
    breaks: DataFrame,
    nav: DataFrame,
    *extra_metrics: DataFrame,
) -> DataFrame:
    """Compute quality, break and NAV metrics for each of ``days``, combined with any daily ``extra_metrics``."""
    date_spine = create_days_df(nav.sparkSession, days)
    return combine_daily_metrics(
        date_spine,
        aggregate_quality_by_day(check_results),
        aggregate_breaks_by_day(breaks),
        aggregate_nav_by_day(nav),
        *extra_metrics,
    )


def select_daily_status(metrics: DataFrame) -> DataFrame:
    """Select the four daily metrics that external tools monitor."""
    return metrics.select("run_date", "dq_score", "breaks", "breaks_high", "total_nav")


def build_run_log(status: DataFrame) -> DataFrame:
    """Label each day's status OK or ATTENTION, and add a MISSING row for each business day without one."""
    expected_days = business_date_range(status, "run_date")
    return status.join(expected_days, "run_date", "full").selectExpr(
        "*",
        "CASE WHEN breaks IS NULL THEN 'MISSING' WHEN breaks_high > 0 THEN 'ATTENTION' ELSE 'OK' END AS status",
    )


def build_escalations(status: DataFrame) -> DataFrame:
    """Return one row per day and triggered escalation rule."""
    rule_structs = ", ".join(
        f"struct({text(rule)} AS rule_name, {text(owner)} AS escalate_to, "
        f"CAST({metric} AS DECIMAL(20,1)) AS observed, {metric} {condition} AS fires)"
        for rule, owner, metric, condition in ESCALATION_RULES
    )
    triggered = status.selectExpr(
        "run_date", f"inline(array({rule_structs}))", "run_date AS due_date"
    ).filter("fires")
    return triggered.drop("fires")


def build_failed_step_escalations(step_log: DataFrame) -> DataFrame:
    """Return one escalation per failed (step, date, delivery), with its latest failure.

    ``recovered`` is true if the same step and date succeeded with a higher delivery number, or later with the same one.
    """
    failed_filter = "FILTER (WHERE outcome = 'FAILED')"
    attempts = step_log.groupBy("step", "first_day", "delivery").agg(
        *to_columns(
            f"max(struct(started_at, reason, error)) {failed_filter} AS failure",
            "max(struct(delivery, started_at)) FILTER (WHERE outcome = 'OK') AS success",
        )
    )
    is_recovered = "max(success) OVER (PARTITION BY step, first_day) > struct(delivery, failure.started_at AS started_at)"
    return (
        attempts.selectExpr("*", f"({is_recovered}) IS TRUE AS recovered")
        .filter("failure IS NOT NULL")
        .selectExpr(
            "first_day AS run_date",
            "delivery",
            "step AS step_name",
            "failure.reason",
            f"{text(FAILED_STEP_OWNER)} AS escalate_to",
            "'immediately' AS due",
            "recovered",
            "failure.error AS detail",
        )
    )


def build_weekly_rollup(status: DataFrame, week_end: date | None = None) -> DataFrame:
    """Roll up the five business days through ``week_end``, or every week through its Friday if omitted."""
    if week_end is None:
        return _rollup_by_period(
            status, "date_add(run_date, 4 - weekday(run_date))", "week_end"
        )
    end_literal = day_literal(week_end)
    return _rollup_by_period(
        status.filter(f"run_date BETWEEN date_sub({end_literal}, 6) AND {end_literal}"),
        end_literal,
        "week_end",
    )


def build_monthly_rollup(status: DataFrame, month: date | None = None) -> DataFrame:
    """Roll up the business days of the month containing ``month``, or of every month if omitted."""
    if month is not None:
        status = status.filter(
            f"trunc(run_date, 'month') = {day_literal(month.replace(day=1))}"
        )
    return _rollup_by_period(status, "trunc(run_date, 'month')", "month_start")


def compute_run_totals(status: DataFrame) -> DataFrame:
    """Aggregate the whole period into one row: day count, total breaks and mean quality score."""
    return status.agg(
        *to_columns(
            "count(*) AS run_days",
            "coalesce(sum(breaks), 0) AS run_breaks",
            "CAST(try_divide(sum(dq_score), count(*)) AS DOUBLE) AS run_avg_dq",
        )
    )


def _rollup_by_period(
    status: DataFrame, period_expr: str, period_column: str
) -> DataFrame:
    period_window = f"OVER (PARTITION BY {period_expr})"
    return (
        status.filter(is_business_day("run_date"))
        .selectExpr(
            "*",
            f"count(*) {period_window} AS days_run",
            f"sum(dq_score) {period_window} AS score_total",
        )
        .selectExpr(
            f"{period_expr} AS {period_column}",
            "run_date",
            "dq_score",
            "total_nav AS total_nav_cad",
            "breaks AS breaks_total",
            "breaks_high",
            "CAST(days_run AS INT) AS days_in_period",
            f"CAST({divide_rounded('score_total', 'days_run', 1)} AS DECIMAL(4,1)) AS avg_dq_score",
        )
    )

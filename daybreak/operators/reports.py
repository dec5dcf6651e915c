"""Operations reports with display names, line numbers and highlight levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from daybreak.functions.expressions import to_columns, string_literals
from daybreak.functions.labels import (
    CASH_HIGHLIGHTS,
    SEVERITY_HIGHLIGHTS,
    TRADE_HIGHLIGHTS,
    highlight_level,
    score_band,
)
from daybreak.operators.frames import union_all
from daybreak.operators.holdings import with_client_and_pool_names
from daybreak.operators.joins import is_broadcastable_map
from daybreak.operators.ranking import top_n_per_group, with_row_number
from daybreak.operators.valuation import with_daily_pnl
from daybreak.policy import BASE_CURRENCY, BREAK_TYPES, PRIORITIES, SEVERITIES

DAILY_TOP_BREAKS = 5
PERIOD_TOP_BREAKS = 8

_HOLDINGS_REPORT_COLUMNS = (
    "holding_date",
    "client_id",
    "pool_id",
    "client_name",
    "pool_name",
    "units_held",
    "holding_value_cad",
)


def build_pack_summary(daily_metrics: DataFrame) -> DataFrame:
    """Select the summary KPIs for each day's report pack."""
    return daily_metrics.selectExpr(
        "run_date",
        "dq_score",
        "total_nav AS total_nav_cad",
        "breaks_high",
        "breaks_medium",
        "breaks_low",
        "trades_total",
        "trades_failed",
        "trades_pending",
    )


def build_exception_report(triaged_breaks: DataFrame) -> DataFrame:
    """List each day's exceptions with their triage results, numbered by descending impact."""
    detail_cols = [
        "pool_id",
        "security_id",
        "break_type",
        "qty_diff",
        "mv_impact_cad",
        "severity",
    ]
    detail_cols += ["priority", "root_cause", "owner_team", "status", "resolution_note"]
    numbered_df = with_row_number(
        triaged_breaks.selectExpr("break_id", "run_date", *detail_cols),
        "run_date",
        _order_by_impact_desc(),
        "line",
    )
    return numbered_df.selectExpr(
        "break_id",
        "run_date",
        "CAST(line AS INT) AS line_no",
        *detail_cols,
        f"{highlight_level('severity', SEVERITY_HIGHLIGHTS)} AS attention",
    )


def build_nav_report(nav: DataFrame, pools: DataFrame) -> DataFrame:
    """List daily NAV per pool with the pool name, daily P&L and rank by size."""
    report_df = (
        with_daily_pnl(nav)
        .join(pools, "pool_id", "left")
        .select(
            "nav_date",
            "pool_id",
            "pool_name",
            "gross_asset_value_cad",
            "liabilities_cad",
            "nav_cad",
            "units_outstanding",
            "unit_price",
            "daily_pnl_cad",
        )
    )
    ranked_df = with_row_number(
        report_df, "nav_date", [desc("nav_cad"), "pool_id"], "rank"
    )
    return ranked_df.selectExpr(*report_df.columns, "CAST(rank AS INT) AS size_rank")


def build_cash_report(cash_checks: DataFrame) -> DataFrame:
    """Return the cash reconciliation with breaks highlighted."""
    return cash_checks.selectExpr(
        "*", f"{highlight_level('status', CASH_HIGHLIGHTS)} AS attention"
    )


def build_holdings_report(enriched_holdings: DataFrame) -> DataFrame:
    """Number each day's holdings by descending value. The input must include client and pool names."""
    return _with_line_numbers(enriched_holdings.selectExpr(*_HOLDINGS_REPORT_COLUMNS))


def build_holdings_report_with_names(
    holdings: DataFrame, client_master: DataFrame, pools: DataFrame
) -> DataFrame:
    """Like :func:`build_holdings_report`, but join in the names and keep only clients in ``client_master``.

    Names make up half of each row, so they are joined after the sort when that neither shuffles nor duplicates rows.
    """
    clients = client_master.select("client_id", "client_name")
    pools = pools.select("pool_id", "pool_name")
    if not (is_broadcastable_map(clients) and is_broadcastable_map(pools)):
        return build_holdings_report(
            with_client_and_pool_names(holdings, clients, pools)
        )
    numbered_df = _with_line_numbers(
        holdings.join(broadcast(clients), "client_id", "left_semi")
    )
    enriched_df = numbered_df.join(broadcast(clients), "client_id").join(
        broadcast(pools), "pool_id", "left"
    )
    return enriched_df.selectExpr(*_HOLDINGS_REPORT_COLUMNS, "line_no")


def build_trade_blotter(trades: DataFrame) -> DataFrame:
    """Number each day's trade records by trade ID and highlight failed and pending trades."""
    return with_row_number(
        trades, "feed_date", ["trade_id", "feed_seq"], "line"
    ).selectExpr(
        "feed_seq",
        "feed_date",
        "CAST(line AS INT) AS line_no",
        "* EXCEPT (feed_seq, feed_date, line)",
        f"{highlight_level('status', TRADE_HIGHLIGHTS)} AS attention",
    )


def get_top_breaks_per_day(
    exceptions: DataFrame, n: int = DAILY_TOP_BREAKS
) -> DataFrame:
    """Return each day's top ``n`` exceptions by impact, with their ``impact_rank``."""
    return top_n_per_group(
        exceptions, ["run_date"], _order_by_impact_desc(), n, "impact_rank"
    )


def get_top_breaks_overall(
    exceptions: DataFrame, n: int = PERIOD_TOP_BREAKS
) -> DataFrame:
    """Return the top ``n`` exceptions by impact across all days, with their ``impact_rank``."""
    top_df = exceptions.orderBy(*_order_by_impact_desc()).limit(n)
    return top_df.withColumn(
        "impact_rank", row_number().over(Window.orderBy(*_order_by_impact_desc()))
    )


def build_top_breaks_report(
    top_breaks: DataFrame, securities_master: DataFrame
) -> DataFrame:
    """Add security names to ranked, triaged exceptions, falling back to the ID for securities not in the master."""
    security_names_df = securities_master.selectExpr(
        "security_id", "name", "true AS listed"
    )
    return top_breaks.join(security_names_df, "security_id", "left").selectExpr(
        "impact_rank",
        "break_id",
        "run_date",
        "pool_id",
        "security_id",
        "IF(listed, name, security_id) AS security_name",
        "break_type",
        "severity",
        "mv_impact_cad",
        "root_cause",
        "owner_team",
    )


def count_breaks_by(
    breaks: DataFrame, group_col: str, categories: Sequence[str]
) -> DataFrame:
    """Count breaks by ``group_col``, reporting 0 for any of ``categories`` with no breaks."""
    categories_df = breaks.sparkSession.sql(
        f"SELECT explode(array({string_literals(categories)})) AS {group_col}"
    )
    combined_df = union_all(
        [categories_df, breaks.selectExpr(group_col, "true AS is_break")]
    )
    return combined_df.groupBy(group_col).agg(expr("count(is_break) AS breaks"))


def build_break_matrix(breaks: DataFrame) -> DataFrame:
    """Cross-tabulate breaks by type and severity, with row and column totals."""
    counts_df = breaks.groupBy("break_type", "severity").count()
    severity_conditions = {
        level.lower(): f"severity = '{level}'" for level in SEVERITIES
    }
    return _count_by_type(
        counts_df, BREAK_TYPES, {**severity_conditions, "total": "true"}
    )


def build_exception_summary(exported_exceptions: DataFrame) -> DataFrame:
    """Count exported breaks by type and in total, normalizing values that may have been edited in a spreadsheet."""
    counts_df = exported_exceptions.groupBy(
        *to_columns(
            "trim(break_type) AS break_type", "upper(trim(severity)) AS severity"
        )
    ).count()
    conditions = {
        "breaks": "true",
        "high_breaks": "severity = 'HIGH'",
        "medium_breaks": "severity = 'MEDIUM'",
    }
    return _count_by_type(counts_df, (), conditions)


def build_team_workload(triaged_breaks: DataFrame) -> DataFrame:
    """Aggregate breaks per day, team and root cause, with counts by priority."""
    priority_count_exprs = (
        f"count_if(priority = '{level}') AS {level.lower()}_breaks"
        for level in PRIORITIES
    )
    return triaged_breaks.groupBy("run_date", "owner_team", "root_cause").agg(
        *to_columns(
            "count(*) AS breaks",
            *priority_count_exprs,
            "sum(mv_impact_cad) AS mv_impact_cad",
        )
    )


def build_headline(daily_metrics: DataFrame) -> DataFrame:
    """Build a day's dashboard KPIs and a plain-language summary of them."""
    band_expr = score_band("dq_score")
    narrative_expr = f"""format_string(
        'The data for %s scored %s out of 100, which rates as %s. Open breaks against the custodian: %,d, '
        'of which %,d of high severity. Pools valued: %,d, together worth {BASE_CURRENCY} %s million.',
        CAST(run_date AS STRING), CAST(dq_score AS STRING), {band_expr}, breaks, breaks_high, pool_count,
        format_number(total_nav / 1000000, 1))"""
    return daily_metrics.selectExpr(
        "run_date AS as_of",
        "dq_score",
        "total_nav AS total_nav_cad",
        "pool_count",
        "breaks AS open_breaks",
        "breaks_high AS high_breaks",
        f"{band_expr} AS dq_status",
        "IF(breaks = 0, 'Clear', 'Review') AS open_status",
        "IF(breaks_high = 0, 'None', 'Act today') AS high_status",
        f"{narrative_expr} AS narrative",
    )


def _order_by_impact_desc() -> list[Column]:
    return [desc("mv_impact_cad"), asc("break_id")]


def _count_by_type(
    counts_df: DataFrame, required_types: Sequence[str], conditions: dict[str, str]
) -> DataFrame:
    """Sum ``counts_df`` per break type and in a TOTAL row, with one column per named condition."""
    required_types_df = counts_df.sparkSession.sql(
        f"SELECT explode(array({string_literals([*required_types, 'TOTAL'])})) AS break_type"
    )
    exploded_df = counts_df.selectExpr(
        "explode(array(break_type, 'TOTAL')) AS break_type", "severity", "count"
    )
    sum_exprs = (
        f"coalesce(sum(IF({condition}, count, 0)), 0) AS {name}"
        for name, condition in conditions.items()
    )
    return (
        union_all([required_types_df, exploded_df])
        .groupBy("break_type")
        .agg(*to_columns(*sum_exprs))
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    numbered_df = with_row_number(
        df,
        "holding_date",
        [desc_nulls_last("holding_value_cad"), "client_id", "pool_id"],
        "line",
    )
    return numbered_df.selectExpr(*df.columns, "CAST(line AS INT) AS line_no")

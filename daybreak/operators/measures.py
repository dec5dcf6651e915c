"""BI model measures, aggregated by date and by dimension attribute."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybreak.functions.dates import date_array_literal, is_in_days
from daybreak.functions.expressions import to_columns, text, string_literals
from daybreak.operators import status
from daybreak.operators.frames import union_all

BLANK_MEMBER = "(blank)"
SLICED_MEASURES = (
    "total_nav_cad",
    "holdings_cad",
    "open_breaks",
    "mv_impact_cad",
    "pending_trades",
)

# Maps each dimension to its (master table, join key, attribute to slice by).
DIMENSIONS = {
    "pool_class": ("pools", "pool_id", "asset_class"),
    "client_type": ("client_master", "client_id", "client_type"),
    "security_class": ("securities_master", "security_id", "asset_class"),
}


def compute_measures_by_date(
    calendar: DataFrame, run_days: Sequence[date], *daily_metrics: DataFrame
) -> DataFrame:
    """Compute the seven measures for every calendar date from daily data quality, break, NAV and trade metrics.

    NAV and data quality measures are null for dates not in ``run_days``.
    """
    is_run_day = is_in_days("run_date", run_days)
    return status.combine_daily_metrics(
        calendar.selectExpr("calendar_date AS run_date"), *daily_metrics
    ).selectExpr(
        "run_date AS calendar_date",
        f"IF({is_run_day}, total_nav, NULL) AS total_nav_cad",
        f"IF({is_run_day}, trend_score, NULL) AS dq_score",
        f"IF({is_run_day}, failed_records, NULL) AS failed_dq_records",
        "breaks AS open_breaks",
        "breaks_high AS high_breaks",
        "mv_impact_cad",
        "trades_pending AS pending_trades",
    )


def compute_measures_by_member(
    days: Sequence[date],
    nav: DataFrame,
    holdings: DataFrame,
    breaks: DataFrame,
    trades: DataFrame,
    master_tables: dict[str, DataFrame],
) -> DataFrame:
    """Compute measures by date, dimension and member. A measure is null if its fact table lacks the dimension key."""
    fact_dfs = [
        nav.selectExpr("nav_date AS run_date", "pool_id", "nav_cad AS total_nav_cad"),
        holdings.selectExpr(
            "holding_date AS run_date",
            "pool_id",
            "client_id",
            "holding_value_cad AS holdings_cad",
        ),
        breaks.selectExpr(
            "run_date", "pool_id", "security_id", "1L AS open_breaks", "mv_impact_cad"
        ),
        trades.filter("status = 'PENDING'").selectExpr(
            "feed_date AS run_date", "pool_id", "security_id", "1L AS pending_trades"
        ),
    ]
    dimensions_by_measure = {name: [] for name in SLICED_MEASURES}
    slice_dfs = []
    for dimension, (table_name, join_key, attribute) in DIMENSIONS.items():
        members_df = master_tables[table_name].selectExpr(
            join_key,
            f"{text(dimension)} AS dimension",
            f"coalesce({attribute}, {text(BLANK_MEMBER)}) AS member",
        )
        related_facts_df = union_all(
            df for df in fact_dfs if join_key in df.columns
        ).filter(is_in_days("run_date", days))
        measure_columns = [
            name for name in dimensions_by_measure if name in related_facts_df.columns
        ]
        for name in measure_columns:
            dimensions_by_measure[name].append(dimension)
        # Pre-aggregate to one row per key and date to avoid skew in the join.
        aggregated_df = related_facts_df.groupBy("run_date", join_key).agg(
            *to_columns(*(f"sum({name}) AS {name}" for name in measure_columns))
        )
        slice_dfs.append(aggregated_df.join(members_df, join_key).drop(join_key))
        slice_dfs.append(
            members_df.drop(join_key)
            .distinct()
            .selectExpr("*", f"explode({date_array_literal(days)}) AS run_date")
        )
    total_exprs = (
        f"IF(dimension IN ({string_literals(dimensions)}), coalesce(sum({name}), 0), NULL) AS {name}"
        for name, dimensions in dimensions_by_measure.items()
    )
    return (
        union_all(slice_dfs)
        .groupBy("run_date", "dimension", "member")
        .agg(*to_columns(*total_exprs))
    )

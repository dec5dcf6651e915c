"""Position breaks: detection, market value impact, id assignment and tracking over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from daybreak.functions.dates import count_days_before, is_in_days
from daybreak.functions.expressions import to_columns
from daybreak.functions.labels import classify_severity
from daybreak.functions.money import (
    round_to_cents,
    market_value,
    mean_price,
    mean_residue,
    to_ticks,
)
from daybreak.operators.frames import union_all
from daybreak.operators.fx import RateTable, with_security_rate
from daybreak.operators.joins import (
    NARROW_ROW_BYTES,
    aggregate_selected_groups,
    lookup_join,
    disable_broadcast,
)
from daybreak.operators.matching import (
    BREAK_TYPE,
    HOLDING_DAY_KEYS,
    find_position_mismatches,
)
from daybreak.operators.prices import SECURITY_DAY_KEYS
from daybreak.operators.ranking import with_row_number
from daybreak.sources.scratch import checkpoint_with_metrics

_BREAK_ID_ORDER = (
    "pool_id",
    "security_id",
    "break_type",
    "internal_qty",
    "custodian_qty",
    "copy",
)


def quantity_breaks(internal: DataFrame, custodian: DataFrame) -> DataFrame:
    """Return all breaks between the two books, classified by type. Missing quantities default to 0."""
    return find_position_mismatches(internal, custodian).selectExpr(
        *HOLDING_DAY_KEYS,
        f"{BREAK_TYPE} AS break_type",
        "coalesce(internal_qty, 0) AS internal_qty",
        "coalesce(custodian_qty, 0) AS custodian_qty",
        "coalesce(internal_qty, 0) - coalesce(custodian_qty, 0) AS qty_diff",
        "copy",
    )


def traced_breaks(internal: DataFrame, custodian: DataFrame) -> DataFrame:
    """Return the breaks from :func:`quantity_breaks`, each with the ``feed_seq`` of its source rows."""
    mismatches = traced = (
        find_position_mismatches(internal, custodian).drop("copy").distinct()
    )
    for side, book in (("internal", internal), ("custodian", custodian)):
        join_key = f"struct({', '.join(HOLDING_DAY_KEYS)}, {side}_qty) AS level"
        # Placeholder rows for a missing side allow an inner join, so Spark can split skewed partitions on either side.
        placeholders = (
            mismatches.filter(f"{side}_qty IS NULL")
            .select(*HOLDING_DAY_KEYS)
            .distinct()
        )
        source_rows = union_all(
            [
                book.selectExpr(
                    *HOLDING_DAY_KEYS,
                    f"coalesce(quantity, 0) AS {side}_qty",
                    "feed_seq",
                ),
                placeholders,
            ]
        )
        source_rows = source_rows.selectExpr(join_key, f"feed_seq AS {side}_seq")
        traced = lookup_join(
            traced.selectExpr("*", join_key), source_rows, ["level"], "inner"
        ).drop("level")
    return traced.selectExpr(
        "internal_seq",
        "custodian_seq",
        "feed_date AS run_date",
        "pool_id",
        "security_id",
        f"{BREAK_TYPE} AS break_type",
        "coalesce(internal_qty, 0) - coalesce(custodian_qty, 0) AS qty_diff",
    )


def compute_break_impact(
    breaks: DataFrame,
    internal: DataFrame,
    market_prices: DataFrame,
    securities_master: DataFrame,
    rates: RateTable,
) -> DataFrame:
    """Compute each break's market value impact in the base currency, so that large breaks can be prioritised.

    Severity is classified from the exact impact, before it is rounded to cents.
    """
    unit_values, key_count = _get_unit_values(breaks, market_prices, internal)
    values_with_rates = with_security_rate(unit_values, securities_master, rates)
    impact_expr = market_value("abs(qty_diff)", "price", "residue", "rate")
    return (
        lookup_join(
            breaks,
            values_with_rates,
            SECURITY_DAY_KEYS,
            table_bytes=key_count * NARROW_ROW_BYTES,
        )
        .selectExpr(*breaks.columns, f"coalesce({impact_expr}, 0) AS impact")
        .selectExpr(
            "feed_date AS run_date",
            *breaks.columns[1:],
            f"{round_to_cents('impact')} AS mv_impact_cad",
            f"{classify_severity('impact')} AS severity",
        )
    )


def create_exceptions(breaks: DataFrame) -> DataFrame:
    """Create an open exception for each valued break, with an id that is stable across reruns of its day."""
    order_by = [asc_nulls_last(column) for column in _BREAK_ID_ORDER]
    number_expr = "CAST(number AS STRING)"
    return with_row_number(breaks, "run_date", order_by, "number").selectExpr(
        f"concat('BRK', date_format(run_date, 'yyyyMMdd'), lpad({number_expr}, greatest(4, length({number_expr})), '0'))"
        " AS break_id",
        "* EXCEPT (copy, number)",
        "'OPEN' AS status",
    )


def find_break_episodes(breaks: DataFrame, run_days: Sequence[date]) -> DataFrame:
    """Return one row per sequence of consecutive run days on which a holding has the same break type."""
    group_keys = ["pool_id", "security_id", "break_type"]
    return (
        breaks.filter(is_in_days("run_date", run_days))
        .groupBy(*group_keys, "run_date")
        .agg(expr("max(mv_impact_cad) AS impact"))
        .selectExpr("*", f"{count_days_before('run_date', run_days)} + 1 AS day_number")
        .selectExpr(
            "*",
            f"day_number - row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY run_date) AS episode",
        )
        .groupBy(*group_keys, "episode")
        .agg(
            *to_columns(
                "min(run_date) AS first_date",
                "max(run_date) AS last_date",
                "CAST(count(*) AS INT) AS days_open",
                "max(impact) AS peak_impact_cad",
                f"max(day_number) = {len(run_days)} AS still_open",
            )
        )
        .drop("episode")
    )


def find_offsetting_pairs(exceptions: DataFrame) -> DataFrame:
    """Find pairs of pools whose breaks for the same security and day net to equal and opposite quantities.

    Shortfalls and surpluses of the same quantity are each numbered in pool order and matched by row number, so
    a break belongs to at most one pair, even if many pools are off by the same amount.
    """
    position_keys = ["run_date", "security_id", "pool_id"]
    keyed_exceptions = exceptions.dropna(subset=position_keys)
    net_diffs = (
        keyed_exceptions.groupBy(*position_keys)
        .agg(expr("sum(qty_diff) AS net"))
        .filter("net <> 0")
        .selectExpr("*", "struct(run_date, security_id, net) AS side")
    )
    pairs = (
        with_row_number(net_diffs, "side", ["pool_id"], "number")
        .groupBy("run_date", "security_id", expr("abs(net) AS quantity"), "number")
        .agg(
            expr("max(pool_id) FILTER (WHERE net > 0) AS book_pool_id"),
            expr("max(pool_id) FILTER (WHERE net < 0) AS custodian_pool_id"),
        )
        .dropna()
        .selectExpr("*", "explode(array(book_pool_id, custodian_pool_id)) AS pool_id")
    )
    return (
        lookup_join(keyed_exceptions, disable_broadcast(pairs), position_keys, "inner")
        .groupBy(
            "run_date", "security_id", "book_pool_id", "custodian_pool_id", "quantity"
        )
        .agg(
            *to_columns(
                "sort_array(collect_list(break_id)) AS break_ids",
                "sum(mv_impact_cad) AS mv_impact_cad",
            )
        )
    )


def _get_unit_values(
    breaks: DataFrame, market_prices: DataFrame, internal: DataFrame
) -> tuple[DataFrame, int]:
    """Return the unit value for each security and day with a break, and the number of keys looked up.

    The unit value is the mean price, falling back to the mean book cost. Few breaks lack a price, so the book
    is filtered to their securities and days before costs are aggregated.
    """
    inputs = [
        breaks.selectExpr(*SECURITY_DAY_KEYS, "true AS has_break"),
        market_prices.filter("price > 0").selectExpr(
            *SECURITY_DAY_KEYS, f"{to_ticks('price')} AS amount"
        ),
    ]
    mean_aggs = to_columns("sum(amount) AS total", "count(amount) AS count")
    price_totals, key_count, unpriced_count = checkpoint_with_metrics(
        union_all(inputs)
        .filter("security_id IS NOT NULL")
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(expr("any(has_break) AS has_break"), *mean_aggs)
        .filter("has_break")
        .drop("has_break"),
        "count(*)",
        "count(IF(count = 0, 1, NULL))",
    )
    unpriced_keys = price_totals.filter("count = 0").select(*SECURITY_DAY_KEYS)
    costs = internal.selectExpr(
        *SECURITY_DAY_KEYS, f"{to_ticks('cost_basis_local')} AS amount"
    )
    unit_values = (
        price_totals.unionByName(
            aggregate_selected_groups(costs, unpriced_keys, unpriced_count, *mean_aggs)
        )
        .filter("count > 0")
        .selectExpr(
            *SECURITY_DAY_KEYS,
            f"{mean_price('total', 'count')} AS price",
            f"{mean_residue('total', 'count')} AS residue",
        )
    )
    return unit_values, key_count

"""Roll opening positions forward by applying settled trades.

A purchase increases a holding's quantity and updates its weighted-average cost. Any other trade reduces the
quantity, floored at zero, and leaves the cost unchanged.

Any sequence of trades maps a quantity q to ``shift + max(q, floor)``, where ``floor`` is the largest shortfall its
sales would cause starting from an empty holding. Each slice of trades can therefore be reduced to those two numbers
in parallel, even within one holding, and only the slice summaries are combined in order.

The cost is rounded after every purchase, so it has no such closed form and is folded trade by trade.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daybreak.functions.dates import date_array_literal, day_literal, count_days_before
from daybreak.functions.expressions import to_columns
from daybreak.functions.money import divide_rounded, from_ticks
from daybreak.functions.series import entry_type, scan_series
from daybreak.operators.calendar import filter_by_day
from daybreak.operators.frames import union_all
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join, disable_broadcast
from daybreak.policy import QUANTITY_TOLERANCE
from daybreak.sources.scratch import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    create_scratch_dir,
)

HOLDING_KEYS = ["pool_id", "security_id"]

# Sequence numbers are unique within a day, so a slice (a range of sequence numbers) has at most this many trades.
# A block, which is folded as a single array, has fewer than twice as many.
TRADES_PER_BLOCK = 100_000

_OPENING, _PURCHASE, _SALE = range(3)
_SLICE_KEYS = [*HOLDING_KEYS, "feed_date", "slice"]
_CHAIN_KEYS = [*HOLDING_KEYS, "chain"]
_SLICE_WINDOW = f"OVER (PARTITION BY {', '.join(_SLICE_KEYS)} ORDER BY feed_seq ROWS UNBOUNDED PRECEDING)"
_HOLDING_WINDOW = (
    f"OVER (PARTITION BY {', '.join(HOLDING_KEYS)} ORDER BY feed_date, slice)"
)
_CHAIN_WINDOW = (
    f"OVER (PARTITION BY {', '.join(_CHAIN_KEYS)} ORDER BY feed_date, slice)"
)
_AMOUNT_TYPE = "DECIMAL(24,4)"

# The fold uses integer ticks (units of 0.0001) so that Spark never rounds their products.
_TICKS_TYPE = "DECIMAL(24,0)"
_STATE_TYPE = entry_type({"quantity": _TICKS_TYPE, "cost": _TICKS_TYPE})
_SORTED_MOVEMENTS = f"""sort_array(collect_list(struct(feed_date AS day, feed_seq, kind,
    CAST(quantity * 10000 AS {_TICKS_TYPE}) AS quantity, CAST(price * 10000 AS BIGINT) AS price))) AS moves"""


class SkewedHoldings(NamedTuple):
    """Holdings with more settled trades than fit in one block, and the ``count`` of such holdings."""

    holdings: DataFrame
    count: int


def find_skewed_holdings(trades: DataFrame) -> SkewedHoldings:
    """Find holdings whose trades must be split into multiple blocks. This affects the query plan, never the results."""
    trade_counts_df = (
        trades.filter("status = 'SETTLED'")
        .dropna(subset=HOLDING_KEYS)
        .groupBy(*HOLDING_KEYS)
        .count()
    )
    return SkewedHoldings(
        *checkpoint_with_count(trade_counts_df.filter(f"count > {TRADES_PER_BLOCK}"))
    )


def roll_forward_positions(
    internal_positions: DataFrame,
    trades: DataFrame,
    days: Sequence[date],
    skewed_holdings: SkewedHoldings | None = None,
) -> DataFrame:
    """Compute each holding's quantity and average cost for each of ``days`` on which its quantity is positive.

    A non-skewed holding's trades form one block, so they are shuffled once and folded. Trades of ``skewed_holdings``
    are split into blocks of bounded size, with the cost carried from each block to the next.
    """
    (skewed_keys_df, skewed_count), movements_df, state_dfs = (
        skewed_holdings or find_skewed_holdings(trades),
        _build_movements(internal_positions, trades, days),
        [],
    )
    if skewed_count:
        skewed_movements_df, movements_df = (
            lookup_join(
                movements_df,
                skewed_keys_df,
                HOLDING_KEYS,
                how,
                skewed_count * NARROW_ROW_BYTES,
            )
            for how in ("semi", "anti")
        )
        state_dfs.append(
            _fold_blocks_iteratively(*_build_skewed_blocks(skewed_movements_df))
        )
    # Repartition first: collecting trades into arrays before the shuffle would add a sort without reducing their size.
    by_holding = movements_df.repartition(*HOLDING_KEYS).groupBy(*HOLDING_KEYS)
    initial_state_exprs = [
        "0 AS before",
        "0 AS carried_cost",
        f"{day_literal(date.max)} AS block_end",
    ]
    state_dfs.append(
        _fold_blocks(
            by_holding.agg(*to_columns(_SORTED_MOVEMENTS, *initial_state_exprs)),
            HOLDING_KEYS,
        )
    )
    amount_exprs = (
        f"{from_ticks('quantity', _AMOUNT_TYPE)} AS quantity",
        f"{from_ticks('cost', _AMOUNT_TYPE)} AS cost_basis_local",
    )
    states_df = union_all(state_dfs).selectExpr(
        *HOLDING_KEYS, "feed_date", "until", *amount_exprs
    )
    return _explode_to_days(states_df, days, "quantity", "cost_basis_local")


def roll_forward_quantities(
    internal_positions: DataFrame, trades: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute only the quantities of :func:`roll_forward_positions`, without a sequential pass over the trades."""
    return _explode_to_days(
        _summarize_slices(_build_movements(internal_positions, trades, days)),
        days,
        "quantity",
    )


def find_unexplained_positions(
    internal_positions: DataFrame, rolled_positions: DataFrame
) -> DataFrame:
    """Find holdings and days where the book quantity differs from ``rolled_positions`` by more than the tolerance."""
    book_df = internal_positions.dropna(subset=HOLDING_KEYS).selectExpr(
        "feed_date AS position_date", *HOLDING_KEYS, "feed_seq", "quantity"
    )
    return (
        union_all(
            [
                book_df,
                rolled_positions.selectExpr(
                    "position_date", *HOLDING_KEYS, "quantity AS rolled_qty"
                ),
            ]
        )
        .groupBy("position_date", *HOLDING_KEYS)
        .agg(
            *to_columns(
                "coalesce(max_by(quantity, feed_seq), 0) AS book_qty",
                "coalesce(max(rolled_qty), 0) AS rolled_qty",
            )
        )
        .selectExpr("*", "book_qty - rolled_qty AS qty_diff")
        .filter(f"abs(qty_diff) > {QUANTITY_TOLERANCE}")
    )


def _filter_settled_trades(trades: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return settled trades after the first of ``days`` and through the last, dropping incomplete rows."""
    start_date = min(days, default=None)
    end_date = max(days, default=None)
    kind_expr = f"IF(side = 'BUY', {_PURCHASE}, {_SALE})"
    return (
        trades.filter(
            f"feed_date > {day_literal(start_date)} AND feed_date <= {day_literal(end_date)} AND status = 'SETTLED'"
        )
        .dropna(subset=[*HOLDING_KEYS, "quantity", "price"])
        .selectExpr(
            *HOLDING_KEYS,
            "feed_date",
            "feed_seq",
            f"{kind_expr} AS kind",
            "quantity",
            "price",
        )
    )


def _build_movements(
    internal_positions: DataFrame, trades: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Union opening balances on the first of ``days`` with later settled trades, assigning each row to a ``slice``."""
    opening_df = (
        filter_by_day(internal_positions, min(days, default=None))
        .dropna(subset=HOLDING_KEYS)
        .groupBy(*HOLDING_KEYS, "feed_date")
        .agg(
            *to_columns(
                "max(feed_seq) AS feed_seq",
                f"{_OPENING} AS kind",
                "coalesce(max_by(quantity, feed_seq), 0) AS quantity",
                "coalesce(max_by(cost_basis_local, feed_seq), 0) AS price",
            )
        )
    )
    movements_df = union_all([opening_df, _filter_settled_trades(trades, days)])
    return movements_df.selectExpr(
        "*", f"feed_seq - pmod(feed_seq, {TRADES_PER_BLOCK}) AS slice"
    )


def _summarize_slices(movements_df: DataFrame) -> DataFrame:
    """Compute each slice's ``size``, opening quantity (``before``) and closing ``quantity``, valid ``until`` the next.

    A purchase into an empty holding does not depend on the previous cost, so its slice starts a new ``chain``.
    """
    return (
        movements_df.selectExpr(
            "*", f"IF(kind = {_SALE}, -quantity, quantity) AS delta"
        )
        .selectExpr("*", f"sum(delta) {_SLICE_WINDOW} AS shift")
        .selectExpr(
            "*", f"max(IF(kind = {_SALE}, -shift, NULL)) {_SLICE_WINDOW} AS floor"
        )
        .groupBy(*_SLICE_KEYS)
        .agg(
            *to_columns(
                "count(*) AS size",
                "sum(delta) AS shift",
                "max(floor) AS floor",
                f"max(floor) FILTER (WHERE kind = {_PURCHASE} AND floor = delta - shift) AS emptying_floor",
                f"min_by(kind, feed_seq) = {_PURCHASE} AS buys_first",
            )
        )
        .selectExpr(
            "*", f"CAST(sum(shift) {_HOLDING_WINDOW} AS DECIMAL(30,4)) AS unfloored"
        )
        .selectExpr(
            "*",
            f"CAST(unfloored + greatest(max(floor + shift - unfloored) {_HOLDING_WINDOW}, 0) AS {_AMOUNT_TYPE}) AS quantity",
            f"lead(feed_date, 1, {day_literal(date.max)}) {_HOLDING_WINDOW} AS until",
        )
        .selectExpr("*", f"lag(quantity, 1, 0) {_HOLDING_WINDOW} AS before")
        .selectExpr(
            *_SLICE_KEYS,
            "size",
            "before",
            "quantity",
            "until",
            f"count_if(before <= emptying_floor OR before = 0 AND buys_first) {_HOLDING_WINDOW} AS chain",
        )
    )


def _build_skewed_blocks(movements_df: DataFrame) -> tuple[DataFrame, int]:
    """Group each chain's slices into blocks with a 0-based iteration index (``turn``).

    Return the blocks and the number of iterations needed for the longest chain.
    """
    iteration_expr = (
        f"(sum(size) {_CHAIN_WINDOW} - size) DIV {TRADES_PER_BLOCK} AS turn"
    )
    slices_df = _summarize_slices(movements_df).selectExpr(
        *_SLICE_KEYS, "chain", "before", "until", iteration_expr
    )
    slices_df, last_iteration = checkpoint_with_metrics(slices_df, "max(turn)")
    opening_qty_expr = f"CAST(min_by(before, struct(feed_date, slice)) * 10000 AS {_TICKS_TYPE}) AS before"
    by_block = movements_df.join(disable_broadcast(slices_df), _SLICE_KEYS).groupBy(
        *_CHAIN_KEYS, "turn"
    )
    return (
        by_block.agg(
            *to_columns(_SORTED_MOVEMENTS, opening_qty_expr, "max(until) AS block_end")
        ),
        last_iteration + 1,
    )


def _fold_blocks_iteratively(blocks_df: DataFrame, num_iterations: int) -> DataFrame:
    """Apply :func:`_fold_blocks` to one block of every chain per iteration, carrying the closing cost forward.

    Each iteration reads only its own blocks and writes its result, so losing an executor costs at most one iteration.
    """
    spark = blocks_df.sparkSession
    scratch_dir = create_scratch_dir(blocks_df.sparkSession)
    blocks_df.write.parquet(f"{scratch_dir}/blocks", partitionBy="turn")
    for iteration in range(num_iterations):
        batch_df = spark.read.schema(blocks_df.drop("turn").schema).parquet(
            f"{scratch_dir}/blocks/turn={iteration}"
        )
        if iteration:
            previous_states_df = spark.read.parquet(
                f"{scratch_dir}/closes/turn={iteration - 1}"
            ).filter("ends_block")
            batch_df = disable_broadcast(batch_df).join(
                previous_states_df.selectExpr(*_CHAIN_KEYS, "cost AS carried_cost"),
                _CHAIN_KEYS,
            )
        else:
            batch_df = batch_df.withColumn("carried_cost", lit(0))
        _fold_blocks(batch_df, _CHAIN_KEYS).write.parquet(
            f"{scratch_dir}/closes/turn={iteration}"
        )
    return spark.read.parquet(f"{scratch_dir}/closes")


def _fold_blocks(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's end-of-day quantity and cost in ticks, valid ``until`` the next day with movements.

    Each block starts from its opening quantity (``before``) and its ``carried_cost``.
    """
    day_ends_expr = "filter(sequence(1, size(moves)), n -> NOT moves[n - 1].day <=> get(moves, n).day)"
    day_start_expr = "coalesce(get(day_ends, n - 1), 0)"
    initial_state_expr = f"CAST(struct(NULL, before, carried_cost) AS {_STATE_TYPE})"

    def fold_day(movements_expr: str, state_expr: str) -> str:
        return f"aggregate({movements_expr}, coalesce({state_expr}, {initial_state_expr}), (held, move) -> {_next_state_expr()})"

    return (
        blocks_df.selectExpr("*", f"{day_ends_expr} AS day_ends")
        .selectExpr(
            "*",
            f"transform(day_ends, (last, n) -> slice(moves, {day_start_expr} + 1, last - {day_start_expr})) AS by_day",
        )
        .selectExpr(
            *keys,
            "block_end",
            f"{scan_series('by_day', _STATE_TYPE, fold_day)} AS closes",
        )
        .selectExpr(
            *keys,
            """inline(transform(closes, (close, n) -> struct(
                close.day AS feed_date, close.quantity AS quantity, close.cost AS cost,
                coalesce(get(closes, n + 1).day, block_end) AS until, n + 1 = size(closes) AS ends_block)))""",
        )
    )


def _next_state_expr() -> str:
    """Return the SQL expression that applies the movement ``move`` to the accumulator ``held``."""
    increased_qty_expr = "held.quantity + move.quantity"
    average_cost_expr = divide_rounded(
        "held.quantity * held.cost + move.quantity * move.price", increased_qty_expr, 0
    )
    quantity_expr = f"IF(move.kind = {_SALE}, greatest(held.quantity - move.quantity, 0), {increased_qty_expr})"
    cost_expr = f"""CASE WHEN move.kind = {_SALE} THEN held.cost WHEN move.kind = {_OPENING} THEN move.price
                    WHEN {increased_qty_expr} = 0 THEN 0 ELSE {average_cost_expr} END"""
    return f"CAST(struct(move.day, {quantity_expr}, {cost_expr}) AS {_STATE_TYPE})"


def _explode_to_days(
    states_df: DataFrame, days: Sequence[date], *columns: str
) -> DataFrame:
    start_index = count_days_before("feed_date", days)
    end_index = count_days_before("until", days)
    return states_df.filter("quantity > 0 AND feed_date < until").selectExpr(
        f"explode(slice({date_array_literal(days)}, {start_index} + 1, {end_index} - {start_index})) AS position_date",
        *HOLDING_KEYS,
        *columns,
    )

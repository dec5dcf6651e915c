"""Reconcile internal and custodian positions without materializing the matching pairs.

A holding may have any number of duplicate rows on either side, and every mismatched pair is a break.
An outer join would build a duplicated holding's Cartesian product in one task. Instead both sides are
aggregated, in a single shuffle with partial aggregation, to one summary row per holding.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.expressions import to_columns
from daybreak.functions.money import from_ticks, to_ticks
from daybreak.operators.frames import union_all
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join, disable_broadcast
from daybreak.policy import QUANTITY_TOLERANCE
from daybreak.sources.schemas import QUANTITY_TYPE
from daybreak.sources.scratch import checkpoint, checkpoint_with_count

HOLDING_DAY_KEYS = ["feed_date", "pool_id", "security_id"]

BREAK_TYPE = """CASE WHEN custodian_qty IS NULL THEN 'MISSING_IN_CUSTODIAN'
                     WHEN internal_qty IS NULL THEN 'MISSING_IN_INTERNAL'
                     ELSE 'QUANTITY_MISMATCH' END"""

# Heavily duplicated holdings are compared in tiles of about TILE_ROWS rows per side,
# and duplicates of a break are generated in batches of at most COPIES_PER_RUN.
TILE_ROWS = 1_000
COPIES_PER_RUN = 10_000

_IS_QUANTITY_MISMATCH = (
    f"coalesce(abs(internal_qty - custodian_qty) > {QUANTITY_TOLERANCE}, true)"
)
_SIDES = ("internal", "custodian")
# Below this limit, quantities and their differences fit in a BIGINT as ticks.
_TICK_LIMIT = 10**14
# Matches holdings whose quantities cannot all be recovered from the summary row.
_NEEDS_ROW_COMPARISON = "greatest(internal_rows, custodian_rows) > 3 OR oversized"


def find_position_mismatches(internal: DataFrame, custodian: DataFrame) -> DataFrame:
    """Return one row per unmatched row and per pair of rows whose quantities differ beyond the tolerance.

    Rows are matched null-safely on date, pool and security. Null quantities are treated as 0, so a null
    ``internal_qty`` or ``custodian_qty`` in the result means the holding is missing from that side.
    When a break has many duplicates, ``copy`` numbers them so that a sort can spread them across partitions.
    """
    positions_df = union_all(
        [
            internal.selectExpr(
                *HOLDING_DAY_KEYS, "coalesce(quantity, 0) AS internal_qty"
            ),
            custodian.selectExpr(
                *HOLDING_DAY_KEYS, "coalesce(quantity, 0) AS custodian_qty"
            ),
        ]
    )
    candidates_df, fallback_count = checkpoint_with_count(
        _summarize_candidate_holdings(positions_df), _NEEDS_ROW_COMPARISON
    )
    breaks_df = _find_breaks_from_summaries(
        candidates_df.filter(f"NOT ({_NEEDS_ROW_COMPARISON})")
    )
    if fallback_count:
        breaks_df = breaks_df.unionByName(
            _find_breaks_from_rows(
                positions_df,
                candidates_df.filter(_NEEDS_ROW_COMPARISON),
                fallback_count,
            )
        )
    return breaks_df


def _summarize_candidate_holdings(positions_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and XOR of each side's quantities for holdings that may have a break."""
    exceeds_tick_limit = f"abs(coalesce(internal_qty, custodian_qty)) >= {_TICK_LIMIT}"
    tick_exprs = (
        f"IF(oversized, NULL, {to_ticks(f'{side}_qty')}) AS {side}" for side in _SIDES
    )
    agg_funcs = {"rows": "count", "low": "min", "high": "max", "xor": "bit_xor"}
    agg_exprs = (
        f"{func}({side}) AS {side}_{suffix}"
        for side in _SIDES
        for suffix, func in agg_funcs.items()
    )
    max_diff = "greatest(internal_high - custodian_low, custodian_high - internal_low)"
    return (
        positions_df.selectExpr("*", f"{exceeds_tick_limit} AS oversized")
        .selectExpr(*HOLDING_DAY_KEYS, "oversized", *tick_exprs)
        .groupBy(*HOLDING_DAY_KEYS)
        .agg(*to_columns("any(oversized) AS oversized", *agg_exprs))
        .filter(
            f"oversized OR coalesce({max_diff} > {to_ticks(QUANTITY_TOLERANCE)}, true)"
        )
    )


def _find_breaks_from_summaries(summary_df: DataFrame) -> DataFrame:
    """Find breaks for holdings with up to three rows per side, without rescanning the source rows.

    The quantities are the min, the max, and a third value recovered by XORing both out of the aggregate XOR.
    """
    for side in _SIDES:
        quantity_array = (
            f"array({side}_low, {side}_high, {side}_xor ^ {side}_low ^ {side}_high)"
        )
        summary_df = summary_df.selectExpr(
            "*", f"explode_outer(slice({quantity_array}, 1, {side}_rows)) AS {side}"
        )
    quantity_exprs = (
        f"{from_ticks(side, QUANTITY_TYPE)} AS {side}_qty" for side in _SIDES
    )
    return summary_df.selectExpr(
        *HOLDING_DAY_KEYS, *quantity_exprs, "1L AS copy"
    ).filter(_IS_QUANTITY_MISMATCH)


def _find_breaks_from_rows(
    positions_df: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Rescan the source rows of the candidate holdings and compare their distinct quantities in a salted join.

    Few distinct quantities can be within tolerance of each other, so the number of comparisons is
    proportional to the number of breaks found.
    """
    holding_key = f"struct({', '.join(HOLDING_DAY_KEYS)}) AS holding"
    keyed_df = positions_df.selectExpr(holding_key, "internal_qty", "custodian_qty")
    size_bytes = count * NARROW_ROW_BYTES
    quantities_df = checkpoint(
        lookup_join(
            keyed_df,
            candidates_df.selectExpr(holding_key),
            ["holding"],
            "left_semi",
            table_bytes=size_bytes,
        )
        .groupBy("holding", "internal_qty", "custodian_qty")
        .agg(expr("count(*) AS copies"))
    )
    tile_counts_df = quantities_df.groupBy("holding").agg(
        *to_columns(
            f"CAST(ceil(count(internal_qty) / {TILE_ROWS}) AS INT) AS internal_tiles",
            f"CAST(ceil(count(custodian_qty) / {TILE_ROWS}) AS INT) AS custodian_tiles",
        )
    )
    quantities_df = lookup_join(
        quantities_df, tile_counts_df, ["holding"], table_bytes=size_bytes
    )
    is_one_sided = "least(internal_tiles, custodian_tiles) = 0"
    tile_keys = ["holding", "internal_tile", "custodian_tile"]

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return _repartition_for_fanout(
            quantities_df.filter(
                f"{side}_qty IS NOT NULL AND NOT {is_one_sided}"
            ).selectExpr(
                "holding",
                f"{side}_qty",
                f"copies AS {side}_copies",
                f"pmod(hash({side}_qty), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
            ),
            tile_keys,
        )

    mismatched_df = (
        assign_tiles("internal", "custodian")
        .join(disable_broadcast(assign_tiles("custodian", "internal")), tile_keys)
        .filter(_IS_QUANTITY_MISMATCH)
        .selectExpr(
            "holding",
            "internal_qty",
            "custodian_qty",
            "internal_copies * custodian_copies AS copies",
        )
    )
    distinct_breaks_df = mismatched_df.unionByName(
        quantities_df.filter(is_one_sided).select(*mismatched_df.columns)
    )
    return _replicate_rows(distinct_breaks_df).select(
        "holding.*", "internal_qty", "custodian_qty", "copy"
    )


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, distributing the copies across tasks in batches."""
    batches_df = rows.selectExpr(
        "*", f"explode(sequence(1L, copies, {COPIES_PER_RUN})) AS first_copy"
    )
    return _repartition_for_fanout(batches_df, batches_df.columns).selectExpr(
        "*",
        f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_RUN - 1}, copies))) AS copy",
    )


def _repartition_for_fanout(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition before a fan-out; the explicit partition count prevents AQE from coalescing partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

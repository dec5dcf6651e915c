"""Streaming reconciliation of internal and custodian positions."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators.breaks import traced_breaks
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.operators.matching import HOLDING_DAY_KEYS
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store, Table
from daybreak.streaming.runner import Pace, BatchUpdate, run_stream, gather, read_stream

BUCKETS = 4096

POSITIONS_SEEN = Table(
    "live/positions_seen", "feed_date", order=("feed_date", "bucket")
)
CURRENT_BREAKS = Table("live/current_breaks", "run_date")

_HOLDING_STRUCT_EXPR = f"struct({', '.join(HOLDING_DAY_KEYS)}) AS holding"


def stream_position_recon(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain current position breaks, emitting each immediately and retracting it when a match arrives.

    A stream-stream outer join could only emit an unmatched row after the watermark passes, and could never
    retract it. Instead, rows are partitioned by day and sorted by a hash bucket of the holding key. Each batch
    reads only the affected buckets and reconciles only the holdings it contains.
    """
    store = Store(spark, store_dir)

    def read_positions(side: str) -> DataFrame:
        positions = read_stream(spark, data_dir, f"{side}_positions", trigger)
        bucket_expr = f"pmod(hash(pool_id, security_id), {BUCKETS}) AS bucket"
        return positions.selectExpr(
            "feed_seq", *HOLDING_DAY_KEYS, "quantity", f"'{side}' AS side", bucket_expr
        )

    def find_breaks(positions: DataFrame) -> DataFrame:
        return traced_breaks(
            positions.filter("side = 'internal'"),
            positions.filter("side = 'custodian'"),
        )

    def reconcile_batch(batch: DataFrame) -> BatchUpdate:
        days, buckets, row_count = batch.selectExpr(
            "collect_set(feed_date)", "collect_set(bucket)", "count(*)"
        ).first()
        if store.days(POSITIONS_SEEN).isdisjoint(days):
            breaks = find_breaks(batch)
        else:
            batch_keys = batch.selectExpr(_HOLDING_STRUCT_EXPR).distinct()
            estimated_bytes = row_count * NARROW_ROW_BYTES
            history = store.read(POSITIONS_SEEN, days).filter(
                f"bucket IN ({', '.join(map(str, buckets))})"
            )
            history = lookup_join(
                history.selectExpr("*", _HOLDING_STRUCT_EXPR),
                batch_keys,
                ["holding"],
                "left_semi",
                estimated_bytes,
            ).drop("holding")
            current_breaks = store.read(CURRENT_BREAKS, days)
            keyed_breaks = current_breaks.selectExpr(
                "*", "run_date AS feed_date"
            ).selectExpr("*", _HOLDING_STRUCT_EXPR)
            unaffected_breaks = lookup_join(
                keyed_breaks, batch_keys, ["holding"], "left_anti", estimated_bytes
            ).select(*current_breaks.columns)
            breaks = find_breaks(checkpoint(history.unionByName(batch))).unionByName(
                unaffected_breaks
            )
        return BatchUpdate(
            [
                *gather(store, POSITIONS_SEEN, batch, days),
                CURRENT_BREAKS.replace(breaks, days),
            ]
        )

    run_stream(
        read_positions("internal").union(read_positions("custodian")),
        store,
        "position_recon",
        reconcile_batch,
        trigger,
    )
    return store.read(CURRENT_BREAKS)

"""Tests for matching internal and custodian positions, checked against a brute-force reference."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from daybreak.operators import matching
from tests.building import MON, TUE, make_position


def brute_force_pairs(internal: list[dict], custodian: list[dict]) -> Counter:
    def get_join_key(row):
        return row["feed_date"], row["pool_id"], row["security_id"]

    def get_quantities(positions, join_key):
        return [
            Decimal(row["quantity"] or 0)
            for row in positions
            if get_join_key(row) == join_key
        ] or [None]

    return Counter(
        (*join_key, internal_qty, custodian_qty)
        for join_key in set(map(get_join_key, internal + custodian))
        for internal_qty in get_quantities(internal, join_key)
        for custodian_qty in get_quantities(custodian, join_key)
        if internal_qty is None
        or custodian_qty is None
        or abs(internal_qty - custodian_qty) > Decimal("0.01")
    )


@pytest.fixture
def found(frame):
    def count_mismatches(internal, custodian) -> Counter:
        position_dfs = frame("internal_positions", internal), frame(
            "custodian_positions", custodian
        )
        return Counter(
            map(
                tuple,
                matching.find_position_mismatches(*position_dfs).drop("copy").collect(),
            )
        )

    return count_mismatches


@pytest.mark.parametrize("rows", [8, 30, 120])
def test_duplicate_keys_produce_all_mismatched_pairs(found, rows):
    rng = random.Random(rows)
    quantities = [None, "0", "0.01", "0.0101", "-5", "5", "5", "123456789.1234"]
    internal, custodian = (
        [
            make_position(
                rng.choice([MON, TUE]),
                rng.choice(["P", None]),
                rng.choice(["S", "s", None]),
                rng.choice(quantities),
            )
            for _ in range(rows)
        ]
        for _ in range(2)
    )
    assert found(internal, custodian) == brute_force_pairs(internal, custodian)


def test_key_split_across_tiles_and_runs_matches_brute_force(found, monkeypatch):
    monkeypatch.setattr(matching, "TILE_ROWS", 7)
    monkeypatch.setattr(matching, "COPIES_PER_RUN", 4)
    internal = [make_position(MON, "P", "S", f"{n % 30}.00{n % 2}") for n in range(90)]
    internal += [make_position(MON, "P", "alone", 1)] * 9
    custodian = [make_position(MON, "P", "S", n % 20) for n in range(60)] + [
        make_position(MON, None, None, 2)
    ] * 8
    assert found(internal, custodian) == brute_force_pairs(internal, custodian)


def test_max_quantities_are_compared_without_precision_loss(found):
    max_quantity = "999999999999999.9999"
    internal = [
        make_position(MON, "P", name, max_quantity)
        for name in ("same", "near", "off", "opposite", "alone")
    ]
    custodian_quantities = {
        "same": max_quantity,
        "near": "999999999999999.9899",
        "off": "999999999999999.9898",
        "opposite": f"-{max_quantity}",
    }
    custodian = [
        make_position(MON, "P", name, quantity)
        for name, quantity in custodian_quantities.items()
    ]
    breaks = found(internal, custodian)
    assert breaks == brute_force_pairs(internal, custodian)
    assert {key[2] for key in breaks} == {"off", "opposite", "alone"}


def test_matching_duplicates_do_not_cause_join_explosion(spark):
    """Joining 500,000 rows per side would produce 250 billion pairs; only the mismatched row's pairs are built."""
    duplicates_df = spark.range(500_000).selectExpr(
        "DATE'2026-01-05' AS feed_date", "'P' AS pool_id", "'S' AS security_id", "id"
    )
    internal_df = duplicates_df.selectExpr("*", "CAST(7 AS DECIMAL(19,4)) AS quantity")
    custodian_df = duplicates_df.selectExpr(
        "*", "CAST(IF(id = 0, 8, 7) AS DECIMAL(19,4)) AS quantity"
    )
    partition_ids_df = matching.find_position_mismatches(
        internal_df, custodian_df
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 500_000
    assert max(partition_sizes) < 250_000

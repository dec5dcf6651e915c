"""The seven daily data quality checks and the overall quality score."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybreak.functions.dates import is_in_days, prior_business_day
from daybreak.functions.expressions import to_columns, text, string_literals, translate
from daybreak.functions.money import divide_rounded, exceeds_move_limit
from daybreak.operators.calendar import create_days_df
from daybreak.operators.frames import union_all
from daybreak.operators.fx import build_security_lookup
from daybreak.operators.joins import lookup_join, estimate_table_bytes
from daybreak.operators.prices import IS_STALE
from daybreak.operators.ranking import top_n_per_group
from daybreak.policy import BASE_CURRENCY, HEALTHY_SCORE

# Failure severity for each check.
CHECK_SEVERITIES = {
    "schema_validation": "HIGH",
    "price_completeness": "HIGH",
    "price_staleness": "MEDIUM",
    "price_outlier": "HIGH",
    "price_duplicate": "MEDIUM",
    "referential_integrity": "HIGH",
    "fx_completeness": "MEDIUM",
}

# Columns that must be non-null for a feed row to be usable.
REQUIRED_COLUMNS = {
    "market_prices": ("security_id", "price"),
    "fx_rates": ("from_ccy", "to_ccy", "rate"),
    "internal_positions": ("pool_id", "security_id", "quantity"),
    "custodian_positions": ("pool_id", "security_id", "quantity"),
    "trades": ("trade_id", "security_id", "quantity", "price", "status"),
    "cash_ledger": ("pool_id", "closing_cash"),
}

POSITION_FEEDS = ("internal_positions", "custodian_positions")
MAX_LISTED_GAPS = 5

_IS_NON_POSITIVE = "price <= 0"
_IS_PRICE_JUMP = f"price > 0 AND base > 0 AND {exceeds_move_limit('price', 'base')}"
_IS_UNPRICED = "held > 0 AND priced IS NULL AND security_id IS NOT NULL"
_REQUIRED_CURRENCIES = (
    f"collect_set(IF(held > 0, nullif(currency, {text(BASE_CURRENCY)}), NULL))"
)
_MISSING_CURRENCIES = (
    f"sort_array(array_except({_REQUIRED_CURRENCIES}, collect_set(from_ccy)))"
)

# Daily measures aggregated from price rows.
_STALENESS_MEASURES = {
    "records_checked": "count(*)",
    "records_failed": f"count_if({IS_STALE})",
}
_OUTLIER_MEASURES = {
    "records_checked": "count(*)",
    "records_failed": f"count_if({_IS_NON_POSITIVE}) + count_if({_IS_PRICE_JUMP})",
    "non_positive": f"count_if({_IS_NON_POSITIVE})",
    "moved": f"count_if({_IS_PRICE_JUMP})",
}
_DUPLICATE_MEASURES = {
    "records_checked": "count(*)",
    "records_failed": "count(*) - count(DISTINCT struct(security_id, price_date))",
}
# Daily measures aggregated from per-security counts.
_COMPLETENESS_MEASURES = {
    "records_checked": "count_if(held > 0 AND security_id IS NOT NULL)",
    "records_failed": f"count_if({_IS_UNPRICED})",
}
_INTEGRITY_MEASURES = {
    "records_checked": "sum(booked)",
    "records_failed": "sum(IF(bad_security, booked, in_bad_pool))",
    "unknown_security": "sum(IF(bad_security, booked, 0))",
    "unknown_pool": "sum(in_bad_pool)",
}
_FX_COMPLETENESS_MEASURES = {
    "records_checked": f"CAST(size({_REQUIRED_CURRENCIES}) AS BIGINT)",
    "records_failed": f"CAST(size({_MISSING_CURRENCIES}) AS BIGINT)",
    "missing_currencies": f"array_join({_MISSING_CURRENCIES}, ', ')",
}

# Failure message template for each check, followed by the measures that fill its placeholders.
_DETAIL_TEMPLATES = {
    "price_staleness": ("%s made on an earlier day", "records_failed"),
    "price_outlier": (
        "%s at or below zero, %s too far from the prior business day",
        "non_positive",
        "moved",
    ),
    "price_duplicate": ("%s repeating a security and price date", "records_failed"),
    "price_completeness": (
        "%s held but unpriced, starting with %s",
        "records_failed",
        "first_unpriced",
    ),
    "referential_integrity": (
        "unlisted security: %s, unlisted pool: %s",
        "unknown_security",
        "unknown_pool",
    ),
    "fx_completeness": ("held but unquoted: %s", "missing_currencies"),
}


def is_missing_required_value(feed: str) -> str:
    """Return a SQL predicate matching rows of ``feed`` with a null in any required column."""
    return " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS[feed])


def schema_validation(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with a missing required value, per feed and day."""
    flagged_df = union_all(
        df.selectExpr(
            "feed_date AS run_date",
            f"{text(feed)} AS feed",
            f"{is_missing_required_value(feed)} AS failed",
        )
        for feed, df in feeds.items()
    )
    return flagged_df.groupBy("run_date", "feed").agg(
        *to_columns("count(*) AS records_checked", "count_if(failed) AS records_failed")
    )


def price_completeness(
    internal_positions: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Count held securities with no price row per day, and list the first few IDs."""
    counts_df = _sum_counters(
        _to_counter_rows(internal_positions, "held"),
        _to_counter_rows(market_prices, "priced"),
    ).filter("held > 0")
    sample_df = top_n_per_group(
        counts_df.filter(_IS_UNPRICED),
        ["feed_date"],
        ["security_id"],
        MAX_LISTED_GAPS,
        "place",
    )
    missing_ids_expr = f"array_join(sort_array(collect_list(named)), ', ') || IF(count_if({_IS_UNPRICED}) > {MAX_LISTED_GAPS}, '...', '')"
    combined_df = union_all(
        [counts_df, sample_df.selectExpr("feed_date", "security_id AS named")]
    )
    return _aggregate_by_day(
        combined_df, {**_COMPLETENESS_MEASURES, "first_missing": missing_ids_expr}
    )


def check_price_staleness(market_prices: DataFrame) -> DataFrame:
    """Count prices dated before their feed date, per day."""
    return _aggregate_by_day(market_prices, _STALENESS_MEASURES)


def check_price_outliers(market_prices: DataFrame) -> DataFrame:
    """Count prices per day that are non-positive or exceed the move limit from the prior business day's close."""
    return _aggregate_by_day(_with_base_price(market_prices), _OUTLIER_MEASURES)


def check_price_duplicates(market_prices: DataFrame) -> DataFrame:
    """Count duplicates by security and price date per day, excluding the first occurrence."""
    return _aggregate_by_day(market_prices, _DUPLICATE_MEASURES)


def referential_integrity(
    feeds: Mapping[str, DataFrame], securities_master: DataFrame, pools: DataFrame
) -> DataFrame:
    """Count rows in both position feeds whose security or pool is missing from the master data, per day."""
    counts_df = _sum_counters(*_build_position_counters(feeds, pools))
    return _aggregate_by_day(
        _join_securities_master(counts_df, securities_master), _INTEGRITY_MEASURES
    )


def check_fx_completeness(
    internal_positions: DataFrame, securities_master: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Count and list the held foreign currencies with no FX rate row, per day."""
    securities_df = _join_securities_master(
        _sum_counters(_to_counter_rows(internal_positions, "held")), securities_master
    )
    combined_df = union_all([securities_df, fx_rates.select("feed_date", "from_ccy")])
    return (
        _aggregate_by_day(
            combined_df, {**_FX_COMPLETENESS_MEASURES, "held": "sum(held)"}
        )
        .filter("held > 0")
        .drop("held")
    )


def run_quality_checks(
    feeds: Mapping[str, DataFrame],
    securities_master: DataFrame,
    pools: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Run all seven checks for each of ``days``. A check with no input records passes.

    Checks with the same input share a single pass over it.
    """
    internal_df, custodian_df = _build_position_counters(feeds, pools)
    counts_df = _sum_counters(
        internal_df.selectExpr("*", "1 AS held"),
        custodian_df,
        _to_counter_rows(feeds["market_prices"], "priced"),
    )
    security_results_df = _aggregate_checks(
        union_all(
            [
                _join_securities_master(counts_df, securities_master),
                feeds["fx_rates"].select("feed_date", "from_ccy"),
            ]
        ),
        price_completeness={
            **_COMPLETENESS_MEASURES,
            "first_unpriced": f"min(IF({_IS_UNPRICED}, security_id, NULL))",
        },
        referential_integrity=_INTEGRITY_MEASURES,
        fx_completeness=_FX_COMPLETENESS_MEASURES,
    )
    price_results_df = _aggregate_checks(
        _with_base_price(feeds["market_prices"]),
        price_staleness=_STALENESS_MEASURES,
        price_outlier=_OUTLIER_MEASURES,
        price_duplicate=_DUPLICATE_MEASURES,
    )
    schema_results_df = schema_validation(feeds).selectExpr(
        "*",
        "'schema_validation' AS check_name",
        "records_failed || ' incomplete in ' || feed AS finding",
    )
    check_name_expr = (
        f"explode(array({string_literals(CHECK_SEVERITIES)})) AS check_name"
    )
    expected_checks_df = create_days_df(pools.sparkSession, days).selectExpr(
        "run_date", check_name_expr
    )
    pass_rate_expr = divide_rounded(
        "CAST(records_checked - records_failed AS DECIMAL(19,0))", "records_checked", 4
    )
    return (
        union_all(
            [
                expected_checks_df,
                schema_results_df,
                security_results_df,
                price_results_df,
            ]
        )
        .filter(is_in_days("run_date", days))
        .groupBy("run_date", "check_name")
        .agg(
            *to_columns(
                "coalesce(sum(records_checked), 0) AS records_checked",
                "coalesce(sum(records_failed), 0) AS records_failed",
                "array_join(sort_array(collect_list(IF(records_failed > 0, finding, NULL))), '; ') AS findings",
            )
        )
        .selectExpr(
            "run_date",
            "check_name",
            f"{translate('check_name', CHECK_SEVERITIES)} AS severity",
            "records_checked",
            "records_failed",
            f"CAST(IF(records_checked = 0, 1, {pass_rate_expr}) AS DECIMAL(5,4)) AS pass_rate",
            "IF(records_failed = 0, 'nothing failed', findings) AS detail",
        )
    )


def build_scorecard(check_results: DataFrame) -> DataFrame:
    """Compute each day's score (0 to 100) as the unweighted mean of its check pass rates."""
    check_struct = (
        "struct(check_name, severity, pass_rate, records_checked, records_failed)"
    )
    return check_results.groupBy("run_date").agg(
        *to_columns(
            f"CAST({divide_rounded('sum(pass_rate) * 100', 'count(*)', 1)} AS DECIMAL(4,1)) AS overall_score",
            "CAST(sum(pass_rate) * 100 / count(*) AS DOUBLE) AS trend_score",
            "sum(records_failed) AS failed_records",
            f"sort_array(collect_list({check_struct})) AS by_check",
        )
    )


def build_high_severity_alerts(check_results: DataFrame) -> DataFrame:
    """Return failed high-severity checks, flagging those masked by a healthy overall score."""
    return (
        build_scorecard(check_results)
        .selectExpr("run_date", "overall_score", "inline(by_check)")
        .filter("severity = 'HIGH' AND records_failed > 0")
        .selectExpr(
            "run_date",
            "check_name",
            "records_checked",
            "records_failed",
            "pass_rate",
            "overall_score AS dq_score",
            f"overall_score >= {HEALTHY_SCORE} AS looks_healthy",
        )
    )


def failed_records(
    feeds: Mapping[str, DataFrame], securities_master: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return one row per feed record and failed row-level check, to trace a score to its source records."""
    tagged_feeds = {
        feed: df.selectExpr(f"{text(feed)} AS feed", "*") for feed, df in feeds.items()
    }
    prices_df = tagged_feeds["market_prices"].selectExpr(
        "*", "struct(security_id, price_date) AS quote"
    )
    duplicates_df = (
        prices_df.groupBy("feed_date", "quote")
        .agg(*to_columns("count(*) AS copies", "max(feed_seq) AS last_seq"))
        .filter("copies > 1")
    )
    positions_df = _join_securities_master(
        union_all(_with_bad_pool_flag(tagged_feeds, pools)), securities_master
    )
    failures = [
        *(
            ("schema_validation", df.filter(is_missing_required_value(feed)))
            for feed, df in tagged_feeds.items()
        ),
        ("price_staleness", prices_df.filter(IS_STALE)),
        (
            "price_outlier",
            _with_base_price(prices_df).filter(
                f"{_IS_NON_POSITIVE} OR {_IS_PRICE_JUMP}"
            ),
        ),
        (
            "price_duplicate",
            lookup_join(
                prices_df, duplicates_df, ["feed_date", "quote"], "inner"
            ).filter("feed_seq < last_seq"),
        ),
        ("referential_integrity", positions_df.filter("bad_security OR bad_pool")),
    ]
    return union_all(
        df.selectExpr("feed", "feed_seq", f"{text(check)} AS check_name", "feed_date")
        for check, df in failures
    )


def _aggregate_by_day(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    agg_exprs = (f"{measure} AS {name}" for name, measure in measures.items())
    return df.groupBy(expr("feed_date AS run_date")).agg(*to_columns(*agg_exprs))


def _aggregate_checks(df: DataFrame, **checks: Mapping[str, str]) -> DataFrame:
    """Compute the measures of all ``checks`` in one aggregation and return a row per day and check."""

    def build_measures_struct(measures: Mapping[str, str]) -> str:
        return (
            "struct("
            + ", ".join(f"{measure} AS {name}" for name, measure in measures.items())
            + ")"
        )

    def build_result_struct(check: str) -> str:
        template, *measure_names = _DETAIL_TEMPLATES[check]
        format_args = ", ".join(f"{check}.{name}" for name in measure_names)
        return f"""struct({text(check)} AS check_name,
                          {check}.records_checked AS records_checked,
                          {check}.records_failed AS records_failed,
                          format_string({text(template)}, {format_args}) AS finding)"""

    daily_df = _aggregate_by_day(
        df,
        {check: build_measures_struct(measures) for check, measures in checks.items()},
    )
    return daily_df.selectExpr(
        "run_date", f"inline(array({', '.join(map(build_result_struct, checks))}))"
    )


def _to_counter_rows(df: DataFrame, counter_col: str) -> DataFrame:
    return df.selectExpr("feed_date", "security_id", f"1 AS {counter_col}")


def _build_position_counters(
    feeds: Mapping[str, DataFrame], pools: DataFrame
) -> list[DataFrame]:
    counter_exprs = ("1 AS booked", "IF(bad_pool, 1, 0) AS in_bad_pool")
    return [
        df.selectExpr("feed_date", "security_id", *counter_exprs)
        for df in _with_bad_pool_flag(feeds, pools)
    ]


def _sum_counters(*counter_dfs: DataFrame) -> DataFrame:
    """Sum each counter per day and security. A counter with no values in a group is null."""
    combined_df = union_all(counter_dfs)
    group_keys = ["feed_date", "security_id"]
    return combined_df.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in combined_df.columns
            if name not in group_keys
        )
    )


def _with_base_price(market_prices: DataFrame) -> DataFrame:
    """Add ``base``, the security's last delivered price on the prior business day."""
    closing_prices_df = market_prices.groupBy(
        expr("feed_date AS prior_date"), "security_id"
    ).agg(expr("max_by(price, feed_seq) AS base"))
    prices_df = market_prices.selectExpr(
        "*", f"{prior_business_day('feed_date')} AS prior_date"
    )
    return lookup_join(prices_df, closing_prices_df, ["prior_date", "security_id"])


def _with_bad_pool_flag(
    feeds: Mapping[str, DataFrame], pools: DataFrame
) -> list[DataFrame]:
    """Add ``bad_pool`` to both position feeds, flagging non-null pool IDs missing from ``pools``.

    The size of the pool IDs is estimated so they are broadcast when small enough, avoiding a shuffle of the feeds.
    """
    pool_ids_df = pools.selectExpr("pool_id", "true AS listed")
    lookup_bytes = estimate_table_bytes(pools, "pool_id")
    select_exprs = (
        "* EXCEPT (listed)",
        "pool_id IS NOT NULL AND listed IS NULL AS bad_pool",
    )
    return [
        lookup_join(
            feeds[feed], pool_ids_df, ["pool_id"], table_bytes=lookup_bytes
        ).selectExpr(*select_exprs)
        for feed in POSITION_FEEDS
    ]


def _join_securities_master(df: DataFrame, securities_master: DataFrame) -> DataFrame:
    """Add the master's ``currency`` and a ``bad_security`` flag for non-null security IDs missing from the master."""
    lookup_bytes = estimate_table_bytes(securities_master, "security_id", "currency")
    joined_df = lookup_join(
        df,
        build_security_lookup(securities_master),
        ["security_id"],
        table_bytes=lookup_bytes,
    )
    return joined_df.selectExpr(
        *df.columns,
        "currency",
        "security_id IS NOT NULL AND listed IS NULL AS bad_security",
    )

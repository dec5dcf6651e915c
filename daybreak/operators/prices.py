"""Aggregate and scrub the raw price feed for fund valuation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.expressions import to_columns, text
from daybreak.functions.money import mean_as_double, mean_exceeds_move_limit, to_ticks
from daybreak.functions.series import entry_type, scan_series
from daybreak.operators.frames import union_all
from daybreak.operators.joins import gather
from daybreak.policy import PREFERRED_PRICE_SOURCE

IS_STALE = "CAST(price_timestamp AS DATE) < feed_date"

SECURITY_DAY_KEYS = ["feed_date", "security_id"]

_QUOTE_FIELDS = {"total": "BIGINT", "count": "BIGINT", "wanted": "BOOLEAN"}
_DAYS_PER_MASK = 32


def aggregate_daily_prices(market_prices: DataFrame) -> DataFrame:
    """Aggregate positive prices per security and date into ``price_total`` (in ticks) and ``valid_rows``.

    The mean is stored as a sum and a count so that later comparisons and products stay exact.
    """
    return (
        market_prices.filter("security_id IS NOT NULL AND price > 0")
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            *to_columns(
                f"sum({to_ticks('price')}) AS price_total", "count(*) AS valid_rows"
            )
        )
    )


def scrub_prices(
    daily_prices: DataFrame, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Scan each security's daily prices in date order, carrying forward the last accepted price.

    The first price is always accepted. Later prices are rejected if they move too far from the last
    accepted one, so an outlier never becomes the next day's baseline. Each row has that day's
    ``quote`` and ``good``, the last accepted quote up to and including that day.

    Returns one row per daily price or, if ``requested_keys`` is given, per distinct security and date in it.
    In that case ``quote`` holds nulls on dates with no price, and ``good`` is null before the first price.
    """
    return scrub_series(build_quote_series(daily_prices, requested_keys))


def build_quote_series(
    daily_prices: DataFrame, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Collect each security's date-ordered ``quotes`` and ``wanted_days`` count for :func:`scrub_prices`."""
    if requested_keys is None:
        security_days_df = daily_prices.repartition("security_id").selectExpr(
            "*", "true AS wanted"
        )
    else:
        security_days_df = (
            union_all([daily_prices, _collect_days_by_security(requested_keys)])
            .repartition("security_id")
            .selectExpr("*", "explode_outer(days) AS wanted_day")
            .groupBy(
                "security_id", expr("coalesce(feed_date, wanted_day) AS feed_date")
            )
            .agg(
                *to_columns(
                    "max(price_total) AS price_total",
                    "max(valid_rows) AS valid_rows",
                    "nullif(count(wanted_day) > 0, false) AS wanted",
                )
            )
        )
    quote_struct = (
        "struct(feed_date AS day, price_total AS total, valid_rows AS count, wanted)"
    )
    aggregations = to_columns(
        f"sort_array(collect_list({quote_struct})) AS quotes",
        "count(wanted) AS wanted_days",
        "count(valid_rows) AS priced_days",
        "max(feed_date) FILTER (WHERE valid_rows IS NOT NULL) AS last_priced_date",
    )
    return gather(security_days_df, "security_id", *aggregations)


def scrub_series(series_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Scrub the output of :func:`build_quote_series`, retaining ``passthrough_columns``; see :func:`scrub_prices`."""
    return (
        series_df.filter("wanted_days > 0")
        .selectExpr(
            "security_id",
            *passthrough_columns,
            f"inline(arrays_zip(quotes, {_last_good_quotes_expr('quotes')})) AS (quote, good)",
        )
        .filter("quote.wanted")
    )


def build_scrubbed_price_report(daily_prices: DataFrame) -> DataFrame:
    """Report each daily price, whether it was accepted, and the last accepted price as of that date."""
    return scrub_prices(daily_prices).selectExpr(
        "quote.day AS feed_date",
        "security_id",
        f"{mean_as_double('quote.total', 'quote.count')} AS raw_price",
        "good.day = quote.day AS accepted",
        f"{mean_as_double('good.total', 'good.count')} AS good_price",
        "good.day AS good_date",
    )


def get_last_good_prices(
    daily_prices: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return the last accepted price per security, with counts of accepted and rejected days.

    The scan keeps no other state, so this row can replace a security's full history. Pass the
    result as ``previous_state`` to process later dates incrementally.
    """
    if previous_state is None:
        return get_last_good_prices_from_series(build_quote_series(daily_prices))
    state_df = get_last_good_prices_from_series(
        build_quote_series(
            daily_prices.unionByName(previous_state.selectExpr(*daily_prices.columns))
        )
    )
    # The scan above accepts the previous good price again, so subtract one to avoid double counting.
    state_df = state_df.unionByName(
        previous_state.withColumn("accepted_days", expr("accepted_days - 1"))
    )
    return state_df.groupBy("security_id").agg(
        *to_columns(
            "max(feed_date) AS feed_date",
            "max_by(price_total, feed_date) AS price_total",
            "max_by(valid_rows, feed_date) AS valid_rows",
            "max(last_priced_date) AS last_priced_date",
            "sum(accepted_days) AS accepted_days",
            "sum(rejected_days) AS rejected_days",
        )
    )


def get_last_good_prices_from_series(series_df: DataFrame) -> DataFrame:
    """Reduce :func:`build_quote_series` output to the last good prices in one fold, keeping no intermediate states."""
    initial_state = f"CAST(NULL AS {entry_type({'total': 'BIGINT', 'count': 'BIGINT', 'accepted': 'BIGINT'})})"
    accepted_state = """named_struct('day', quote.day, 'total', quote.total, 'count', quote.count,
                               'accepted', coalesce(kept.accepted, 0) + 1)"""
    last_good_expr = f"aggregate(quotes, {initial_state}, (kept, quote) -> IF({_is_rejected_quote('quote', 'kept')}, kept, {accepted_state}))"
    return (
        series_df.filter("priced_days > 0")
        .selectExpr("*", f"{last_good_expr} AS good")
        .selectExpr(
            "security_id",
            "good.day AS feed_date",
            "good.total AS price_total",
            "good.count AS valid_rows",
            "last_priced_date",
            "good.accepted AS accepted_days",
            "priced_days - good.accepted AS rejected_days",
        )
    )


def overlay_prices(market_prices: DataFrame) -> DataFrame:
    """Deduplicate to the latest price per security and price date, giving the preferred source priority."""
    is_preferred_source = f"source <=> {text(PREFERRED_PRICE_SOURCE)}"
    latest_expr = "max(struct(feed_date, feed_seq, price, source))"
    return (
        market_prices.filter(
            "security_id IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL"
        )
        .groupBy("security_id", "price_date")
        .agg(
            *to_columns(
                f"{latest_expr} FILTER (WHERE {is_preferred_source}) AS preferred",
                f"{latest_expr} FILTER (WHERE NOT {is_preferred_source}) AS fallback",
            )
        )
        .selectExpr(
            "security_id",
            "price_date",
            "coalesce(preferred, fallback).price AS price",
            "coalesce(preferred, fallback).source AS source",
            "IF(preferred IS NOT NULL, fallback.price, NULL) AS replaced_price",
        )
    )


def _collect_days_by_security(df: DataFrame) -> DataFrame:
    """Collect each security's distinct ``days`` using a bitmask, with one row per ``_DAYS_PER_MASK``-day bucket."""
    offset = f"pmod(unix_date(feed_date), {_DAYS_PER_MASK})"
    bucket_dates = f"sequence(first_day, date_add(first_day, {_DAYS_PER_MASK - 1}))"
    return (
        df.dropna(subset=SECURITY_DAY_KEYS)
        .groupBy("security_id", expr(f"date_sub(feed_date, {offset}) AS first_day"))
        .agg(expr(f"bit_or(shiftleft(1L, {offset})) AS mask"))
        .selectExpr(
            "security_id",
            f"filter({bucket_dates}, (day, place) -> getbit(mask, place) = 1) AS days",
        )
    )


def _last_good_quotes_expr(quotes: str) -> str:
    """Return SQL for the last accepted quote at each position of a date-ordered series."""

    def update_last_good(quote: str, last_good: str) -> str:
        return f"IF({_is_rejected_quote(quote, last_good)}, {last_good}, {quote})"

    return scan_series(quotes, entry_type(_QUOTE_FIELDS), update_last_good)


def _is_rejected_quote(quote: str, last_good: str) -> str:
    is_outlier = mean_exceeds_move_limit(
        f"{quote}.total", f"{quote}.count", f"{last_good}.total", f"{last_good}.count"
    )
    return f"{quote}.count IS NULL OR {is_outlier}"

"""Exchange rates to the base currency."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.dates import date_array_literal
from daybreak.functions.expressions import text, string_literals
from daybreak.operators.calendar import distinct_days
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.policy import BASE_CURRENCY, DEFAULT_CURRENCY, DEFAULT_RATE
from daybreak.sources.schemas import RATE_TYPE
from daybreak.sources.scratch import checkpoint_with_metrics

_IS_DEFAULT_CURRENCY = f"currency = {text(DEFAULT_CURRENCY)}"


class RateTable(NamedTuple):
    """FX lookup table of any size, with one row per ``currency`` and ``rate_date``; see :func:`build_rate_table`.

    ``last_carried`` is the default currency's latest ``rate_date``, as a SQL literal.
    """

    rows: DataFrame
    size_bytes: int
    last_carried: str


def build_rate_table(fx_rates: DataFrame) -> RateTable:
    """Build a lookup of ``rate`` and ``quote_date`` for each currency and date present in the feed.

    Later rows supersede earlier ones. Gaps in the default currency are forward-filled from its latest quote, so
    lookups can use an equi-join. The table is checkpointed and its size estimated for the broadcast decision.
    """
    is_valid_rate = f"to_ccy = {text(BASE_CURRENCY)} AND rate IS NOT NULL"
    window = "OVER (PARTITION BY currency ORDER BY feed_date)"
    daily_rates_df = (
        fx_rates.filter("from_ccy IS NOT NULL")
        .groupBy("feed_date", expr("from_ccy AS currency"))
        .agg(expr(f"max_by(rate, feed_seq) FILTER (WHERE {is_valid_rate}) AS rate"))
        .selectExpr(
            "*", "IF(rate IS NULL, NULL, struct(rate, feed_date AS quote_date)) AS own"
        )
        .selectExpr(
            "*",
            f"IF({_IS_DEFAULT_CURRENCY}, last(own, true) {window}, own) AS quote",
            f"coalesce(IF({_IS_DEFAULT_CURRENCY}, date_sub(lead(feed_date) {window}, 1), NULL), feed_date) AS until",
        )
        .selectExpr(
            "explode(sequence(feed_date, until)) AS rate_date",
            "currency",
            "quote.*",
            "feed_date",
        )
        .selectExpr("* EXCEPT (feed_date)", "rate_date = feed_date AS mentioned")
    )
    rates_df, row_count, last_date = checkpoint_with_metrics(
        daily_rates_df,
        "count(*)",
        f"string(max(IF({_IS_DEFAULT_CURRENCY}, rate_date, NULL)))",
    )
    return RateTable(
        rates_df,
        row_count * NARROW_ROW_BYTES,
        f"DATE'{last_date}'" if last_date else "NULL",
    )


def build_security_lookup(securities_master: DataFrame, *columns: str) -> DataFrame:
    """Build the lookup that lets :func:`resolve_currency` distinguish an unlisted security from a null currency."""
    return securities_master.selectExpr(
        "security_id", "currency", "true AS listed", *columns
    )


def resolve_currency(df: DataFrame) -> DataFrame:
    """Assign the default currency to rows left unmatched by a join to :func:`build_security_lookup`."""
    return df.withColumn(
        "currency", expr(f"IF(listed, currency, {text(DEFAULT_CURRENCY)})")
    )


def with_rate(df: DataFrame, rates: RateTable) -> DataFrame:
    """Add the ``rate`` that applies to each row's ``currency`` and ``feed_date``, and its ``basis``.

    The same-day quote is used if available. Otherwise the default currency falls back to its latest
    earlier quote, then to the default rate, and any other currency uses a rate of 1.
    """
    keyed_df = df.selectExpr(
        "*",
        f"IF({_IS_DEFAULT_CURRENCY}, least(feed_date, {rates.last_carried}), feed_date) AS rate_date",
    )
    return lookup_join(
        keyed_df, rates.rows, ["rate_date", "currency"], table_bytes=rates.size_bytes
    ).selectExpr(
        *df.columns,
        f"coalesce(rate, CAST(IF({_IS_DEFAULT_CURRENCY}, {DEFAULT_RATE}, 1) AS {RATE_TYPE})) AS rate",
        """CASE WHEN quote_date = feed_date THEN 'SAME_DAY'
                WHEN quote_date IS NOT NULL THEN 'CARRIED'
                ELSE 'DEFAULT' END AS basis""",
    )


def with_security_rate(
    df: DataFrame, securities_master: DataFrame, rates: RateTable
) -> DataFrame:
    """Add the ``currency`` of each row's security and its ``rate`` on the row's ``feed_date``."""
    return with_rate(
        resolve_currency(
            lookup_join(df, build_security_lookup(securities_master), ["security_id"])
        ),
        rates,
    )


def get_effective_rates(
    fx_rates: DataFrame, internal_positions: DataFrame, securities_master: DataFrame
) -> DataFrame:
    """Return the valuation rate for every currency in the securities master, on every date with data."""
    days = distinct_days(
        fx_rates.select("feed_date").union(internal_positions.select("feed_date"))
    )
    required_currencies_df = fx_rates.sparkSession.sql(
        f"SELECT explode(array({string_literals([BASE_CURRENCY, DEFAULT_CURRENCY])}))"
    )
    currencies_df = (
        securities_master.select("currency")
        .dropna()
        .union(required_currencies_df)
        .distinct()
    )
    currency_dates_df = currencies_df.selectExpr(
        f"explode({date_array_literal(days)}) AS feed_date", "currency"
    )
    return with_rate(currency_dates_df, build_rate_table(fx_rates))

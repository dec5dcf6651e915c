"""The dependency graph between the input tables and the derived results."""

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from daybreak.errors import RefusedError
from daybreak.functions.dates import business_day_before, day_literal, is_in_days
from daybreak.operators import (
    breaks,
    cash,
    evidence,
    fx,
    holdings,
    prices,
    quality,
    resolutions,
    triage,
    valuation,
)
from daybreak.operators.calendar import distinct_days
from daybreak.operators.frames import union_all
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.plans import tables
from daybreak.session import run_in_parallel
from daybreak.sources.schemas import FEED_SCHEMAS
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store, Table
from daybreak.sources.tables import read_table


@dataclass(frozen=True)
class Results:
    """The four result tables that every report is built from."""

    quality: DataFrame
    exceptions: DataFrame
    nav: DataFrame
    holdings: DataFrame

    @classmethod
    def stored(cls, store: Store, days: Iterable[date] | None = None) -> "Results":
        """Read the result tables from ``store``, optionally filtered to ``days``."""
        result_tables = (tables.QUALITY, tables.EXCEPTIONS, tables.NAV, tables.HOLDINGS)
        return cls(
            *run_in_parallel(
                store.spark,
                [partial(store.read, table, days) for table in result_tables],
            )
        )


def _whole(name: str) -> property:
    return property(lambda book: book.table(name), doc=f"The whole {name} table.")


def _feed_property(name: str) -> property:
    return property(
        lambda book: book.feed(name), doc=f"This book's days of the {name} feed."
    )


class Book:
    """The input tables and derived DataFrames for all days. Each DataFrame is built at most once."""

    is_whole = True

    securities_master = _whole("securities_master")
    pools = _whole("pools")
    client_master = _whole("client_master")
    client_allocations = _whole("client_allocations")
    fx_rates = _whole("fx_rates")
    break_analyses = _whole("break_analyses")
    market_prices = _feed_property("market_prices")
    internal_positions = _feed_property("internal_positions")
    custodian_positions = _feed_property("custodian_positions")
    trades = _feed_property("trades")
    cash_ledger = _feed_property("cash_ledger")

    def __init__(
        self,
        spark: SparkSession,
        table_reader: Callable[[str], DataFrame],
        find_days: Callable[[], list[date]],
    ):
        self.spark = spark
        self.table = cache(table_reader)
        self._find_days = cache(find_days)
        self._reduce_rates = cache(lambda: fx.build_rate_table(self.fx_rates))
        self._gather_quotes = cache(
            lambda: valuation.collect_quotes(
                self.internal_positions, self.price_history, self.securities_master
            )
        )
        self._days_lock = threading.Lock()
        self._rates_lock = threading.Lock()
        self._quotes_lock = threading.Lock()

    @staticmethod
    def open(spark: SparkSession, data_dir: str) -> "Book":
        """Create a book from the tables in ``data_dir``."""
        table_reader = cache(partial(read_table, spark, data_dir))
        return Book(
            spark,
            table_reader,
            lambda: distinct_days(table_reader("internal_positions")),
        )

    @staticmethod
    def loaded(store: Store) -> "Book":
        """Create a book from the input tables loaded into ``store``."""
        find_days = partial(store.days_with_rows, tables.INPUTS["internal_positions"])
        return Book(
            store.spark, lambda name: store.read(tables.INPUTS[name]), find_days
        )

    @property
    def days(self) -> list[date]:
        """The run days (days with an internal positions delivery), in ascending order."""
        with self._days_lock:
            return self._find_days()

    @property
    def rates(self) -> fx.RateTable:
        """The FX rate table, built once and shared by concurrent steps."""
        with self._rates_lock:
            return self._reduce_rates()

    @property
    def quotes(self) -> valuation.Quotes:
        """The price series, built once for both the valuation and the carry-forward state."""
        with self._quotes_lock:
            return self._gather_quotes()

    def require_run_day(self, day: date) -> date:
        """Return ``day``, or raise ``RefusedError`` if it is not a run day."""
        if day not in self.days:
            raise RefusedError(
                f"{day} is not a run day: the internal book was not delivered for it"
            )
        return day

    def feed(self, name: str) -> DataFrame:
        """Return the feed rows in scope for this book."""
        return self.table(name)

    def feed_with_prior_days(self, name: str) -> DataFrame:
        """Return :meth:`feed` plus the prior business days' rows, for day-over-day comparisons."""
        return self.table(name)

    def feeds(self, names: Iterable[str] = FEED_SCHEMAS) -> dict[str, DataFrame]:
        """Return :meth:`feed` for each of ``names``, keyed by name."""
        return {name: self.feed(name) for name in names}

    @cached_property
    def price_history(self) -> DataFrame:
        """The daily price history needed for price scrubbing."""
        return prices.aggregate_daily_prices(self.table("market_prices"))

    @cached_property
    def trade_history(self) -> DataFrame:
        """The trade reports that may be evidence for a break."""
        return self.table("trades")

    @cached_property
    def prior_nav(self) -> DataFrame | None:
        """The NAV for prior business days outside this book, if any."""
        return None

    @cached_property
    def quality(self) -> DataFrame:
        """The results of the seven data quality checks for each run day."""
        feeds = {
            **self.feeds(),
            "market_prices": self.feed_with_prior_days("market_prices"),
        }
        return quality.run_quality_checks(
            feeds, self.securities_master, self.pools, self.days
        )

    @cached_property
    def quantity_breaks(self) -> DataFrame:
        """The position breaks, before their market value impact is computed."""
        return breaks.quantity_breaks(self.internal_positions, self.custodian_positions)

    @cached_property
    def breaks(self) -> DataFrame:
        """The position breaks with their impact and severity."""
        quantity_breaks, rates = run_in_parallel(
            self.spark, [lambda: self.quantity_breaks, lambda: self.rates]
        )
        return breaks.compute_break_impact(
            quantity_breaks,
            self.internal_positions,
            self.market_prices,
            self.securities_master,
            rates,
        )

    @cached_property
    def exceptions(self) -> DataFrame:
        """The breaks as new rows of the exception table."""
        return triage.with_empty_triage(breaks.create_exceptions(self.breaks))

    def exceptions_for(self, store: Store) -> DataFrame:
        """Return :attr:`exceptions` with the resolutions in ``store`` applied, so resolved ones are not reopened."""
        if not store.has(tables.RESOLUTIONS):
            return self.exceptions
        return resolutions.apply_resolutions(
            self.exceptions,
            store.read(tables.RESOLUTIONS, None if self.is_whole else self.days),
        )

    def with_evidence(
        self,
        exceptions: DataFrame,
        trade_columns: Sequence[str] = evidence.TRADE_DETAIL_COLUMNS,
        exception_count: int | None = None,
    ) -> DataFrame:
        """Add evidence to ``exceptions``. If ``exception_count`` is given, prefilter the sources to affected securities."""
        sources = [self.trade_history, self.feed_with_prior_days("market_prices")]
        if exception_count is not None:
            security_ids = exceptions.select("security_id")
            estimated_bytes = exception_count * NARROW_ROW_BYTES
            sources = [
                lookup_join(
                    df,
                    security_ids,
                    ["security_id"],
                    "left_semi",
                    table_bytes=estimated_bytes,
                )
                for df in sources
            ]
        return evidence.with_evidence(
            exceptions, *sources, self.rates, self.securities_master, trade_columns
        )

    def triage(
        self, exceptions: DataFrame, exception_count: int | None = None
    ) -> DataFrame:
        """Apply rule-based triage to ``exceptions``."""
        return triage.apply_rules(
            self.with_evidence(exceptions, ["status"], exception_count)
        ).selectExpr(*exceptions.columns)

    @cached_property
    def valued_positions(self) -> DataFrame:
        """The internal positions with a price and an FX rate on every row."""
        quotes, rates = run_in_parallel(
            self.spark, [lambda: self.quotes, lambda: self.rates]
        )
        return valuation.value_positions(
            self.internal_positions, valuation.compute_marks(quotes), rates
        )

    @cached_property
    def pool_values(self) -> DataFrame:
        """The NAV without units or unit prices, for jobs that do not need client allocations."""
        valued_positions, days = run_in_parallel(
            self.spark, [lambda: self.valued_positions, lambda: self.days]
        )
        return valuation.compute_nav(
            valued_positions, self.cash_ledger, self.pools, days, self.prior_nav
        )

    @cached_property
    def nav(self) -> DataFrame:
        """The rows of the NAV table."""
        return valuation.with_unit_prices(self.pool_values, self.client_allocations)

    def holdings(self, nav: DataFrame, days: list[date] | None = None) -> DataFrame:
        """Value client holdings at ``nav`` for ``days``, defaulting to all of this book's days."""
        return holdings.compute_client_holdings(
            self.client_allocations, nav, self.days if days is None else days
        )

    @cached_property
    def trade_proceeds(self) -> DataFrame:
        """The cash proceeds of each settled trade."""
        return cash.trade_proceeds(self.trades, self.securities_master, self.rates)

    @cached_property
    def cash_checks(self) -> DataFrame:
        """The cash reconciliation results."""
        return cash.reconcile_cash(
            self.feed_with_prior_days("cash_ledger"), self.trade_proceeds
        )

    def compute(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build and checkpoint several DataFrames in parallel, for jobs that read them repeatedly."""
        return run_in_parallel(
            self.spark, [lambda build=build: checkpoint(build()) for build in builders]
        )

    def results(self) -> Results:
        """Compute the four result tables without publishing them."""
        check_results, exceptions, nav = self.compute(
            lambda: self.quality, lambda: self.triage(self.exceptions), lambda: self.nav
        )
        return Results(check_results, exceptions, nav, self.holdings(nav))


class BookPeriod(Book):
    """A full book filtered to a subset of days. Only prices, recent trades and fee accrual need earlier history.

    NAVs already in ``store`` are read instead of recomputed.
    """

    is_whole = False

    def __init__(self, whole: Book, days: Iterable[date], store: Store | None = None):
        days = sorted(days)
        super().__init__(whole.spark, whole.table, lambda: days)
        self._whole, self._store = whole, store
        self._valued = store.days(tables.NAV) if store else set()
        self._prior_days = set(map(business_day_before, days)).difference(days)
        self._so_far = f"feed_date <= {day_literal(max(days, default=None))}"

    def feed(self, name: str) -> DataFrame:
        return self.table(name).filter(is_in_days("feed_date", self.days))

    def feed_with_prior_days(self, name: str) -> DataFrame:
        return self.table(name).filter(
            is_in_days("feed_date", [*self.days, *self._prior_days])
        )

    @cached_property
    def price_history(self) -> DataFrame:
        return prices.aggregate_daily_prices(
            self.table("market_prices").filter(self._so_far)
        )

    @cached_property
    def trade_history(self) -> DataFrame:
        return self.table("trades").filter(self._so_far)

    @cached_property
    def prior_nav(self) -> DataFrame | None:
        prior_days = self._prior_days.intersection(self._whole.days)
        days_without_nav, days_to_compute = set(self._whole.days) - self._valued, set()
        pending_days = prior_days & days_without_nav
        while pending_days:
            days_to_compute |= pending_days
            pending_days = days_without_nav.intersection(
                map(business_day_before, pending_days)
            )
        nav_dfs = [
            BookPeriod(self._whole, days, self._store).nav
            for days in (days_to_compute, prior_days - days_to_compute)
            if days
        ]
        return (
            checkpoint(union_all(nav_dfs).filter(is_in_days("nav_date", prior_days)))
            if nav_dfs
            else None
        )

    @cached_property
    def pool_values(self) -> DataFrame:
        return self.nav if self._is_valued() else super().pool_values

    @cached_property
    def nav(self) -> DataFrame:
        return (
            self._store.read(tables.NAV, self.days)
            if self._is_valued()
            else super().nav
        )

    def _is_valued(self) -> bool:
        return bool(self.days) and self._valued.issuperset(self.days)


class IncrementalBook(Book):
    """A store-backed book that processes a subset of days at a cost independent of the history length.

    Feeds are read for these days only. Earlier prices and trades come from the state carried forward
    by a previous run, and earlier NAVs from the NAV table.
    """

    is_whole = False

    def __init__(self, store: Store, days: Iterable[date]):
        days = sorted(days)
        super().__init__(store.spark, Book.loaded(store).table, lambda: days)
        self.store = store
        self._read_days = cache(
            lambda name, *feed_days: store.read(tables.INPUTS[name], feed_days)
        )
        self._prior_days = set(map(business_day_before, days)).difference(days)
        prior_state_days = (
            day for day in store.days(tables.CARRIED_PRICES) if days and day < days[0]
        )
        self._carried_through = max(prior_state_days, default=None)

    def feed(self, name: str) -> DataFrame:
        return self._read_days(name, *self.days)

    def feed_with_prior_days(self, name: str) -> DataFrame:
        return self._read_days(name, *self.days, *self._prior_days)

    @cached_property
    def quantity_breaks(self) -> DataFrame:
        """The position breaks, matched without a shuffle if the tables are bucketed. The result is checkpointed."""
        with (
            self.store.read_in_buckets(
                tables.INPUTS["internal_positions"], self.days
            ) as internal,
            self.store.read_in_buckets(
                tables.INPUTS["custodian_positions"], self.days
            ) as custodian,
        ):
            return breaks.quantity_breaks(internal, custodian)

    @cached_property
    def price_history(self) -> DataFrame:
        return self._with_carried(
            prices.aggregate_daily_prices(self._since_carried("market_prices")),
            tables.CARRIED_PRICES,
        )

    @cached_property
    def trade_history(self) -> DataFrame:
        return self._with_carried(self._since_carried("trades"), tables.CARRIED_TRADES)

    @cached_property
    def prior_nav(self) -> DataFrame | None:
        days = self._prior_days & self.store.days(tables.NAV)
        return self.store.read(tables.NAV, days) if days else None

    def _since_carried(self, name: str) -> DataFrame:
        """Read the feed rows dated after the carry-forward state, if any, through this book's last day."""
        if self._carried_through is None:
            return self.table(name).filter(
                f"feed_date <= {day_literal(max(self.days, default=None))}"
            )
        day_ordinals = range(
            self._carried_through.toordinal() + 1, self.days[-1].toordinal() + 1
        )
        return self._read_days(name, *map(date.fromordinal, day_ordinals))

    def _with_carried(self, df: DataFrame, state_table: Table) -> DataFrame:
        if self._carried_through is None:
            return df
        return df.unionByName(
            self.store.read(state_table, [self._carried_through]).selectExpr(
                *df.columns
            )
        )

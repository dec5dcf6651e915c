"""SQL jobs whose queries access the store only by table name."""

from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybreak import policy
from daybreak.functions.expressions import to_columns, text
from daybreak.operators.deliveries import Inbox
from daybreak.operators.frames import cast_amounts_to_double, union_all
from daybreak.operators.joins import fits_broadcast
from daybreak.operators.measures import BLANK_MEMBER
from daybreak.plans.book import Book
from daybreak.plans.controls.jobs import FEED_CONTROLS, RESULT_CONTROLS
from daybreak.plans.intake import loading
from daybreak.plans.reporting.exports import EXPORT_CONTROLS
from daybreak.plans.runs import daily
from daybreak.plans.warehouse.catalog import TABLES_BY_NAME, Catalog
from daybreak.session import run_in_parallel
from daybreak.sources.tables import read_table

# The star view's projection of each dimension, keyed by the alias used in its broadcast hint.
_STAR_DIMENSIONS = {
    "pools": "SELECT pool_id, asset_class FROM dim_pool",
    "clients": "SELECT client_id, client_type FROM dim_client",
    "securities": "SELECT security_id, asset_class FROM dim_security",
}


def query_store_sql(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load deliveries, run all days, and return before/after row counts and final control totals by table and date.

    The same query runs against the same views before and after, with no explicit refresh in between.
    """
    store = loading.open_store(spark, data_dir, store_dir)
    catalog = Catalog(spark, store.root)
    counts_before = compute_control_totals(catalog).selectExpr(
        "table_name", "row_date", "row_count AS rows_before"
    )
    daily.load(store, Inbox(read_table(spark, data_dir, "feed_lines")))
    days = Book.loaded(store).days
    daily.run_days(store, days, daily.daily_phases(packs=False))
    loading.refresh_calendar(store, days)
    aggregations = to_columns(
        "coalesce(sum(rows_before), 0) AS rows_before",
        "coalesce(sum(row_count), 0) AS rows_after",
        "coalesce(sum(control_total), 0) AS control_total",
    )
    return (
        union_all([counts_before, compute_control_totals(catalog)])
        .groupBy("table_name", "row_date")
        .agg(*aggregations)
    )


def stored_star_view(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Query the store for the BI measures by day, pool class, client type and security class.

    Incomplete days are run first. Only partitions in the requested date range are read, and manually resolved
    breaks are not counted as open.
    """
    store = loading.open_store(spark, data_dir, store_dir)
    daily.resume(store, daily.daily_phases(packs=False))
    parameters = {"first_day": first_day, "last_day": last_day, "blank": BLANK_MEMBER}
    catalog = Catalog(spark, store.root)
    return cast_amounts_to_double(
        catalog.sql(_build_star_view_sql(spark, catalog), parameters)
    )


def run_standing_controls(catalog: Catalog) -> dict[str, DataFrame]:
    """Run the seven standing controls from a SQL script that analysts can copy and adapt. Return results by name."""
    parameters = {
        "tolerance": policy.QUANTITY_TOLERANCE,
        "base_currency": policy.BASE_CURRENCY,
        "default_rate": policy.DEFAULT_RATE,
        "high_impact": policy.HIGH_IMPACT,
        "medium_impact": policy.MEDIUM_IMPACT,
    }
    results = catalog.script(read_sql_file("standing_controls"), parameters)
    return dict(zip([*FEED_CONTROLS, *RESULT_CONTROLS], results, strict=True))


def compute_control_totals(catalog: Catalog) -> DataFrame:
    """Compute ``row_count`` and ``control_total`` per feed, master and result table, by ``row_date`` where available."""
    control_columns = loading.CONTROL_TOTAL_COLUMNS | {
        "client_allocations": "units_held"
    }
    date_columns = {
        name: table.day_column or "NULL" for name, table in TABLES_BY_NAME.items()
    } | {"dim_date": "calendar_date"}
    queries = (
        f"""SELECT {text(name)} AS table_name, row_date, count(*) AS row_count,
                   CAST(coalesce(sum({control_column}), 0) AS DOUBLE) AS control_total
            FROM (SELECT *, CAST({date_columns[name]} AS DATE) AS row_date FROM {name}) GROUP BY row_date"""
        for name, table in TABLES_BY_NAME.items()
        if (
            control_column := EXPORT_CONTROLS.get(name)
            or control_columns.get(table.name)
        )
    )
    return catalog.sql(" UNION ALL ".join(queries))


def read_sql_file(name: str) -> str:
    """Read a Spark SQL file from this module's directory."""
    return Path(__file__).with_name(f"{name}.spark.sql").read_text(encoding="utf-8")


def _build_star_view_sql(spark: SparkSession, catalog: Catalog) -> str:
    """Build the star view query, keeping broadcast hints only for dimensions whose measured size is small enough."""
    query = read_sql_file("star_view")
    broadcast_flags = run_in_parallel(
        spark,
        [
            partial(fits_broadcast, catalog.sql(dim_query))
            for dim_query in _STAR_DIMENSIONS.values()
        ],
    )
    for name, can_broadcast in zip(_STAR_DIMENSIONS, broadcast_flags):
        if not can_broadcast:
            query = query.replace(f"/*+ BROADCAST({name}) */", "")
    return query

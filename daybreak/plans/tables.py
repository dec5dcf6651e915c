"""Definitions of the tables that jobs persist in the store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from daybreak.functions.money import MONEY_TYPE
from daybreak.sources.schemas import (
    FEED_SCHEMAS,
    MASTER_SCHEMAS,
    QUANTITY_TYPE,
    get_schema_ddl,
)
from daybreak.sources.store import StoreReader, Table

# Loaded inputs.
INPUTS = {name: Table(name) for name in MASTER_SCHEMAS} | {
    name: Table(name, "feed_date") for name in FEED_SCHEMAS
}
QUARANTINE = Table("quarantine")
FEED_VERDICTS = Table("feed_verdicts", "feed_date")
MASTER_VERDICTS = Table("master_verdicts")
LOAD_RECEIPTS = Table("load_receipts", "feed_date")
DATE_DIMENSION = Table("date_dimension")
CURRENT_TRADES = Table("current_trades", "first_month")

# Results of the daily run.
QUALITY = Table("quality_results", "run_date")
EXCEPTIONS = Table("exceptions", "run_date")
NAV = Table("nav", "nav_date")
HOLDINGS = Table("client_holdings", "holding_date")
EVIDENCE = Table("break_evidence", "run_date", "json")
CASH_BREAK_TRADES = Table("cash_break_trades", "feed_date")
ASSISTANT_CALLS = Table("assistant_calls", "run_date")
MODEL_ACCURACY = Table("root_cause_model_accuracy")

# Manual resolutions. Reruns never modify a recorded resolution.
RESOLUTIONS = Table("resolutions", "run_date")
REJECTED_RESOLUTIONS = Table("rejected_resolutions")
MISSED_DEADLINES = Table("missed_deadlines", "run_date", "csv")

# Carry-forward state: the subset of price and trade history, up to a given date, that later runs need.
CARRIED_PRICES = Table("carried_prices", "carried_through")
CARRIED_TRADES = Table("carried_trades", "carried_through")

# The status document is a day's completion marker.
STATUS = Table("status", "run_date", "json", fixed_path=True)
RUN_LOG = Table("run_log")
STEP_LOG = Table("step_log")
ESCALATIONS = Table("escalations", format="csv", fixed_path=True)
CHECK_ALERTS = Table("check_alerts", format="csv", fixed_path=True)
FAILED_STEPS = Table("failed_steps", format="csv", fixed_path=True)

WEEKLY_ROLLUPS = Table("rollups/weekly", "week_end", "csv")
MONTHLY_ROLLUPS = Table("rollups/monthly", "month_start", "csv")
EXCEPTION_EXPORT = Table("exception_export", format="csv")
EXPORT_LOG = Table("export_log", format="csv", fixed_path=True)

# The BI model: five fact tables and four dimensions, keyed by the names used in exports and SQL.
BI_MODEL = {
    "fact_nav": NAV,
    "fact_client_holding": HOLDINGS,
    "recon_exception": EXCEPTIONS,
    "dq_result": QUALITY,
    "fact_trade": INPUTS["trades"],
    "dim_pool": INPUTS["pools"],
    "dim_client": INPUTS["client_master"],
    "dim_security": INPUTS["securities_master"],
    "dim_date": DATE_DIMENSION,
}

_BREAK_DDL = f"""run_date DATE, pool_id STRING, security_id STRING, break_type STRING,
    internal_qty {QUANTITY_TYPE}, custodian_qty {QUANTITY_TYPE}"""
_TRIAGE_DDL = """root_cause STRING, owner_team STRING, priority STRING, resolution_note STRING,
    mode STRING, analysis_id BIGINT, rule_root_cause STRING"""

# Schemas for tables that may be read before any job has written them.
SCHEMAS = {table: get_schema_ddl(name) for name, table in INPUTS.items()} | {
    LOAD_RECEIPTS: "feed STRING, feed_date DATE, delivery INT, row_count BIGINT",
    DATE_DIMENSION: """date_id INT, calendar_date DATE, year INT, month INT, day INT, is_business_day INT,
        prior_business_day DATE""",
    QUALITY: """run_date DATE, check_name STRING, severity STRING, records_checked BIGINT, records_failed BIGINT,
        pass_rate DECIMAL(5,4), detail STRING""",
    EXCEPTIONS: f"""break_id STRING, {_BREAK_DDL}, qty_diff DECIMAL(20,4), mv_impact_cad {MONEY_TYPE}, severity STRING,
        status STRING, {_TRIAGE_DDL}""",
    RESOLUTIONS: f"""break_id STRING, resolved_by STRING, resolved_at TIMESTAMP_NTZ, note STRING, ticket BIGINT,
        {_BREAK_DDL}, {_TRIAGE_DDL}""",
    NAV: f"""nav_date DATE, pool_id STRING, gross_asset_value_cad {MONEY_TYPE}, liabilities_cad {MONEY_TYPE}, nav_cad {MONEY_TYPE},
        units_outstanding DECIMAL(29,4), unit_price DECIMAL(34,6)""",
    HOLDINGS: f"holding_date DATE, client_id STRING, pool_id STRING, units_held {QUANTITY_TYPE}, holding_value_cad {MONEY_TYPE}",
}


def read_or_empty(
    store: StoreReader, table: Table, days: Collection[date] | None = None
) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, or return an empty DataFrame with its schema if it was never written."""
    if store.has(table):
        return store.read(table, days)
    return store.spark.read.schema(SCHEMAS[table]).parquet().select("*")

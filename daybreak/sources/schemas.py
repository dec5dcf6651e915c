"""Schemas and keys of the input tables."""

QUANTITY_TYPE = "DECIMAL(19,4)"
PRICE_TYPE = "DECIMAL(10,4)"
RATE_TYPE = "DECIMAL(7,6)"
CASH_TYPE = "DECIMAL(18,2)"

# Master tables, fully overwritten when a new version is delivered.
MASTER_SCHEMAS = {
    "securities_master": {
        "security_id": "STRING",
        "isin": "STRING",
        "ticker": "STRING",
        "name": "STRING",
        "asset_class": "STRING",
        "pool_id": "STRING",
        "currency": "STRING",
        "country": "STRING",
    },
    "pools": {
        "pool_id": "STRING",
        "pool_name": "STRING",
        "asset_class": "STRING",
        "base_currency": "STRING",
        "mgmt_fee_bps": "INT",
        "inception_date": "DATE",
    },
    "client_master": {
        "client_id": "STRING",
        "client_name": "STRING",
        "client_type": "STRING",
    },
    "client_allocations": {
        "client_id": "STRING",
        "pool_id": "STRING",
        "units_held": QUANTITY_TYPE,
        "as_of_date": "DATE",
    },
}

MASTER_KEYS = {
    "securities_master": ["security_id"],
    "pools": ["pool_id"],
    "client_master": ["client_id"],
    "client_allocations": ["client_id", "pool_id"],
}

# Source schemas of the daily feeds.
FEED_SCHEMAS = {
    "market_prices": {
        "security_id": "STRING",
        "price_date": "DATE",
        "price": PRICE_TYPE,
        "currency": "STRING",
        "price_timestamp": "TIMESTAMP_NTZ",
        "source": "STRING",
    },
    "fx_rates": {
        "from_ccy": "STRING",
        "to_ccy": "STRING",
        "rate": RATE_TYPE,
        "rate_date": "DATE",
    },
    "internal_positions": {
        "pool_id": "STRING",
        "security_id": "STRING",
        "quantity": QUANTITY_TYPE,
        "cost_basis_local": PRICE_TYPE,
        "position_date": "DATE",
    },
    "custodian_positions": {
        "pool_id": "STRING",
        "security_id": "STRING",
        "quantity": QUANTITY_TYPE,
        "position_date": "DATE",
    },
    "trades": {
        "trade_id": "STRING",
        "trade_date": "DATE",
        "pool_id": "STRING",
        "security_id": "STRING",
        "side": "STRING",
        "quantity": QUANTITY_TYPE,
        "price": PRICE_TYPE,
        "settlement_date": "DATE",
        "status": "STRING",
    },
    "cash_ledger": {
        "pool_id": "STRING",
        "cash_date": "DATE",
        "opening_cash": CASH_TYPE,
        "subscriptions": CASH_TYPE,
        "redemptions": CASH_TYPE,
        "trade_settlement": CASH_TYPE,
        "fees": CASH_TYPE,
        "closing_cash": CASH_TYPE,
    },
}

# Metadata columns prepended to each feed at ingestion. Within a day, a higher feed_seq means a later arrival.
LANDING_COLUMNS = {"feed_seq": "BIGINT", "feed_date": "DATE"}

TABLE_SCHEMAS = {
    **MASTER_SCHEMAS,
    **{feed: {**LANDING_COLUMNS, **columns} for feed, columns in FEED_SCHEMAS.items()},
    "feed_lines": {
        "line_id": "BIGINT",
        "folder": "STRING",
        "delivery": "INT",
        "file_name": "STRING",
        "piece": "INT",
        "line_text": "STRING",
    },
    "break_analyses": {
        "analysis_id": "BIGINT",
        "received_at": "TIMESTAMP_NTZ",
        "run_date": "DATE",
        "pool_id": "STRING",
        "security_id": "STRING",
        "response": "STRING",
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )

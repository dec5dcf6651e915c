"""Helpers for building small input tables and writing them to a data directory. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_SCHEMAS, TABLE_SCHEMAS
from daybreak.sources.tables import table_path

MON, TUE, WED, THU, FRI, SAT, SUN, NEXT_MON, NEXT_TUE = (
    date(2026, 1, day) for day in range(5, 14)
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_SEQUENCE_COLUMNS = ("feed_seq", "line_id", "analysis_id")


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to the table's schema. Missing values are null, but sequence columns auto-increment."""
    columns = {}
    for name, data_type in TABLE_SCHEMAS[table].items():
        values = [
            row.get(name, row_number if name in _SEQUENCE_COLUMNS else None)
            for row_number, row in enumerate(rows, 1)
        ]
        if data_type in _ARROW_TYPES:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            precision, scale = map(
                int, data_type.removeprefix("DECIMAL(").removesuffix(")").split(",")
            )
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(decimals, pa.decimal128(precision, scale))
    return pa.table(columns)


def write_data(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.pop(table, [])), table_path(folder, table)
        )
    assert not tables
    return str(folder)


def read_data(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(table_path(data_dir, table)).to_pylist()
        for table in TABLE_SCHEMAS
    }


def make_position(day, pool, security, quantity, cost=None) -> dict:
    return {
        "feed_date": day,
        "pool_id": pool,
        "security_id": security,
        "quantity": quantity,
        "cost_basis_local": cost,
    }


def price(day, security, amount, **overrides) -> dict:
    timestamp = datetime(day.year, day.month, day.day, 16)
    return {
        "feed_date": day,
        "security_id": security,
        "price_date": day,
        "price": amount,
        "price_timestamp": timestamp,
        **overrides,
    }


def rate(day, currency, amount, to="CAD") -> dict:
    return {"feed_date": day, "from_ccy": currency, "to_ccy": to, "rate": amount}


def make_trade(
    day, pool, security, side, quantity, unit_price, status="SETTLED", **overrides
) -> dict:
    terms = {"side": side, "quantity": quantity, "price": unit_price, "status": status}
    return {
        "feed_date": day,
        "pool_id": pool,
        "security_id": security,
        **terms,
        **overrides,
    }


def make_cash_balance(day, pool, opening, closing, **overrides) -> dict:
    movements = dict.fromkeys(
        ("subscriptions", "redemptions", "trade_settlement", "fees"), 0
    )
    return {
        "feed_date": day,
        "pool_id": pool,
        "opening_cash": opening,
        "closing_cash": closing,
        **movements,
        **overrides,
    }


def make_security(security_id, currency="CAD", **overrides) -> dict:
    return {"security_id": security_id, "currency": currency, **overrides}


def make_pool(pool_id, fee_bps=0, **overrides) -> dict:
    return {"pool_id": pool_id, "mgmt_fee_bps": fee_bps, **overrides}


def make_file_lines(
    folder: str, delivery: int, file_name: str, *lines: str | None, piece: int = 1
) -> list[dict]:
    return [
        {
            "folder": folder,
            "delivery": delivery,
            "file_name": file_name,
            "piece": piece,
            "line_text": line,
        }
        for line in lines
    ]


def make_complete_delivery(
    folder: str, delivery: int, **files: list[str | None]
) -> list[dict]:
    """Build the lines of a delivery with all required files. Omitted files contain only a header."""
    headers = {
        table: [",".join(columns)]
        for table, columns in (
            MASTER_SCHEMAS if folder == "reference" else FEED_SCHEMAS
        ).items()
    }
    return [
        line
        for table, lines in (headers | files).items()
        for line in make_file_lines(folder, delivery, f"{table}.csv", *lines)
    ]

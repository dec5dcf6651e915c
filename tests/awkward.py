"""Generate a small random dataset with frequent edge cases. All test data is synthetic.

Values are sampled from short lists to produce duplicate keys, price moves of exactly 25%, means with
repeating decimals and half-cent amounts. Internal positions arrive on weekends and skip business days,
and the other feeds' dates are sampled independently.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from daybreak.policy import OWNER_TEAMS, PRIORITIES, ROOT_CAUSES
from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_KEYS, MASTER_SCHEMAS
from tests.building import make_file_lines

DAYS = [date(2025, 12, 24) + timedelta(offset) for offset in range(16)]
POOLS = ["P1", "P1", "P2", "P3", "p1", "", "Pé", "P\U0001f600", "P\uffee"]
SECURITIES = ["S1", "S1", "S2", "S3", "S4", "S1 ", "s1", "", "S9"]
CLIENTS = ["C1", "C2", "C3", "C4", "c1"]
NAMES = [
    'Fund "A", Inc.',
    " padded ",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash",
    "",
    "연금 \U0001f600",
    "#1",
    "NaN",
]
CURRENCIES = ["CAD", "CAD", "USD", "USD", "EUR", "usd", ""]
CLASSES = ["EQUITY", "FIXED_INCOME", "(blank)"]
QUANTITIES = [
    "0",
    "1",
    "1.01",
    "1.0101",
    "3",
    "-3",
    "0.5",
    "100",
    "100",
    "12500",
    "99999.9996",
    "7777777.7777",
]
PRICES = [
    "8",
    "8",
    "10",
    "10",
    "12.5",
    "12.5001",
    "7.5",
    "10.0001",
    "10.005",
    "9.9999",
    "0",
    "-4",
    "100",
]
AMOUNTS = [
    "0",
    "0",
    "0.04",
    "0.05",
    "1",
    "-1",
    "100",
    "100",
    "1825",
    "-36500.5",
    "250000",
]

CHOICES = {
    "pool_id": POOLS,
    "security_id": SECURITIES,
    "client_id": CLIENTS,
    "isin": ["ZZ1"],
    "ticker": ["A.TO", "A.to", "A.TO ", "B", ".TO"],
    "name": NAMES,
    "pool_name": NAMES,
    "client_name": NAMES,
    "asset_class": CLASSES,
    "client_type": ["PENSION", "RESERVE"],
    "currency": CURRENCIES,
    "base_currency": ["CAD"],
    "from_ccy": CURRENCIES,
    "to_ccy": ["CAD", "CAD", "CAD", "USD"],
    "country": ["CA", "US"],
    "mgmt_fee_bps": [0, 10, 30, 100, 9000, -25],
    "source": ["VENDOR", "MODEL", "vendor"],
    "trade_id": [f"T{number}" for number in range(40)],
    "side": ["BUY", "BUY", "SELL", "buy"],
    "status": ["SETTLED"] * 7 + ["PENDING", "FAILED", "pending"],
    "quantity": QUANTITIES,
    "units_held": QUANTITIES,
    "price": PRICES,
    "cost_basis_local": PRICES,
    "rate": ["1.25", "1.5", "0.999999", "1.333333"],
    **dict.fromkeys(
        (
            "opening_cash",
            "subscriptions",
            "redemptions",
            "trade_settlement",
            "fees",
            "closing_cash",
        ),
        AMOUNTS,
    ),
}
ROWS_PER_DAY = {
    "market_prices": 14,
    "fx_rates": 3,
    "internal_positions": 25,
    "custodian_positions": 25,
    "trades": 18,
    "cash_ledger": 9,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _generate_masters(rng)
    for feed in FEED_SCHEMAS:
        days = DAYS[1:-2] if feed == "internal_positions" else DAYS
        rows = [
            {"feed_date": day, **row}
            for day in days
            if rng.random() < 0.85
            for row in _generate_daily_rows(rng, feed, day)
        ]
        tables[feed] = rng.sample(rows, len(rows))
    tables["break_analyses"] = [_generate_analysis(rng) for _ in range(400)]
    tables["feed_lines"] = _generate_deliveries(rng)
    return tables


def _generate_row(rng: random.Random, schema: dict[str, str], day: date) -> dict:
    def generate_value(name: str, data_type: str):
        jittered_day = day + timedelta(rng.choice([0, 0, 0, -1, -3, 2]))
        if data_type == "DATE":
            return jittered_day
        if data_type == "TIMESTAMP_NTZ":
            return datetime(
                jittered_day.year, jittered_day.month, jittered_day.day
            ) + timedelta(seconds=rng.choice([0, 57600, 86399]))
        return rng.choice(CHOICES[name])

    return {
        name: None if rng.random() < 0.07 else generate_value(name, data_type)
        for name, data_type in schema.items()
    }


def _generate_daily_rows(rng: random.Random, feed: str, day: date) -> list[dict]:
    return [
        _generate_row(rng, FEED_SCHEMAS[feed], day) for _ in range(ROWS_PER_DAY[feed])
    ]


def _generate_masters(rng: random.Random) -> dict[str, list[dict]]:
    pools = sorted(set(POOLS))
    securities = sorted(set(SECURITIES))
    keys = {
        "securities_master": [
            {"security_id": key} for key in rng.sample(securities, 6) + ["never held"]
        ],
        "pools": [{"pool_id": key} for key in rng.sample(pools, 6) + ["never used"]],
        "client_master": [{"client_id": key} for key in rng.sample(CLIENTS, 4)],
        "client_allocations": [
            {"client_id": c, "pool_id": p}
            for c in CLIENTS
            for p in pools
            if rng.random() < 0.5
        ],
    }
    return {
        table: [
            {**_generate_row(rng, MASTER_SCHEMAS[table], DAYS[0]), **key}
            for key in keys[table]
        ]
        for table in MASTER_SCHEMAS
    }


def _generate_analysis(rng: random.Random) -> dict:
    response = json.dumps(
        {
            "root_cause": rng.choice([*ROOT_CAUSES, "OTHER"]),
            "owner_team": rng.choice([*OWNER_TEAMS, None]),
            "priority": rng.choice([*PRIORITIES * 3, 1]),
            "resolution_note": rng.choice([*NAMES, 7]),
        }
    )
    return {
        "received_at": datetime(2026, 1, 10, rng.randrange(3)),
        "run_date": rng.choice(DAYS),
        "pool_id": rng.choice([*POOLS, None]),
        "security_id": rng.choice([*SECURITIES, None]),
        "response": rng.choice(
            [response] * 12 + [response[:-1], response + " x", f"[{response}]", None]
        ),
    }


def _generate_deliveries(rng: random.Random) -> list[dict]:
    deliveries = [
        ("reference", delivery_number, _generate_masters(rng))
        for delivery_number in (1, 2)
    ]
    for day in rng.sample(DAYS[5:], 3):
        deliveries += [
            (
                f"{day:%Y%m%d}",
                delivery_number,
                {feed: _generate_daily_rows(rng, feed, day) for feed in FEED_SCHEMAS},
            )
            for delivery_number in (1, 2)
        ]
    lines = []
    for folder, delivery_number, files in deliveries:
        for table, rows in files.items():
            columns = list({**MASTER_SCHEMAS, **FEED_SCHEMAS}[table])
            rows = [
                row
                for row in rows
                if all(row[key] for key in MASTER_KEYS.get(table, []))
            ]
            rows = [] if rng.random() < 0.1 and table in FEED_SCHEMAS else rows
            for part_number in (1, 2):
                rng.shuffle(columns)
                csv_lines = [
                    _format_csv_line(columns),
                    *(
                        _format_csv_line([row[name] for name in columns])
                        for row in rows[part_number - 1 :: 2]
                    ),
                ]
                if delivery_number == 2 and rng.random() < 0.06:
                    csv_lines.append("," * len(columns))
                lines += make_file_lines(
                    folder,
                    delivery_number,
                    f"{table}.csv",
                    "",
                    *csv_lines,
                    None,
                    piece=part_number,
                )
    return lines


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        value.isoformat() if isinstance(value, date) else value for value in values
    )
    return buffer.getvalue().removesuffix("\r\n")

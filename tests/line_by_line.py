"""Naive pure-Python reference implementation of delivery validation and loading, used to check the Spark jobs."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_KEYS, MASTER_SCHEMAS


@dataclass
class Delivery:
    rows: dict[str, list[dict]] = field(default_factory=dict)
    faults: list[dict] = field(default_factory=list)
    data_lines: int = 0


def split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.replace('"', "")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def parse_value(text: str, data_type: str):
    if text in ("", "NaN"):
        return None
    if data_type == "STRING":
        return text
    if data_type in ("DATE", "TIMESTAMP_NTZ"):
        value = (
            date.fromisoformat(text)
            if data_type == "DATE"
            else datetime.fromisoformat(text)
        )
        if value.isoformat()[:19] != text:
            raise ValueError(text)
        return value
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        raise ValueError(text)
    precision, scale = (
        (10, 0) if data_type == "INT" else map(int, re.findall(r"\d+", data_type))
    )
    unscaled = Fraction(Decimal(text)) * 10**scale
    if (
        unscaled.denominator > 1
        or abs(unscaled) >= 10**precision
        or data_type == "INT"
        and not -(2**31) <= unscaled < 2**31
    ):
        raise ValueError(text)
    return (
        int(unscaled) if data_type == "INT" else Decimal(int(unscaled)).scaleb(-scale)
    )


def parse_folder_date(folder: str) -> date | None:
    try:
        return date.fromisoformat(folder) if re.fullmatch("[0-9]{8}", folder) else None
    except ValueError:
        return None


def parse_deliveries(lines: list[dict]) -> dict[tuple[str, int], Delivery]:
    deliveries = defaultdict(Delivery)
    file_parts = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_id"]):
        part_lines = file_parts[
            line["folder"], line["delivery"], line["file_name"], line["piece"]
        ]
        if line["line_text"]:
            part_lines.append(line)
    for (folder, delivery_number, file_name, _), part_lines in file_parts.items():
        delivery = deliveries[folder, delivery_number]
        table = file_name.removesuffix(".csv")
        schema = (
            MASTER_SCHEMAS
            if folder == "reference"
            else FEED_SCHEMAS if parse_folder_date(folder) else {}
        ).get(table)
        if schema and part_lines and file_name.endswith(".csv"):
            _parse_file_part(
                part_lines, schema, delivery.rows.setdefault(table, []), delivery.faults
            )
            delivery.data_lines += len(part_lines) - 1
    return deliveries


def _parse_file_part(
    part_lines: list[dict], schema: dict[str, str], rows: list[dict], errors: list[dict]
) -> None:
    header = split(part_lines[0]["line_text"])
    if header is None or len(set(header) & set(schema)) < len(header):
        errors.append({**part_lines[0], "fault": "BAD_HEADER"})
        return
    for line in part_lines[1:]:
        fields = split(line["line_text"])
        if fields is None or len(fields) > len(header):
            errors.append({**line, "fault": "BAD_FIELDS"})
            continue
        raw_values, metadata = dict(zip(header, fields)), {
            "feed_seq": line["line_id"],
            "feed_date": parse_folder_date(line["folder"]),
        }
        try:
            values = {
                name: parse_value(raw_values.get(name, ""), data_type)
                for name, data_type in schema.items()
            }
            rows.append({**metadata, **values} if metadata["feed_date"] else values)
        except ValueError:
            errors.append({**line, "fault": "BAD_VALUE"})


def validate_deliveries(lines: list[dict]) -> list[dict]:
    results = []
    for (folder, delivery_number), delivery in parse_deliveries(lines).items():
        missing = ", ".join(
            sorted(f"{feed}.csv" for feed in FEED_SCHEMAS if feed not in delivery.rows)
        )
        verdict = (
            "MISSING_FILE"
            if missing
            else "MALFORMED" if delivery.faults else "ACCEPTED"
        )
        counts = {
            "data_lines": delivery.data_lines,
            "faulty_lines": len(delivery.faults),
        }
        results.append(
            {
                "feed_date": parse_folder_date(folder),
                "delivery": delivery_number,
                "missing_files": missing,
                **counts,
                "verdict": verdict,
            }
        )
    return [row for row in results if row["feed_date"]]


def load_feeds(
    tables: dict[str, list[dict]],
) -> tuple[dict[str, list[dict]], dict[date, int]]:
    """Load the feeds and return the updated tables and the delivery number loaded for each date."""
    tables, loaded_deliveries = dict(tables), {}
    latest_accepted = {
        folder: (delivery_number, delivery)
        for (folder, delivery_number), delivery in sorted(
            parse_deliveries(tables["feed_lines"]).items()
        )
        if set(delivery.rows) == set(FEED_SCHEMAS) and not delivery.faults
    }
    next_seq = 1 + max(
        (row["feed_seq"] for feed in FEED_SCHEMAS for row in tables.get(feed, [])),
        default=0,
    )
    for folder, (delivery_number, delivery) in latest_accepted.items():
        loaded_deliveries[day := parse_folder_date(folder)] = delivery_number
        delivery_lines = [
            line
            for line in tables["feed_lines"]
            if (line["folder"], line["delivery"]) == (folder, delivery_number)
        ]
        line_ids = [line["line_id"] for line in delivery_lines if line["line_text"]]
        offset, next_seq = (
            next_seq - min(line_ids),
            next_seq + max(line_ids) - min(line_ids) + 1,
        )
        for feed in FEED_SCHEMAS:
            new_rows = [
                row | {"feed_seq": row["feed_seq"] + offset}
                for row in delivery.rows[feed]
            ]
            tables[feed] = [
                row for row in tables.get(feed, []) if row["feed_date"] != day
            ] + new_rows
    return tables, loaded_deliveries


def load_masters(
    tables: dict[str, list[dict]],
) -> tuple[dict[str, list[dict]], int | None]:
    """Load the master data and return the updated tables and the delivery number loaded, if any."""
    loaded_delivery = None
    for (_, delivery_number), delivery in sorted(
        parse_deliveries(tables["feed_lines"]).items()
    ):
        if set(delivery.rows) == set(MASTER_SCHEMAS) and not delivery.faults:
            keys = [
                (table, *get_master_key(table, row))
                for table, rows in delivery.rows.items()
                for row in rows
            ]
            if len(set(keys)) == len(keys) and not any(None in key for key in keys):
                tables = {**tables, **delivery.rows}
                loaded_delivery = delivery_number
    return tables, loaded_delivery


def get_master_key(table: str, row: dict) -> tuple:
    return tuple(row[column] for column in MASTER_KEYS[table])


def compute_feed_totals(
    tables: dict[str, list[dict]], loaded_deliveries: dict[date, int]
) -> list[dict]:
    amount_columns = {
        "market_prices": "price",
        "fx_rates": "rate",
        "cash_ledger": "closing_cash",
    }
    amounts = defaultdict(list)
    for feed in FEED_SCHEMAS:
        for row in tables.get(feed, []):
            amounts[feed, row["feed_date"]].append(
                row[amount_columns.get(feed, "quantity")] or 0
            )
    return [
        {
            "feed": feed,
            "feed_date": day,
            "delivery": loaded_deliveries.get(day),
            "row_count": len(values),
            "control_total": sum(values),
        }
        for (feed, day), values in amounts.items()
    ]

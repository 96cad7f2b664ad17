"""Pure-Python reference implementation of feed parsing, used to verify the Spark jobs."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support import run_sql

CATALOG_COLUMNS = ("product_id", "product_name", "category", "price")


def json_file(text: str) -> list[tuple | str] | None:
    """Return a row or rejection reason per array element, or None if the file is malformed."""
    parsed = _parse_json(text)
    if isinstance(parsed, list) and all(
        isinstance(element, dict) for element in parsed
    ):
        return [_parse_transaction(element) for element in parsed]
    return None


def parse_json_line(text: str) -> tuple | str:
    """Parse a JSON line into a transaction row, or return the rejection reason."""
    if not text.strip(" "):
        return "blank"
    parsed = _parse_json(text)
    return _parse_transaction(parsed) if isinstance(parsed, dict) else "malformed"


def csv_file(text: str) -> list[tuple | str] | None:
    """Return a row or rejection reason per CSV record, or None if the file is malformed."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
    except (csv.Error, ValueError):
        return None
    if not set(CATALOG_COLUMNS) <= set(header) or any(
        len(r) != len(header) for r in records
    ):
        return None
    return [
        _parse_listing(*(r[header.index(name)] or None for name in CATALOG_COLUMNS))
        for r in records
    ]


READERS = {"transaction_files": json_file, "catalog_files": csv_file}


def read_files(data_dir: str, table: str) -> list[tuple]:
    """Return the ID, load date, text and parsed records of each delivered file, ordered by ID."""
    files = run_sql(
        data_dir, f"SELECT file_id, landed_at::DATE, file_text FROM {table} ORDER BY 1"
    )
    return [
        (file_id, load_date, text, READERS[table](text))
        for file_id, load_date, text in files
    ]


def get_file_status(records: list[tuple | str] | None) -> str:
    if records is None:
        return "malformed"
    return (
        "bad_value"
        if any(isinstance(record, str) for record in records)
        else "accepted"
    )


def expected_raw_rows(data_dir: str, table: str) -> list[tuple]:
    """Return the rows that accepted files should add to the raw table."""
    return [
        (*record, load_date)
        for _, load_date, _, records in read_files(data_dir, table)
        if get_file_status(records) == "accepted"
        for record in records
    ]


def _parse_json(text: str):
    try:
        # Keep numbers as strings; int() rejects NaN and Infinity, which are not valid JSON.
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return None


def _parse_transaction(record: dict) -> tuple | str:
    row = [record.get(name) for name in ("transaction_id", "customer_id", "product_id")]
    for name, parser in {
        "quantity": _parse_quantity,
        "price": _parse_price,
        "timestamp": _parse_timestamp,
    }.items():
        raw_value = record.get(name)
        row.append(parser(raw_value) if isinstance(raw_value, str) else None)
        if raw_value is not None and row[-1] is None:
            return f"bad_{name}"
    return tuple(row)


def _parse_listing(product_id, name, category, text) -> tuple | str:
    price = text and _parse_price("0" if text == "invalid_price" else text)
    return (
        "bad_price" if text and price is None else (product_id, name, category, price)
    )


def _parse_quantity(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def _parse_price(text: str) -> Decimal | None:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) or abs(Decimal(text)) > 10**16:
        return None
    rounded_price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded_price if abs(rounded_price) < 10**16 else None


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat() == text else None

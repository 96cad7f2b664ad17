"""Synthetic retail dataset of edge cases, including intentionally corrupted files.

Values are drawn from short lists to produce duplicate keys, ties and boundary values.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import listing, money, sale

LOAD_DATES = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 4, 7)]
SALES_ONLY_DATE = date(2024, 5, 2)
CATALOG_ONLY_DATE = date(2024, 3, 15)

# The emoji sorts after the fullwidth letter by code point, but before it in UTF-16.
EDGE_CASE_STRINGS = [None, "", " ", "Ｚ", "😀"]
CUSTOMERS = [
    *EDGE_CASE_STRINGS,
    "c1",
    "C1 ",
    *(f"C{n}" for n in range(9)),
    *["guest"] * 8,
]
PRODUCTS = [*EDGE_CASE_STRINGS, "p1", " P1", *(f"P{n}" for n in range(8)), *["P0"] * 5]
NAMES = [
    *EDGE_CASE_STRINGS,
    *[
        "Red mug",
        "red  MUG ",
        "Red mugs",
        "Rad mag",
        "Réd mug 😀",
        'a "b", c\nd',
        "Tin pan",
    ],
]
CATEGORIES = [*EDGE_CASE_STRINGS, "KITCHEN", "Kitchn", "Toys, Games", *["Kitchen"] * 12]
QUANTITIES = [None, 0, -1, -2, 1, 1, 1, 1, 2, 3, 700]
PRICES = [None, 0, -5, 0.01, 3.33, 3.34, 10, 10, 10, 10, 19.99, 30, 30.01, 123456789.99]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 40),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 7, 12, 29, 30),
    datetime(2024, 2, 28, 23, 59),
    datetime(2024, 4, 7, 2, 50),
    datetime(2024, 9, 29, 2, 50),
]
TIME_OFFSETS_SECONDS = [0, 0, 0, 0.000001, 60, 60.5, 120, 600, 1800, 3600, 5400.000001]

QUANTITY_TEXTS = ["1", "-3", '"4"', '"007"', "2147483647", "-2147483648", "null"]
BAD_QUANTITY_TEXTS = [
    "2147483648",
    "1.0",
    "1e2",
    '"+1"',
    '" 1"',
    '""',
    '"1\\n"',
    "true",
    "[1]",
]
PRICE_TEXTS = [
    "5",
    "1.005",
    "-1.005",
    '"2.675"',
    "9999999999999999.994",
    "0.0000001",
    "null",
]
BAD_PRICE_TEXTS = [
    "9999999999999999.995",
    "1E2",
    '"NaN"',
    '".5"',
    '"5."',
    '"invalid_price"',
    "{}",
]
TIME_TEXTS = [
    '"2024-02-29T23:59:59"',
    '"2024-09-29T03:00:00"',
    '"1500-01-01T00:00:00"',
    "null",
]
BAD_TIME_TEXTS = [
    *[
        '"2023-02-29T00:00:00"',
        '"2024-01-01 00:00:00"',
        '"2024-01-01T24:00:00"',
        '"2024-01-01"',
    ],
    *[
        '"2024-01-01T00:00:00Z"',
        '"2024-1-01T00:00:00"',
        '"2024-01-01T00:00:60"',
        "1700000000",
    ],
]
EXTRA_FIELDS = [
    '"Price": "free"',
    '"note": "\\"price\\": 1 ]}"',
    '"gift": {"price": [1, "x"]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sales = [_random_sale(rng) for _ in range(2500)]
    redelivered = [
        (*row[:-1], rng.choice(LOAD_DATES)) for row in rng.choices(sales, k=200)
    ]
    catalog = [_random_listing(rng) for _ in range(260)]
    json_files = [_random_json_file(rng) for _ in range(150)] + [
        "",
        "[]",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
    ]
    csv_files = [_random_csv_file(rng) for _ in range(150)] + [
        "",
        "\n",
        "product_id,price\nP1,2",
    ]
    json_lines = [_maybe_corrupt(rng, _random_json_record(rng)) for _ in range(500)]
    json_lines += ["", "  ", "\t", "{}", "[{}]", "null", "{},{}"]
    return {
        "raw_transactions": sales + redelivered + rng.choices(sales, k=400),
        "raw_catalog": catalog + rng.choices(catalog, k=40),
        "transaction_files": _make_delivery_rows(rng, json_files),
        "catalog_files": _make_delivery_rows(rng, csv_files),
        "transaction_lines": _make_delivery_rows(rng, json_lines),
        "job_runs": [_random_job_run(rng, run_id) for run_id in range(24)],
        "stock_levels": [_random_stock_level(rng) for _ in range(900)],
        "purchase_orders": [
            _random_purchase_order(rng, order_id)
            for order_id in rng.sample(range(999), 400)
        ],
    }


def _random_sale(rng: random.Random) -> tuple:
    if rng.random() < 0.7:
        event_time = rng.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice(TIME_OFFSETS_SECONDS)
        )
    else:
        event_time = datetime(2024, 1, 1) + timedelta(days=rng.randrange(120))
    return sale(
        tx=(
            rng.choice(EDGE_CASE_STRINGS)
            if rng.random() < 0.1
            else f"T{rng.randrange(3000)}"
        ),
        customer=(
            rng.choice(CUSTOMERS) if rng.random() < 0.95 else f"rare{rng.randrange(60)}"
        ),
        product=_random_product_id(rng, rare_share=0.05),
        quantity=rng.choice(QUANTITIES),
        price=rng.choice(PRICES),
        at=event_time if rng.random() < 0.95 else None,
        day=rng.choice([*LOAD_DATES, SALES_ONLY_DATE]),
    )


def _random_listing(rng: random.Random) -> tuple:
    product_id = _random_product_id(rng, rare_share=0.5)
    load_date = rng.choice([*LOAD_DATES, CATALOG_ONLY_DATE])
    if rng.random() < 0.4:
        return listing(product_id, "Red mug", "Kitchen", 10, load_date)
    return listing(
        product_id,
        rng.choice(NAMES),
        rng.choice(CATEGORIES),
        rng.choice(PRICES),
        load_date,
    )


def _random_product_id(rng: random.Random, rare_share: float) -> str | None:
    return (
        f"rare{rng.randrange(50)}"
        if rng.random() < rare_share
        else rng.choice(PRODUCTS)
    )


def _random_job_run(rng: random.Random, run_id: int) -> tuple:
    run_date = rng.choice(
        [*LOAD_DATES, SALES_ONLY_DATE, CATALOG_ONLY_DATE, date(2024, 6, 1)]
    )
    job_name = rng.choice(
        ["curate_transactions", "build_product_master"] * 3 + ["reports"]
    )
    status = rng.choice(["success"] * 4 + ["failed"])
    return run_id, job_name, datetime.combine(run_date, time(rng.randrange(3))), status


def _random_stock_level(rng: random.Random) -> tuple:
    snapshot_date = date(2024, 1, 20) + timedelta(days=rng.randrange(50))
    return (
        _random_product_id(rng, rare_share=0.3),
        snapshot_date,
        rng.choice([None, -4, 0, 5, 5, 5, 2**31 - 1]),
    )


def _random_purchase_order(rng: random.Random, order_id: int) -> tuple:
    product_id = _random_product_id(rng, rare_share=0.2)
    quantity = rng.choice([*QUANTITIES, 40, 2**31 - 1])
    received_on = rng.choice([None, *LOAD_DATES, date(2025, 1, 1)])
    return (
        order_id,
        product_id,
        quantity,
        money(rng.choice(PRICES)),
        LOAD_DATES[1],
        received_on,
    )


def _random_json_record(rng: random.Random) -> str:
    def choose_value(valid_values: list[str], invalid_values: list[str]) -> str:
        return rng.choice(invalid_values if rng.random() < 0.06 else valid_values)

    fields = [
        f'"transaction_id": "T{rng.randrange(50)}"',
        f'"customer_id":{json.dumps(rng.choice(CUSTOMERS))}',
        f'"product_id" : {json.dumps(rng.choice(PRODUCTS), ensure_ascii=False)}',
        f'"quantity": {choose_value(QUANTITY_TEXTS, BAD_QUANTITY_TEXTS)}',
        f'"price":\t{choose_value(PRICE_TEXTS, BAD_PRICE_TEXTS)}',
        f'"timestamp": {choose_value(TIME_TEXTS, BAD_TIME_TEXTS)}',
        rng.choice(EXTRA_FIELDS),
    ]
    return "{" + ", ".join(rng.sample(fields, rng.choice([5, 6, 7, 7]))) + "}"


def _random_json_file(rng: random.Random) -> str:
    records = ",\n  ".join(_random_json_record(rng) for _ in range(rng.randint(1, 4)))
    return _maybe_corrupt(rng, f" [\n  {records}\n]\n")


def _random_csv_file(rng: random.Random) -> str:
    def format_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    prices = ["5", "1.005", "-2.675", "invalid_price", ""] * 8 + [
        "on request",
        " 5",
        "1e2",
    ]
    values_by_column = {
        "product_id": PRODUCTS,
        "product_name": [*NAMES, "two\r\n\r\nlines", "back\\", "#1", "null"],
        "category": CATEGORIES,
        "price": prices,
        "Price": ["free"],
    }
    header = rng.sample(
        list(values_by_column), len(values_by_column) - (rng.random() < 0.2)
    )
    rows = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(rng.randrange(5))
    ]
    lines = [",".join(map(format_field, row)) for row in [header, *rows]]
    lines.insert(
        rng.randrange(len(lines) + 1), rng.choice([""] * 12 + ["a,b", " ", ",,,,,,"])
    )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(
        ["", line_ending] * 8 + [line_ending + '"left open,a,b,1,2']
    )


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [text] * 24 + [truncated, text + text, text + "]", text.replace('"', "'")]
    )


def _make_delivery_rows(rng: random.Random, texts: list[str]) -> list[tuple]:
    payloads = texts + rng.choices(texts, k=20) + [""]
    rng.shuffle(payloads)
    arrival_times = [
        datetime.combine(load_date, time_of_day)
        for load_date in LOAD_DATES[-2:]
        for time_of_day in (time.min, time.max)
    ]
    arrival_times.append(datetime(2024, 9, 29, 3))
    return [
        (delivery_id, rng.choice(arrival_times), text)
        for delivery_id, text in enumerate(payloads)
    ]

"""Tests for ingesting files and lines into the raw tables. Malformed inputs are synthetic."""

import os
import random
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import isnotnull, substring_index

from cartledger.plans import queries
from cartledger.plans.ingest import (
    FileLoadResult,
    LineLoadResult,
    ingest_files,
    ingest_lines,
)
from cartledger.quality.queries import validate_deliveries
from cartledger.schemas import build_schema
from cartledger.sources.feeds import (
    CATALOG_FEED,
    HIDDEN_FILE_REASON,
    TRANSACTIONS_FEED,
    inspect_transaction_lines,
)
from cartledger.sources.landing import LandingFolder
from tests import plain_feeds
from tests.support import (
    DAY_1,
    DAY_2,
    assert_same_rows,
    csv_text,
    make_df,
    json_text,
    write_landing_files,
    listing,
    run_sql,
    sale,
)

FEEDS = {"transaction_files": TRANSACTIONS_FEED, "catalog_files": CATALOG_FEED}
LINE_SCHEMA = build_schema(line_id="long", load_date="date", line_text="string")


@pytest.mark.parametrize("table", FEEDS)
def test_file_ingestion_matches_reference_parser(
    spark, warehouse, tmp_path, data_dir, table
):
    files = plain_feeds.read_files(data_dir, table)
    write_landing_files(
        tmp_path,
        {f"{load_date}/{file_id}": text for file_id, load_date, text, _ in files},
    )
    statuses = [
        (file_id, load_date, plain_feeds.get_file_status(rows))
        for file_id, load_date, _, rows in files
    ]
    rejected_files = [entry for entry in statuses if entry[-1] != "accepted"]

    result = ingest_files(warehouse, FEEDS[table], LandingFolder(spark, str(tmp_path)))

    expected = plain_feeds.expected_raw_rows(data_dir, table)
    assert_same_rows(warehouse.raw_table_of(FEEDS[table]).read(), expected)
    file_id = substring_index("file_path", "/", -1).cast("long")
    rejected_df = warehouse.refused_files.read().filter(isnotnull("cause"))
    assert_same_rows(rejected_df.select(file_id, "load_date", "status"), rejected_files)
    load_dates = frozenset(row[-1] for row in expected)
    assert result == FileLoadResult(
        load_dates, len(files) - len(rejected_files), len(rejected_files)
    )


def test_delivery_validation_matches_reference_parser(spark, data_dir):
    expected = []
    for table, feed in FEEDS.items():
        first_id_by_text = {}
        for file_id, load_date, text, records in plain_feeds.read_files(
            data_dir, table
        ):
            counts = (None, None)
            if records is not None:
                counts = len(records), sum(
                    isinstance(record, str) for record in records
                )
            status = plain_feeds.get_file_status(records)
            expected.append(
                (
                    feed.name,
                    file_id,
                    load_date,
                    status,
                    *counts,
                    first_id_by_text.get(text),
                )
            )
            first_id_by_text.setdefault(text, file_id)

    assert_same_rows(validate_deliveries(spark, data_dir), expected)


def test_line_ingestion_and_quarantine_match_reference_parser(spark, data_dir):
    lines = run_sql(
        data_dir, "SELECT line_id, landed_at::DATE, line_text FROM transaction_lines"
    )
    accepted_rows, rejected_rows = [], []
    for line_id, load_date, text in lines:
        parse_result = plain_feeds.parse_json_line(text)
        if isinstance(parse_result, tuple):
            accepted_rows.append((*parse_result, load_date))
        elif parse_result != "blank":
            rejected_rows.append((line_id, load_date, parse_result, text))

    assert_same_rows(queries.ingest_transaction_lines(spark, data_dir), accepted_rows)
    assert_same_rows(
        queries.quarantine_transaction_lines(spark, data_dir), rejected_rows
    )


def test_line_ingestion_is_idempotent_on_retry(spark, warehouse):
    texts = [
        json_text(sale(), lines=True),
        " ",
        "{",
        "{",
        '{"quantity": "x", "price": "y"}',
    ]
    lines_df = make_df(
        spark,
        [(line_id, DAY_1, text) for line_id, text in enumerate(texts)],
        LINE_SCHEMA,
    )

    for _ in range(2):
        assert ingest_lines(warehouse, lines_df, "monday") == LineLoadResult(
            1, refused=3, skipped=1
        )

    assert_same_rows(warehouse.raw_transactions.read(), [sale()])
    expected_reasons = [(2, "malformed"), (3, "malformed"), (4, "bad_quantity")]
    assert_same_rows(
        warehouse.quarantine.read().select("line_id", "reason"), expected_reasons
    )


def test_file_ingestion_is_idempotent_only_with_same_load_id(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(
        spark, write_landing_files(tmp_path, {f"{DAY_1}/a.json": json_text(sale())})
    )

    for load_id in ("monday", "monday", None):
        ingest_files(warehouse, TRANSACTIONS_FEED, landing, load_id)

    assert_same_rows(warehouse.raw_transactions.read(), [sale(), sale()])


def test_explicit_load_date_overrides_folder_dates(spark, warehouse, tmp_path):
    files = {
        f"{DAY_1}/a.csv": csv_text(listing()),
        "my shop/größe 1%.csv": csv_text(listing()),
    }
    landing = LandingFolder(
        spark, write_landing_files(tmp_path, files), datetime(2024, 7, 6, 23, 59)
    )

    result = ingest_files(warehouse, CATALOG_FEED, landing)

    assert result == FileLoadResult(
        frozenset([DAY_2]), accepted_files=2, refused_files=0
    )
    assert_same_rows(warehouse.raw_catalog.read(), [listing(day=DAY_2)] * 2)


def test_missing_landing_folder_error_includes_path(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="landing folder .*nowhere"):
        ingest_files(
            warehouse, CATALOG_FEED, LandingFolder(spark, str(tmp_path / "nowhere"))
        )


def test_load_date_falls_back_to_mtime_outside_dated_folder(spark, warehouse, tmp_path):
    landing = LandingFolder(
        spark, write_landing_files(tmp_path, {"a.csv": csv_text(listing())})
    )
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    os.utime(
        tmp_path / "a.csv",
        (0, datetime(2024, 7, 6, 0, 1, tzinfo=session_tz).timestamp()),
    )

    ingest_files(warehouse, CATALOG_FEED, landing)

    assert_same_rows(warehouse.raw_catalog.read(), [listing(day=DAY_2)])


@pytest.mark.parametrize("only_hadoop_reads_it", [False, True])
def test_hidden_and_empty_files_are_reported_as_rejected(
    spark, warehouse, tmp_path, configure, only_hadoop_reads_it
):
    valid_csv = csv_text(listing())
    hidden_paths = [f"{DAY_1}/_x.csv", f"{DAY_1}/.y.csv", "_old/z.csv"]
    metadata_files = {f"{DAY_1}/_SUCCESS": "", f"{DAY_1}/.gone.csv.crc": "crc"}
    files = dict.fromkeys(hidden_paths, valid_csv) | metadata_files | {"empty.csv": ""}
    folder = write_landing_files(tmp_path / "my shöp 1%", files)
    if only_hadoop_reads_it:
        configure({"fs.viewfs.mounttable.shop.link./in": tmp_path.as_uri()})
        folder = "viewfs://shop/in/my shöp 1%"

    result = ingest_files(warehouse, CATALOG_FEED, LandingFolder(spark, folder, DAY_1))

    assert result == FileLoadResult(frozenset(), accepted_files=0, refused_files=4)
    file_name = substring_index("file_path", "/", -1)
    rejected_df = warehouse.refused_files.read().select(file_name, "cause")
    expected_hidden = [
        (file_name, HIDDEN_FILE_REASON) for file_name in ("_x.csv", ".y.csv", "z.csv")
    ]
    assert_same_rows(rejected_df, [*expected_hidden, ("empty.csv", "no header")])


def test_json_parser_resists_fuzzed_injection(spark):
    texts = [
        '{"transaction_id":"T","quantity":1}],"x":[1',
        '{"quantity":"bad"}],"body":[{"transaction_id":"U"}',
        '[{"transaction_id":"T"}]],"x":[1',
    ]
    rng = random.Random(8)
    record = '{"quantity":1,"x":[{}]}'
    fragments = [
        *'[]{},:" ',
        "]}",
        "]]}",
        ',"x":[',
        ',"body":[',
        '{"x":[1',
        record,
        f"[{record}]",
    ]
    for _ in range(6000):
        text = rng.choice([record, f"[{record}]", "[]", ""])
        for _ in range(rng.randrange(5)):
            offset = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = text[:offset] + rng.choice(fragments) + text[offset:]
        texts.append(text)
    input_df = make_df(
        spark, zip(texts, texts), build_schema(key="string", text="string")
    )

    files_df = TRANSACTIONS_FEED.inspect_files(input_df.toDF("key", "file_text"))
    lines_df = inspect_transaction_lines(input_df.toDF("key", "line_text"))

    expected = {
        text: plain_feeds.get_file_status(plain_feeds.json_file(text)) for text in texts
    }
    assert dict(files_df.select("key", "status").collect()) == expected
    parse_results = {text: plain_feeds.parse_json_line(text) for text in texts}
    expected = {
        text: "accepted" if isinstance(r, tuple) else r
        for text, r in parse_results.items()
    }
    assert dict(lines_df.select("key", "status").collect()) == expected

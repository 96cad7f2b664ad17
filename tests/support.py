"""Helpers for building small test tables and comparing results."""

import csv
import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartledger.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA
from cartledger.sources import dataset
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED

DAY_1 = date(2024, 7, 5)
DAY_2 = date(2024, 7, 6)
DAY_3 = date(2024, 7, 7)

TABLE_SCHEMAS = {
    "raw_transactions": TRANSACTION_SCHEMA,
    "raw_catalog": PRODUCT_SCHEMA,
    "transaction_files": dataset.DELIVERED_FILE_SCHEMA,
    "catalog_files": dataset.DELIVERED_FILE_SCHEMA,
    "transaction_lines": dataset.DELIVERED_LINE_SCHEMA,
    "job_runs": dataset.JOB_RUN_SCHEMA,
    "stock_levels": dataset.STOCK_LEVEL_SCHEMA,
    "purchase_orders": dataset.PURCHASE_ORDER_SCHEMA,
}


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def sale(
    tx="T",
    customer="C",
    product="P",
    quantity=1,
    price=10,
    at="2024-07-01 12:00",
    day=DAY_1,
):
    """Build a transaction row with defaults, so tests only specify the relevant fields."""
    event_time = datetime.fromisoformat(at) if isinstance(at, str) else at
    return tx, customer, product, quantity, money(price), event_time, day


def listing(product="P", name="Name", category="K", price=10, day=DAY_1):
    """Build a catalog row."""
    return product, name, category, money(price), day


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sales_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, TRANSACTION_SCHEMA)


def make_catalog_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, PRODUCT_SCHEMA)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return _execute(data_dir, sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    cursor = _execute(data_dir, sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare two multisets of rows. Floating-point values may differ by a relative tolerance."""
    actual, expected = (
        sorted(_as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        field_matches = [
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-14)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(field_matches), f"{actual_row} != {expected_row}"


def json_text(*sales: tuple, lines: bool = False) -> str:
    """Serialize transaction rows in the source feed's format, as a JSON array or JSON Lines."""
    records = [
        dict(
            zip(
                TRANSACTIONS_FEED.field_names,
                (
                    *fields,
                    price and float(price),
                    event_time and event_time.isoformat(),
                ),
            )
        )
        for *fields, price, event_time, _ in sales
    ]
    return (
        "\n".join(map(json.dumps, records)) if lines else json.dumps(records, indent=4)
    )


def csv_text(*listings: tuple) -> str:
    """Serialize catalog rows in the source feed's CSV format."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [CATALOG_FEED.field_names, *(row[:-1] for row in listings)]
    )
    return buffer.getvalue()


def write_landing_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each file to its relative path under ``folder`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for relative_path, text in files.items():
        (folder / relative_path).parent.mkdir(exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def get_data_file_mtimes(location: str) -> dict[Path, int]:
    """Map each Parquet file under a table location to its modification time in nanoseconds."""
    folder = Path(location.removeprefix("file:"))
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def inject_task_failure(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return ``df`` modified to fail any task that processes ``value`` in ``column``."""
    failure = when(col(column) == value, raise_error("made to fail"))
    return df.withColumn(column, failure.otherwise(col(column)))


@contextmanager
def crashing(owner: object, method: str, afterwards: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a method's first call and assert the block raises."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("made to crash")

    with patch.object(owner, method, crash), pytest.raises(
        Exception, match="made to crash"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of ``df`` without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count rows scanned after data skipping. Requires a shuffle-free plan."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def collect_with_shuffle_count(
    build_df: Callable[[], DataFrame],
) -> tuple[list[tuple], int]:
    """Return the rows of ``build_df()`` and the shuffled row count, including intermediate writes."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def collect_and_count(df: DataFrame) -> list[tuple]:
        rows = df.collect()
        shuffle_counts.append(
            _count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return rows

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        collect_and_count(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        return collect_and_count(build_df()), sum(shuffle_counts)


def _count_shuffled_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled_rows(node.plan())
    if node_type == "InMemoryTableScanExec":
        return _count_shuffled_rows(node.relation().cachedPlan())
    children = node.children()
    upstream_count = sum(
        _count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    if node_type == "ShuffleExchangeExec":
        return upstream_count + node.metrics().apply("shuffleRecordsWritten").value()
    return upstream_count


def _execute(data_dir: str, sql: str):
    connection = duckdb.connect()
    for name, schema in TABLE_SCHEMAS.items():
        # Unlike Spark, DuckDB does not widen decimal precision on multiplication.
        columns = (
            "* REPLACE (price::DECIMAL(38, 2) AS price)"
            if "price" in schema.names
            else "*"
        )
        source = f"'{data_dir}/{name}.parquet'"
        connection.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM {source}")
    return connection.execute(sql)


def _as_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple):
    def nulls_first_key(values):
        return [(value is not None, value) for value in values]

    non_float_values = [None if isinstance(value, float) else value for value in row]
    return nulls_first_key(non_float_values), nulls_first_key(row)

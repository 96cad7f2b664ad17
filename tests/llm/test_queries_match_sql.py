"""Test each corpus query that has a ``sql/<name>.sql`` file against that SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from cartledger.llm import queries
from tests.support import assert_same_rows

SQL_FILES = sorted(Path(queries.__file__).parent.glob("sql/*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, sample_dir, statement):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(statement.read_text(encoding="utf-8"))

    result_df = getattr(queries, statement.stem)(spark, sample_dir)

    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())

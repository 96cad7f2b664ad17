"""Edge-case fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, with_colliding_columns


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_rows(request) -> list[tuple]:
    """``(doc_id, text)`` rows with nulls, ties, duplicates and a very long text, or no rows."""
    return request.param


@pytest.fixture
def odd_docs(spark, odd_rows) -> DataFrame:
    """``odd_rows`` as a DataFrame, with extra columns that collide with internal column names."""
    return with_colliding_columns(make_docs_df(spark, odd_rows))

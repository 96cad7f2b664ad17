"""Incremental updates to the fact table and its materialized views from streaming transactions."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from cartledger.operators.joins import bloom_prefilter
from cartledger.session import cached
from cartledger.sources.curated import event_hour
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.runner import StreamRunConfig


@dataclass(frozen=True)
class NewFacts:
    """The new fact rows, affected load dates and load ID of one micro-batch."""

    rows: DataFrame
    load_dates: Sequence[date]
    load_id: str


class FactView(Protocol):
    """A materialized view that is updated incrementally from new facts only."""

    def update(self, new_facts: NewFacts) -> None:
        """Apply ``new_facts`` unless their ``load_id`` has already been processed."""


def curate_on_arrival(
    warehouse: Warehouse,
    transactions: DataFrame,
    run_config: StreamRunConfig,
    views: Sequence[FactView] = (),
) -> StreamingQuery:
    """Append new facts from a stream of raw transactions and apply them to ``views``."""
    return run_config.start(transactions, partial(add_facts, warehouse, views))


def add_facts(
    warehouse: Warehouse,
    views: Sequence[FactView],
    arrival: DataFrame,
    load_id: str,
    relisted: Collection[date] = (),
) -> None:
    """Deduplicate the micro-batch ``arrival``, update ``views`` and append the new facts.

    ``relisted`` holds the load dates whose product master changed in the same micro-batch.

    Existing facts are read only for the micro-batch's event hours. New facts are written last for
    idempotency: a retry before that write finds the same new facts, and each view skips load IDs
    it has already processed. A retry after it finds none.
    """
    # Safe to collect: both sets are bounded by the time range, not the row count.
    date_hours = arrival.select("load_date", event_hour()).distinct()
    load_dates, hours = date_hours.agg(*map(collect_set, date_hours.columns)).first()
    new_rows = _filter_new_rows(arrival, warehouse.facts.read_around(load_dates, hours))
    with cached(new_rows) if views else nullcontext():
        for view in views:
            view.update(NewFacts(new_rows, sorted({*load_dates, *relisted}), load_id))
        warehouse.facts.append_by_hour(new_rows)


def _filter_new_rows(arrival: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``arrival`` that are not in ``existing_df``.

    Only existing rows that pass a Bloom filter built from ``arrival`` are compared in full. The
    rest are scanned but not shuffled, even when the micro-batch is too large to broadcast.
    """
    candidate_matches = bloom_prefilter(existing_df, arrival, existing_df.columns)
    return (
        arrival.select(*existing_df.columns, lit(False).alias("is_stored"))
        .union(candidate_matches.withColumn("is_stored", lit(True)))
        .groupBy(*existing_df.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
        .drop("is_stored")
    )

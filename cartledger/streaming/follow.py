"""Streaming updates to the product master and fact table from the warehouse's raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartledger.schemas import TRANSACTION_SCHEMA
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.facts import FactView, add_facts
from cartledger.streaming.master import union_feeds, update_master
from cartledger.streaming.runner import StreamRunConfig


def stream_raw_tables(
    warehouse: Warehouse, run_config: StreamRunConfig, views: Sequence[FactView] = ()
) -> None:
    """Run one streaming query over both raw tables, blocking until it terminates or fails.

    Each micro-batch updates the product master first, so views always see the matching version.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        affected_dates = update_master(warehouse, batch_df, load_id)
        transactions = batch_df.filter(~col("is_listing")).select(
            *TRANSACTION_SCHEMA.names
        )
        add_facts(warehouse, views, transactions, load_id, relisted=affected_dates)

    feeds = union_feeds(
        warehouse.raw_catalog.watch(), warehouse.raw_transactions.watch()
    )
    run_config.start(feeds, process_batch).awaitTermination()

"""The warehouse: a database in the Spark catalog and a folder that holds its tables."""

import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartledger.schemas import build_schema
from cartledger.session import scratch_path
from cartledger.sources.curated import FactTable, MasterTable
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED, Feed
from cartledger.sources.folders import make_folder
from cartledger.sources.keyed_table import KeyedTable
from cartledger.sources.ledger import BatchLedger
from cartledger.sources.tables import BatchTable, RawTable

REJECTED_FILE_SCHEMA = build_schema(
    feed="string", file_path="string", status="string", cause="string", load_date="date"
)
REJECTED_LINE_SCHEMA = build_schema(
    line_id="long", load_date="date", reason="string", line_text="string"
)


class Warehouse:
    """A table factory that creates each table on first use and recovers any existing data."""

    def __init__(self, spark: SparkSession, location: str, database: str = "warehouse"):
        self.spark = spark
        self.database = database
        self.location = make_folder(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}",
            path=self.location,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, location: str | None = None) -> Self:
        """Create a warehouse with a unique database, by default in a new shared scratch folder.

        Given a ``location``, state is recovered only from the files there, as in a new session.
        """
        location = location or scratch_path(spark, "warehouse")
        return cls(spark, location, f"scratch_{uuid.uuid4().hex}")

    @cached_property
    def raw_transactions(self) -> RawTable:
        """Transactions as ingested, including duplicates."""
        return self.raw_table_of(TRANSACTIONS_FEED)

    @cached_property
    def raw_catalog(self) -> RawTable:
        """Catalog rows as ingested, including duplicates."""
        return self.raw_table_of(CATALOG_FEED)

    @cached_property
    def facts(self) -> FactTable:
        """Transactions deduplicated within each batch."""
        return FactTable(self.spark, *self._address("facts")).ensure()

    @cached_property
    def product_master(self) -> MasterTable:
        """One cleaned and repriced catalog snapshot per batch."""
        return MasterTable(self.spark, *self._address("product_master")).ensure()

    @cached_property
    def refused_files(self) -> RawTable:
        """Files rejected during ingestion, with the rejection reason."""
        return self.raw_table("refused_files", REJECTED_FILE_SCHEMA)

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Feed lines rejected during ingestion, stored verbatim with the rejection reason."""
        return self.keyed_table("quarantine", REJECTED_LINE_SCHEMA, key=["line_id"])

    def raw_table_of(self, feed: Feed) -> RawTable:
        """Get or create the raw table for ``feed``."""
        return self.raw_table(f"raw_{feed.name}", feed.schema)

    def raw_table(self, name: str, schema: StructType) -> RawTable:
        """Get or create an append-only table."""
        return RawTable(self.spark, *self._address(name), schema).ensure()

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Get or create a table in which each batch is overwritten as a unit."""
        return BatchTable(self.spark, *self._address(name), schema).ensure()

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str], **options
    ) -> KeyedTable:
        """Get or create a table that upserts by ``key``, passing ``options`` to ``KeyedTable``."""
        return KeyedTable(
            self.spark, *self._address(name), schema, key, **options
        ).ensure()

    def ledger(self, name: str) -> BatchLedger:
        """Get or create a ledger of the batches that a job has processed."""
        return BatchLedger(self.spark, *self._address(name)).ensure()

    def _address(self, name: str) -> tuple[str, str]:
        return f"{self.database}.{name}", f"{self.location}/{name}"

"""Partitioned Parquet tables in the Spark catalog.

Each write is a single Spark job whose files become visible only on commit, so a failed job leaves
the table unchanged. Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Literal, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.schemas import conform_to_schema, build_schema
from cartledger.sources.folders import make_folder

PublishMode = Literal["replace", "append"]


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"run-{uuid.uuid4().hex}"


class Table:
    """An external Parquet table with the given ``name`` and ``schema``, stored at ``location``.

    ``bookkeeping`` maps extra metadata columns to their types; reads exclude them by default.
    Partition columns that are not in ``schema`` are added as string metadata columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = ("load_date",),
        bookkeeping: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.partition_by = tuple(partition_by)
        extra_partition_cols = [
            name for name in partition_by if name not in schema.names
        ]
        self._bookkeeping = {
            **(bookkeeping or {}),
            **dict.fromkeys(extra_partition_cols, "string"),
        }

    def exists(self) -> bool:
        """Return whether the table is registered in the session catalog."""
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, layout_clause: str = "") -> Self:
        """Create the table if it is missing and recover any partitions already at its location.

        An existing table keeps its data and schema. ``layout_clause`` is an extra DDL clause.
        """
        if not self.exists():
            make_folder(self.spark, self.location)
            full_schema = build_schema(self.schema, **self._bookkeeping)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({full_schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) {layout_clause} LOCATION {{location}}",
                location=self.location,
            )
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self, *bookkeeping: str) -> DataFrame:
        """Read all rows, with the schema columns and any metadata columns in ``bookkeeping``."""
        return self.spark.table(self.name).select(*self.schema.names, *bookkeeping)

    def partitions(self) -> list[dict[str, str]]:
        """Return the column values of each partition, using only catalog metadata."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            dict(unquote(segment).split("=", 1) for segment in row.partition.split("/"))
            for row in partition_rows
        ]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name."""
        self._insert(f"INTO {self.name}", rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._insert(
            f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic')", rows
        )

    def withdraw_partition(self, **values: object) -> None:
        """Truncate a partition and drop it from the catalog.

        Dropping alone leaves the files in place, so partition recovery would restore the rows.
        """
        spec = ", ".join(
            f"{column} = '{values[column]}'" for column in self.partition_by
        )
        data_schema = self.spark.table(self.name).drop(*self.partition_by).schema
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT * FROM {{rows}}",
            rows=conform_to_schema(self.spark.range(0), data_schema),
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")

    def _insert(self, target_clause: str, rows: DataFrame) -> None:
        rows = conform_to_schema(rows, self.spark.table(self.name).schema)
        rows.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}", rows=rows
        )
        # A streaming query writes in its own session, which does not refresh this session's cache.
        self.spark.catalog.refreshTable(self.name)


class DatedTable(Table):
    """A table partitioned by ``load_date``, so batches can be read individually."""

    def load_dates(self) -> list[date]:
        """Return the table's load dates in ascending order."""
        return sorted(
            {date.fromisoformat(values["load_date"]) for values in self.partitions()}
        )

    def read_batches(self, load_dates: Iterable[date]) -> DataFrame:
        """Read the given batches, pruning all other partitions."""
        return filter_by_load_dates(
            self.read(), sorted(set(load_dates).intersection(self.load_dates()))
        )

    def read_latest_batch(self) -> DataFrame:
        """Read the batch with the latest load date."""
        return self.read_batches(self.load_dates()[-1:])


class RawTable(DatedTable):
    """An append-only table partitioned by ``load_date`` and ``load_id``.

    Loads are idempotent: rerunning one with the same ID overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, schema: StructType
    ):
        super().__init__(spark, name, location, schema, ("load_date", "load_id"))

    def tracks_loads(self) -> bool:
        """Return whether the table has a ``load_id`` column. Tables created elsewhere may not."""
        return "load_id" in self.spark.table(self.name).columns

    def watch(self) -> DataFrame:
        """Stream the rows of each load as it is written."""
        return self.spark.readStream.table(self.name).select(*self.schema.names)

    def load(
        self, rows: DataFrame, load_id: str | None = None, regroup: bool = True
    ) -> None:
        """Append ``rows``, matching columns by name.

        ``regroup`` rebalances rows into reasonably sized files; single-date loads can skip it.
        """
        if regroup:
            rows = rows.hint("rebalance", "load_date")
        if self.tracks_loads():
            self.replace_partitions(
                rows.withColumn("load_id", lit(load_id or new_load_id()))
            )
        else:
            self.append(rows)


class BatchTable(DatedTable):
    """A curated table in which each batch is published as a unit."""

    def publish(
        self, rows: DataFrame, load_dates: Iterable[date], mode: PublishMode = "replace"
    ) -> None:
        """Write the ``rows`` for ``load_dates``, leaving all other partitions unchanged.

        ``replace`` overwrites each batch with the rows for its date, or drops the batch if there
        are none. ``append`` is not idempotent: rerunning it duplicates the rows.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"Unknown mode {mode!r}: use 'replace' or 'append'.")
        load_dates = set(load_dates)
        if not load_dates:
            return
        rows = filter_by_load_dates(rows, sorted(load_dates))
        # Without rebalancing, every task would write a small file for every date.
        output_df = rows.hint("rebalance", "load_date") if len(load_dates) > 1 else rows
        if mode == "append":
            self.append(output_df)
            return
        existing_dates = load_dates.intersection(self.load_dates())
        dates_to_drop = (
            existing_dates.difference(collect_load_dates(rows))
            if existing_dates
            else set()
        )
        if dates_to_drop != load_dates:
            self.replace_partitions(output_df)
        for load_date in sorted(dates_to_drop):
            self.withdraw_partition(load_date=load_date)

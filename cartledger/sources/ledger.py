"""A persistent log of the batches processed by each pipeline step."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp, explode, lit

from cartledger.schemas import build_schema
from cartledger.sources.tables import Table

LEDGER_ENTRY_SCHEMA = build_schema(
    load_date="date", recorded_at="timestamp", step="string"
)


class BatchLedger(Table):
    """A control table with one row per step and batch; its size is independent of data volume."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(
            spark, name, location, LEDGER_ENTRY_SCHEMA, partition_by=("step",)
        )

    def record(self, step: str, load_dates: Iterable[date]) -> None:
        """Mark the batches as processed by ``step``, using a single file so the write is atomic."""
        date_array = lit([load_date.isoformat() for load_date in load_dates])
        self.append(
            self.spark.range(1, numPartitions=1).select(
                explode(date_array).alias("load_date"),
                current_timestamp().alias("recorded_at"),
                lit(step).alias("step"),
            )
        )

    def batches_by_step(self) -> dict[str, set[date]]:
        """Return the recorded load dates for each step. Unknown steps map to an empty set."""
        batches = defaultdict(set)
        for entry in self.read().select("step", "load_date").collect():
            batches[entry.step].add(entry.load_date)
        return batches

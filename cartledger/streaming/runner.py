"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger settings for a streaming query.

    ``checkpoint`` must be on shared storage; reusing it resumes the query. The query stops after
    processing all available data, unless ``poll_seconds`` sets a processing-time trigger.
    """

    checkpoint: str
    poll_seconds: int | None = None

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch_df, load_id)`` for each micro-batch.

        After a crash, the last micro-batch is replayed with the same rows and load ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"stream-{query_id}-{batch_id}")

        writer = stream.writeStream.foreachBatch(process_batch)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.option("checkpointLocation", self.checkpoint).start()


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that land in ``source_dir`` as a streaming DataFrame."""
    return spark.readStream.schema(schema).parquet(source_dir).select(*schema.names)

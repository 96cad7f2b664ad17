"""Helpers for running NumPy and Arrow code in Spark tasks and materializing the results."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartledger.llm.arrays import lengths_to_offsets, run_start_mask
from cartledger.session import materialize, shuffle_partitions

MEGABYTE = 1 << 20
# Applied while materializing: delete shuffle files when the job ends instead of at the next garbage
# collection, and limit the size of the off-heap Arrow batches held by the JVM and Python workers.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

type Columns = Mapping[str, np.ndarray | pa.Array | list]
type Work = Callable[[pa.RecordBatch], Columns]


def text_slices(texts: pa.Array, batch_bytes: int = MEGABYTE) -> list[slice]:
    """Group non-null ``texts`` into slices of about ``batch_bytes``, without splitting any text.

    Intermediate arrays are many times the size of the text, so the slice size bounds task memory.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // batch_bytes))
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def map_texts(
    df: DataFrame,
    func: Work,
    schema: str,
    batch_bytes: int = MEGABYTE,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to ``df`` in batches holding about ``batch_bytes`` of the ``text`` column."""
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[text], batch_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
            pa.default_memory_pool().release_unused()

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_buckets(
    df: DataFrame,
    bucket: Column,
    func: Work,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` as a single batch. The caller must keep buckets small.

    Bucket IDs start at 0 and are assigned to partitions round-robin, for less skew than hashing.
    """
    arrow_schema = _arrow_schema(schema)

    def process_bucket(table: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(pa.concat_batches(table.to_batches())), arrow_schema
        )

    add_library_to_worker_path(df.sparkSession)
    bucketed_df = df.withColumn("bucket", bucket.cast("int"))
    partitioned_df = bucketed_df.repartitionById(
        num_partitions or shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, at least one per shuffle partition."""
    return max(shuffle_partitions(spark), -(-(total_size or 0) // bucket_size))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, cleaning up its shuffle files."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in MATERIALIZE_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df, label)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library path to worker ``PYTHONPATH``, for workers that can access it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))

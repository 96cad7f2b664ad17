"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartledger.sources.folders import get_hadoop_fs_and_path

# By default, a file stream launches one task per new file just to look up its size.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    LISTING_PARALLELISM_KEY: "32",
}
# Target number of narrow rows per sort or aggregation task. Does not affect results.
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for CLI runs. The library itself works with any session."""
    builder = SparkSession.builder.appName("cartledger").config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that keeps task size bounded for ``row_count`` narrow rows.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory such rows use.
    """
    return max(shuffle_partitions(spark), -(-row_count // ROWS_PER_TASK))


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that ``spark.checkpoint.dir`` names.

    Every executor must see that folder, so only a local session may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartledger-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/cartledger/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationMaterializer:
    """Materializes each iteration of a loop, then deletes the previous iteration's files."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidates the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        path = scratch_path(rows.sparkSession, self._label)
        rows.write.parquet(path)
        if self._path:
            fs, previous_path = get_hadoop_fs_and_path(spark, self._path)
            fs.delete(previous_path, True)
        self._path = path
        return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], action: Callable[[DataFrame], None]
) -> dict[str, object]:
    """Run ``action(rows)``, which must read every row, and collect ``metrics`` in the same pass.

    If ``action`` triggers a shuffle, rows from retried tasks may be double-counted.
    """
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    observation = Observation()
    action(rows.observe(observation, *metric_exprs))
    # When a shuffle is empty, Spark prunes that part of the plan along with its observed metrics.
    has_metrics = observation._jo.getRow().length() > 0
    return observation.get if has_metrics else rows.agg(*metric_exprs).first().asDict()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Call ``work(item)`` for a few items, one thread each, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]

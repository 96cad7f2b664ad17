"""A lookup index for large string sets, stored as sorted 64-bit digests in memory-mapped files.

All workers on an executor share one copy through the page cache, and a lookup reads only the pages
its binary search touches. Each digest is stored with its key, so collisions never cause false matches.
"""

from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from cartledger.llm.arrays import concat_ranges
from cartledger.llm.tasks import Columns, map_buckets
from cartledger.session import scratch_path
from cartledger.sources.folders import write_file


def publish_digests(entries: DataFrame, num_segments: int) -> list[str]:
    """Distribute ``entries`` (``digest``, ``key``, ``value``) to all executors as segment files.

    Tasks sort and serialize the segments. The driver then writes them one at a time to shared
    storage, so executors that join later can also fetch them.
    """
    spark = entries.sparkSession
    segment_expr = pmod("digest", lit(num_segments))
    segments_df = map_buckets(
        entries,
        segment_expr,
        _serialize_segment,
        "segment int, content binary",
        num_segments,
    )
    file_names = [""] * num_segments
    for segment_id, content in segments_df.toLocalIterator():
        path = scratch_path(spark, "digests")
        spark.sparkContext.addFile(write_file(spark, path, content))
        file_names[segment_id] = PurePosixPath(path).name
    return file_names


class DigestIndex:
    """Executor-side reader for the files written by :func:`publish_digests`."""

    def __init__(self, file_names: Sequence[str]):
        self._segment_count = len(file_names)
        self._segments = {
            segment_id: pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(
                0
            )
            for segment_id, name in enumerate(file_names)
            if name
        }

    def lookup(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or None if the key is missing."""
        values = np.full(len(digests), None, object)
        for probe_indices, candidates in self._equal_digests(digests):
            is_match = pc.equal(candidates["key"], keys.take(probe_indices)).to_numpy(
                zero_copy_only=False
            )
            values[probe_indices[is_match]] = candidates["value"].to_numpy(
                zero_copy_only=False
            )[is_match]
        return values

    def _equal_digests(
        self, digests: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """For each segment, yield probe indices and the entries with matching digests."""
        segment_ids = digests % self._segment_count
        for segment_id, segment in self._segments.items():
            probe_indices = np.flatnonzero(segment_ids == segment_id)
            sorted_digests = segment["digest"].to_numpy()
            starts = np.searchsorted(sorted_digests, digests[probe_indices], "left")
            match_counts = (
                np.searchsorted(sorted_digests, digests[probe_indices], "right")
                - starts
            )
            yield np.repeat(probe_indices, match_counts), segment.take(
                concat_ranges(starts, match_counts)
            )


def _serialize_segment(entries: pa.RecordBatch) -> Columns:
    sorted_entries = entries.select(["digest", "key", "value"]).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_entries.schema) as writer:
        writer.write_batch(sorted_entries)
    return {"segment": entries["bucket"][:1], "content": [sink.getvalue().to_pybytes()]}

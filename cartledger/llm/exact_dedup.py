"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and
selects the ID to keep for each. These IDs are broadcast, so their duplicates are detected map-side.
The remaining rows have no large groups and are shuffled by digest.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    sha2,
    unhex,
)

from cartledger.llm.documents import wrap_rows, text_or_empty
from cartledger.llm.tasks import add_library_to_worker_path, stored

# Fraction of rows at which a text is a heavy hitter. Affects the execution strategy, not results.
HEAVY_HITTER_FRACTION = 1e-4

type Normalizer = Callable[[Column], Column]


def mark_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    Texts are duplicates if they are identical after ``normalize``; null is treated as empty. Exactly
    one row per group is kept, even among identical rows: one with the highest ID, nulls ranking lowest.
    """
    digests_df = stored(docs.select("doc_id", _digest(normalize)), "digests")
    joined_df = digests_df.join(
        broadcast(find_heavy_hitters(digests_df, heavy_share)), "digest", "left"
    )

    digest_window = Window.partitionBy("digest")
    candidates_df = joined_df.filter(_is_keep_candidate()).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": coalesce("group_size", count("*").over(digest_window)),
            "kept": F.row_number().over(digest_window.orderBy(desc("doc_id"))) == 1,
        }
    )
    heavy_duplicates_df = joined_df.filter(~_is_keep_candidate()).withColumn(
        "kept", lit(False)
    )
    marked_df = candidates_df.unionByName(heavy_duplicates_df)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`mark_duplicates` unchanged."""
    wrapped_df = wrap_rows(docs, "doc_id", _digest(normalize))
    heavy_hitters_df = find_heavy_hitters(
        stored(wrapped_df.drop("row"), "digests"), heavy_share
    )
    candidates_df = wrapped_df.join(
        broadcast(heavy_hitters_df), "digest", "left"
    ).filter(_is_keep_candidate())
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"))
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests_df: DataFrame, min_share: float) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` per duplicate digest in at least ``min_share`` of rows.

    With ``2 / min_share`` counters, the summaries undercount a heavy hitter by less than half, so
    there are no false negatives and at most ``2 / min_share`` candidates are broadcast.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The heavy share must be above 0 and at most 1, not {min_share}."
        )
    min_group_size = max(min_share * digests_df.count(), 2)
    summarize = partial(misra_gries, counters=math.ceil(2 / min_share))
    add_library_to_worker_path(digests_df.sparkSession)
    candidates_df = (
        digests_df.select("digest")
        .mapInArrow(summarize, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .filter(col("seen") > min_group_size / 2)
    )
    heavy_hitters_df = (
        digests_df.join(broadcast(candidates_df), "digest", "semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") >= min_group_size)
    )
    return stored(heavy_hitters_df, "heavy-digests")


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests; ``seen`` undercounts by at most ``rows / (counters + 1)``.

    Each batch is merged into the summary as in Agarwal et al., "Mergeable Summaries" (2012).
    """
    digests = pa.array([], pa.binary())
    counts = np.zeros(0)
    for batch in batches:
        combined = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        counts = np.bincount(
            combined.indices, np.concatenate([counts, np.ones(len(batch))])
        )
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        digests = combined.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    yield pa.record_batch({"digest": digests, "seen": counts.astype(np.int64)})


def _digest(normalize: Normalizer | None) -> Column:
    text = normalize(text_or_empty()) if normalize else text_or_empty()
    return unhex(sha2(text, 256)).alias("digest")


def _is_keep_candidate() -> Column:
    return isnull("group_size") | col("doc_id").eqNullSafe(col("keep_id"))

"""Tests for exact deduplication across heavy-hitter thresholds."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lower, when

from cartledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_duplicates,
    misra_gries,
)
from tests.llm.corpora import make_docs_df, with_colliding_values
from tests.support import assert_same_rows


def expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    for ids in ids_by_digest.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "heavy_share", [0.001, 0.15, 1], ids=["all heavy", "some", "none"]
)
def test_keeps_one_row_per_text(odd_rows, odd_docs, heavy_share):
    expected = expected_dedup_rows(odd_rows)
    text_by_digest = {
        hashlib.sha256((text or "").encode()).digest(): text or ""
        for _, text in odd_rows
    }
    unique_rows = [
        (doc_id, text_by_digest[digest])
        for doc_id, *_, is_kept, digest in expected
        if is_kept
    ]

    assert_same_rows(mark_duplicates(odd_docs, heavy_share=heavy_share), expected)
    assert_same_rows(
        drop_exact_duplicates(odd_docs, heavy_share=heavy_share),
        with_colliding_values(unique_rows),
    )


def test_deduplicates_on_normalized_text(spark):
    docs = make_docs_df(spark, [(1, "A"), (2, "a"), (3, "b")])
    assert_same_rows(drop_exact_duplicates(docs, normalize=lower), [(2, "a"), (3, "b")])


def test_only_verified_heavy_hitters_are_broadcast(spark):
    row_id = col("id")
    text = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 60 == 1, "in")
        .when(row_id % 120 == 2, "just out")
    )
    digests = spark.range(60_000, numPartitions=6).select(
        row_id.alias("doc_id"),
        coalesce(text, row_id.cast("string")).cast("binary").alias("digest"),
    )
    assert_same_rows(
        find_heavy_hitters(digests, 0.01),
        [(b"hot", 59_997, 20_000), (b"in", 59_941, 1000)],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("aaaaabbbcdefghij"), min_size=1)),
    st.integers(1, 5),
)
def test_misra_gries_counts_are_within_error_bound(batches, num_counters):
    exact = Counter(letter.encode() for batch in batches for letter in batch)

    (summary,) = misra_gries(
        (pa.record_batch({"digest": batch}) for batch in batches), num_counters
    )

    estimated = Counter(
        dict(zip(summary["digest"].to_pylist(), summary["seen"].to_pylist()))
    )
    assert len(estimated) <= num_counters
    assert all(
        0 <= n - estimated[key] <= exact.total() / (num_counters + 1)
        for key, n in exact.items()
    )

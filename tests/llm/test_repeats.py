"""Test suffix sorting and duplicate span removal against a brute-force reference."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm import queries, repeats
from cartledger.llm.repeats import (
    AnchorPass,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from cartledger.llm.suffix_sort import HASH_BASE, HashedText, sort_suffixes
from tests.llm import plain
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_sample_rows,
    with_colliding_values,
)
from tests.support import assert_same_rows


def expected_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    spans_per_doc = plain.find_repeated_spans([text for _, text in rows], min_bytes)
    return [
        (
            doc_id,
            len((text or "").encode()),
            spans,
            b"".join(plain.split_around_spans(text, spans)),
        )
        for (doc_id, text), spans in zip(rows, spans_per_doc, strict=True)
    ]


# With base 1 the hash is the sum of the bytes, so all anagrams collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound hash", "colliding hash"])
@settings(deadline=None, database=None)
@given(text=st.text("abc", min_size=1, max_size=60), group_size=st.integers(1, 60))
def test_suffix_order_and_lcp_are_exact(base, text, group_size):
    starts = np.arange(len(text))
    lengths = np.minimum(len(text) - starts, 9)
    groups = starts // group_size
    hashed_text = HashedText(np.frombuffer(text.encode(), np.uint8), base)

    suffix_array = sort_suffixes(hashed_text, starts, lengths, groups)

    suffixes = [
        (groups[start], text[start : start + 9])
        for start in np.argsort(suffix_array.ranks)
    ]
    assert suffixes == sorted(suffixes)
    assert suffix_array.common[1:].tolist() == [
        len(os.path.commonprefix([suffix, next_suffix])) if group == next_group else -1
        for (group, suffix), (next_group, next_suffix) in zip(suffixes, suffixes[1:])
    ]


def test_edge_case_documents_match_reference(odd_rows, odd_docs):
    expected = expected_repeats(odd_rows, 400)
    deduplicated_rows = [
        (doc_id, remaining_bytes.decode() if spans else text)
        for (doc_id, text), (*_, spans, remaining_bytes) in zip(
            odd_rows, expected, strict=True
        )
    ]
    assert_same_rows(find_duplicate_spans(odd_docs), expected)
    assert_same_rows(
        remove_duplicate_spans(odd_docs), with_colliding_values(deduplicated_rows)
    )


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    def make_passage(seed: int, length: int) -> str:
        return random.Random(seed).randbytes(length).hex()[:length]

    rows = [
        (1, f"<{make_passage(1, 400)}>{make_passage(2, 399)}>"),
        (2, f"[{make_passage(2, 399)}]{make_passage(1, 400)}]"),
        (3, make_passage(3, 600)),
        (4, "-" * 200 + make_passage(3, 600)[:300]),
        (5, make_passage(3, 600)[300:] + "+" * 200),
        (6, "x" * 400),
        (7, "y" * 401),
    ]
    duplicates_df = find_duplicate_spans(make_docs_df(spark, rows).coalesce(1)).filter(
        "size(spans) > 0"
    )
    expected = [(1, [(1, 401)]), (2, [(401, 801)]), (7, [(0, 401)])]
    assert_same_rows(duplicates_df.select("doc_id", "spans"), expected)


@pytest.mark.parametrize(("width", "crowd"), [(16, 3), (16, 10**9), (90, 4)])
def test_skewed_anchors_and_small_chunks_do_not_affect_results(
    spark, monkeypatch, width, crowd
):
    rng = random.Random(5)
    shared_text = generate_text("shared", 40)
    fragment_factories = [
        lambda: shared_text[rng.randrange(60) : rng.randrange(60, 240)],
        lambda: rng.choice(["a", "ab", "abc é"]) * rng.randrange(150),
        lambda: "".join(rng.choices("ab", k=rng.randrange(40))),
    ]
    rows = [
        (n, "".join(rng.choice(fragment_factories)() for _ in range(4)))
        for n in range(60)
    ]
    rows += [(100 + n, rows[0][1]) for n in range(30)]
    monkeypatch.setattr(repeats, "PIECE_BYTES", 150)

    assert_same_rows(
        find_duplicate_spans(make_docs_df(spark, rows), width, crowd),
        expected_repeats(rows, width),
    )


def test_passage_shared_by_all_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    oversized_sort_count = spark.sparkContext.accumulator(0)

    class AnchorPassSpy(AnchorPass):
        def _sort_stretches(self, segments):
            oversized_sort_count.add(
                int(np.unique(segments["anchor"], return_counts=True)[1].max() > 150)
            )
            return super()._sort_stretches(segments)

    monkeypatch.setattr(repeats, "AnchorPass", AnchorPassSpy)
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {generate_text('shared', 110)} {generate_text(-n - 1, 50)}",
        )
        for n in range(400)
    ]

    assert_same_rows(
        find_duplicate_spans(make_docs_df(spark, rows), crowd=64),
        expected_repeats(rows, 400),
    )
    assert oversized_sort_count.value == 0


def test_span_removal_leaves_no_partial_utf8_characters(spark):
    # In UTF-8, "é" and "ĩ" share their last byte; "€" and "₭" share their leading bytes.
    rows = [(1, "aé-shared-€b"), (2, "cĩ-shared-₭d")]
    assert_same_rows(
        remove_duplicate_spans(make_docs_df(spark, rows), min_bytes=8),
        [(1, "ab"), (2, "cd")],
    )


def test_sample_duplicate_spans_match_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in expected_repeats(
            read_sample_rows(sample_dir), 400
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)

"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartledger.llm import linking, queries
from cartledger.llm.linking import cluster_matching_nodes
from cartledger.llm.minhash import MinHashScheme
from cartledger.llm.near_dedup import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_candidate_clusters,
)
from cartledger.llm.rare_shingles import split_by_rare_shingles
from cartledger.schemas import build_schema
from tests.llm import plain
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_sample_rows,
    with_colliding_values,
)
from tests.support import assert_same_rows, make_df

STRICT_SCHEME = MinHashScheme(similarity=0.85)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(prefix: str, start: int, num_shingles: int) -> str:
    """Build a text with ``num_shingles`` shingles, shared where same-prefix ranges overlap."""
    return " ".join(f"{prefix}{n}" for n in range(start, start + num_shingles + 4))


def test_edge_case_clusters_match_reference(odd_rows, odd_docs):
    assert_same_rows(
        mark_near_duplicates(odd_docs), plain.expected_near_dedup_rows(odd_rows, 80)
    )


def test_keeps_one_row_per_cluster(odd_rows, odd_docs):
    expected = {
        row
        for row, (*_, is_kept) in zip(
            odd_rows, plain.expected_near_dedup_rows(odd_rows, 80)
        )
        if is_kept
    }
    assert_same_rows(drop_near_duplicates(odd_docs), with_colliding_values(expected))


@pytest.mark.parametrize(
    "crowd_blocks", [linking.CROWD_BLOCKS, 0], ids=["tiled", "split"]
)
def test_chains_large_clusters_and_threshold_pairs_match_reference(
    spark, monkeypatch, crowd_blocks
):
    monkeypatch.setattr(linking, "CROWD_BLOCKS", crowd_blocks)
    at_threshold = [
        make_numbered_text("a", 0, 100),
        make_numbered_text("a", 0, 85).upper(),
    ]
    below_threshold = [make_numbered_text("b", 0, 100), make_numbered_text("b", 0, 84)]
    chain = [make_numbered_text("c", 7 * step, 100) for step in range(30)]
    edited_variants = [
        apply_random_edits(generate_text("crowd", 200), seed, seed % 5 + 1)
        for seed in range(120)
    ]
    texts = [*at_threshold, *below_threshold, *chain, *edited_variants]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))

    marked = mark_near_duplicates(
        make_docs_df(spark, rows), STRICT_SCHEME, block_members=8
    )

    assert_same_rows(marked, plain.expected_near_dedup_rows(rows, 85))


def test_templated_pages_need_about_one_comparison_each(spark):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingScheme(MinHashScheme):
        def similar_texts(self, texts):
            matches = super().similar_texts(texts)
            return lambda left, right: comparisons.add(len(left)) or matches(
                left, right
            )

    template = generate_text("template", 150)
    pages = [
        f"{template} {make_numbered_text(f'page{n}-', 0, 36)}" for n in range(1500)
    ]
    rows = list(enumerate(pages + [f"{page} and more" for page in pages[:200]]))

    marked = mark_near_duplicates(
        make_docs_df(spark, rows), CountingScheme(similarity=0.85)
    )

    assert_same_rows(
        marked.select("doc_id", "component_id"), [(n, n % 1500) for n, _ in rows]
    )
    assert comparisons.value < 2 * len(rows)


def test_large_group_sharing_a_chunk_forms_one_candidate_cluster(spark):
    signatures = np.random.default_rng(0).integers(
        0, 256, (1100, STRICT_SCHEME.signature_bytes), np.uint8
    )
    signatures[:, : STRICT_SCHEME.chunk_bytes] = 0
    nodes = make_df(
        spark,
        enumerate(map(bytes, signatures)),
        build_schema(node="long", signature="binary"),
    )

    components = dict(
        find_candidate_clusters(nodes, STRICT_SCHEME)
        .select("node", "component")
        .collect()
    )

    assert plain.group_keys_by_label(components) == {frozenset(range(1100))}


@pytest.mark.parametrize("percent", [50, 85])
def test_split_by_rare_shingles_keeps_near_duplicates_together(spark, percent):
    rng = random.Random(percent)
    texts = [
        make_numbered_text(f"w{n // 3}-", rng.randint(0, 3), rng.randint(1, 40))
        for n in range(900)
    ]
    texts += [
        make_numbered_text("a", 0, 100),
        make_numbered_text("a", 0, percent),
        "",
        "few words",
        "Few words",
    ]
    texts += [
        make_numbered_text("b", start, 100 + percent) for start in (0, 100 - percent)
    ]
    items = [(node, text.encode()) for node, text in enumerate(texts)]
    nodes = make_df(spark, items, build_schema(node="long", item="binary"))

    group_by_node = dict(
        split_by_rare_shingles(nodes, MinHashScheme(percent / 100)).collect()
    )

    expected = plain.expected_near_dedup_rows(list(enumerate(texts)), percent)
    edges = [(node, root) for node, _, root, is_root in expected if not is_root]
    assert len(edges) > 20 and all(
        group_by_node[node] == group_by_node[root] for node, root in edges
    )


def test_shingle_sets_respect_array_slice_offset():
    texts = pa.array([generate_text(n, 30).upper().encode() for n in range(5)])
    np.testing.assert_equal(
        STRICT_SCHEME.shingle_sets(texts[2:]), STRICT_SCHEME.shingle_sets(texts)[2:]
    )


def test_sample_clusters_match_reference(spark, sample_dir):
    expected = plain.expected_near_dedup_rows(read_sample_rows(sample_dir), 85)
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)


def test_finds_pairs_within_hamming_distance_regardless_of_mismatch_positions(spark):
    rng, signatures = np.random.default_rng(0), []
    for single_mismatch_chunk in range(STRICT_SCHEME.chunks + 1):
        original = rng.integers(
            0, 256, (STRICT_SCHEME.chunks, STRICT_SCHEME.chunk_bytes), np.uint8
        )
        mutated = original.copy()
        for chunk in range(STRICT_SCHEME.chunks):
            num_mismatches = 1 if chunk == single_mismatch_chunk else 2
            mutated[
                chunk,
                rng.choice(STRICT_SCHEME.chunk_bytes, num_mismatches, replace=False),
            ] ^= 0xFF
        signatures += [original.tobytes(), mutated.tobytes()]
    nodes = make_df(
        spark, enumerate(signatures), build_schema(node="long", signature="binary")
    )

    components = dict(
        find_candidate_clusters(nodes, STRICT_SCHEME)
        .select("node", "component")
        .collect()
    )

    expected_pairs = {
        frozenset([2 * n, 2 * n + 1]) for n in range(STRICT_SCHEME.chunks)
    }
    assert plain.group_keys_by_label(components) == expected_pairs


@pytest.mark.parametrize("shingles", [37, 3700])
def test_signature_distances_match_binomial_mean_and_variance(shingles):
    shift = shingles * 3 // 37
    texts = [
        make_numbered_text(f"w{n}-", start, shingles)
        for n in range(200)
        for start in (0, shift)
    ]
    signatures = np.array(
        [
            list(signature)
            for signature in STRICT_SCHEME.sketch(pa.array(texts))["signature"]
        ]
    )

    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)

    assert distances.mean() == pytest.approx(
        0.15 * STRICT_SCHEME.signature_bytes, rel=0.05
    )
    assert distances.var() == pytest.approx(
        0.15 * 0.85 * STRICT_SCHEME.signature_bytes, rel=0.3
    )


def test_large_group_needs_few_comparisons_per_node(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_equality_matcher(items: pa.Array):
        values = items.to_numpy(zero_copy_only=False)

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            comparisons.add(len(left))
            return values[left] == values[right]

        return matches

    item_expr = "binary(IF(id < 3, 'x', 'y')) AS item"
    nodes = spark.range(20_000).selectExpr(
        "id AS node", "sequence(1L, 20L) AS groups", item_expr, "id AS centrality"
    )
    components = dict(cluster_matching_nodes(nodes, make_equality_matcher).collect())

    assert plain.group_keys_by_label(components) == {
        frozenset(range(3)),
        frozenset(range(3, 20_000)),
    }
    assert comparisons.value <= 20_000 + 3 * 19_997 + 3 * 20


@pytest.mark.parametrize("few_links", [0, 20, 10**6])
def test_clusters_long_chains_regardless_of_edge_count_threshold(
    spark, monkeypatch, few_links
):
    monkeypatch.setattr(linking, "FEW_LINKS", few_links)
    nodes = spark.range(120).selectExpr(
        "id AS node",
        "array(id, id + 2) AS groups",
        "binary('') AS item",
        "0 AS centrality",
    )
    components = cluster_matching_nodes(
        nodes, lambda _: lambda left, _: np.ones(len(left), bool)
    )
    expected_chains = {frozenset(range(start, 120, 2)) for start in (0, 1)}
    assert plain.group_keys_by_label(dict(components.collect())) == expected_chains

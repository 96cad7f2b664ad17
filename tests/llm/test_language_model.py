"""Tests for the interpolated language model, using reference counts and held-out text."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartledger.llm import queries
from cartledger.llm.language_model import fit_language_model, maximize_likelihood
from tests.llm import plain
from tests.llm.corpora import make_docs_df, read_sample_rows
from tests.support import assert_same_rows


def expected_scores(rows: list[tuple], is_training, weights) -> list[tuple]:
    model = plain.NgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], len(weights)
    )
    return [
        (
            doc_id,
            not is_training(doc_id),
            len(model.events(text)),
            sum(ngram[-1:] in model.ngrams for ngram in model.events(text)),
            model.contexts[()],
            model.base_score(text),
            model.score(text, weights),
        )
        for doc_id, text in rows
    ]


def test_edge_case_scores_match_reference_with_small_blocks(odd_rows, odd_docs):
    model = fit_language_model(odd_docs, col("doc_id") != 9, order=3, block_bytes=500)
    expected = expected_scores(
        odd_rows, lambda doc_id: doc_id not in (9, None), model.weights
    )
    assert_same_rows(model.scores().drop("perplexity"), expected)


def test_scores_are_zero_without_training_rows(spark):
    scores = fit_language_model(make_docs_df(spark, [(1, "a b")]), lit(False)).scores()
    assert_same_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_interpolation_weights_maximize_validation_likelihood(spark, sample_dir):
    rows = read_sample_rows(sample_dir)[:300]
    reference = plain.NgramModel(
        [text for _, text in rows if not plain.is_deleted(text)], 2
    )
    validation_texts = [text for _, text in rows if plain.is_deleted(text)]

    def log_likelihood(*weights: np.ndarray) -> float:
        return sum(reference.score(text, weights) for text in validation_texts)

    unigram, bigram = fit_language_model(make_docs_df(spark, rows), lit(True)).weights

    for factor in (0.95, 1.05):
        assert log_likelihood(unigram) > log_likelihood(unigram * factor)
        assert log_likelihood(unigram, bigram) > log_likelihood(
            unigram, bigram * factor
        )
    vocabulary = [ngram[0] for ngram in reference.ngrams if len(ngram) == 1]
    next_word_probs = [
        reference.probability(("the", w), (unigram, bigram))
        for w in [*vocabulary, "?!"]
    ]
    assert sum(next_word_probs) == pytest.approx(1)


def test_fits_maximum_likelihood_weight_per_bucket():
    buckets = np.array([2, 2, 4, 4])
    token_counts = np.array([2e6, 8e6, 6e6, 4e6])
    weights = maximize_likelihood(buckets, np.array([1e9, 0, 1e9, 0]), token_counts)
    assert weights[:6] == pytest.approx([0, 0.2, 0.2, 0.4, 0.6, 0.6], abs=1e-6)


def test_model_outperforms_baseline_on_held_out_sample(spark, sample_dir):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scores = queries.language_model_scores(spark, sample_dir).collect()

    expected = expected_scores(
        read_sample_rows(sample_dir), is_training, [np.zeros(64)]
    )
    assert_same_rows([row[:6] for row in scores], [row[:6] for row in expected])
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )

"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from a uniform distribution, each order interpolates its maximum-likelihood estimate with
the next lower order::

    p[n](word | context) = weight * count(context, word) / count(context) + (1 - weight) * p[n - 1]

The weight depends on the context's frequency, bucketed by powers of two. To fit it, part of the
training data (the deleted split) is excluded from the counts, and expectation-maximization (EM)
finds the weights that maximize that split's likelihood. Scoring then uses all training counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, when

from cartledger.llm.arrays import segment_sums
from cartledger.llm.documents import text_or_empty
from cartledger.llm.ngram_counts import (
    BLOCK_BYTES,
    CountedBlock,
    CountedCorpus,
    DataSplit,
)
from cartledger.llm.tasks import Columns

# One in N training texts is assigned to the deleted split to fit the weights.
DELETED_SPLIT_MODULUS = 10
CONTEXT_BUCKETS = 64
# A token affects a weight only through the ratio of the two estimates. Ratios are quantized into
# this many bins per power of two, which bounds the histogram size regardless of corpus size.
RATIO_STEPS = 64
MIN_RATIO = 2.0**-64
EM_TOLERANCE = 1e-9
# Additive smoothing pseudocount for the unigram baseline.
BASELINE_PRIOR = 0.1

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class InterpolatedModel:
    """Corpus n-gram counts and ``weights[n - 1][bucket]``, the interpolation weight of order n."""

    corpus: CountedCorpus
    weights: list[np.ndarray]

    def scores(self) -> DataFrame:
        """Score every training and held-out document, returning rows with ``SCORE_SCHEMA``.

        ``score`` is the log10 probability of the text and is always finite. ``base_score`` is the
        same under an additively smoothed unigram model, and ``n_known`` counts the tokens seen in
        training. Null or empty text is scored as a single end token.
        """
        return self.corpus.map_all(partial(_score_block, self.weights), SCORE_SCHEMA)


def fit_language_model(
    docs: DataFrame, is_training: Column, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> InterpolatedModel:
    """Fit a model on the ``docs`` where ``is_training`` is true; the rest are only scored.

    Duplicate rows are all counted. The deleted split is assigned by text checksum, so duplicates
    cannot leak into the retained split. With no training rows, every token is unknown and scores 0.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}.")
    is_deleted = crc32(text_or_empty()) % DELETED_SPLIT_MODULUS == 0
    split = when(is_training & is_deleted, DataSplit.DELETED.value)
    split = split.when(is_training, DataSplit.RETAINED.value).otherwise(
        DataSplit.HELD_OUT.value
    )
    corpus = CountedCorpus(docs, split, order, block_bytes)

    weights = []
    for _ in range(order):
        build_histogram = partial(_ratio_histogram, tuple(weights))
        histograms_df = corpus.map_deleted(
            build_histogram, "bucket long, step long, tokens long"
        )
        rows = histograms_df.groupBy("bucket", "step").sum("tokens").collect()
        bucket, step, token_counts = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        weights.append(
            maximize_likelihood(bucket, 2.0 ** (step / RATIO_STEPS), token_counts)
        )
    return InterpolatedModel(corpus, weights)


def maximize_likelihood(
    bucket: np.ndarray, ratio: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM, given the ``ratio`` of higher- to lower-order estimates.

    A pseudocount of 0.5 per component keeps weights away from 0 and 1. Empty buckets are interpolated
    from their neighbors, and bucket 0 (unseen contexts) backs off entirely to the lower order.
    """
    bucket_totals = np.bincount(bucket, token_counts, CONTEXT_BUCKETS)
    weights = np.full(CONTEXT_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > EM_TOLERANCE:
        weighted_ratio = weights[bucket] * ratio
        expected_counts = (
            token_counts * weighted_ratio / (weighted_ratio + 1 - weights[bucket])
        )
        new_weights = (np.bincount(bucket, expected_counts, CONTEXT_BUCKETS) + 0.5) / (
            bucket_totals + 1
        )
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    if len(observed_buckets := np.flatnonzero(bucket_totals)):
        weights = np.interp(
            np.arange(CONTEXT_BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0
    return weights


def _ml_estimates(block: CountedBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context bucket and maximum-likelihood probability at order ``n``."""
    context_counts = block.context_counts(n)
    _, bucket = np.frexp(context_counts)
    return bucket, block.counts[n - 1] / np.maximum(context_counts, 1)


def _probabilities(block: CountedBlock, weights: Sequence[np.ndarray]) -> np.ndarray:
    probabilities = np.full(block.offsets[-1], 1 / (block.totals.distinct_tokens + 1))
    for n, bucket_weights in enumerate(weights, start=1):
        bucket, estimate = _ml_estimates(block, n)
        probabilities += bucket_weights[bucket] * (estimate - probabilities)
    return probabilities


def _ratio_histogram(
    lower_weights: Sequence[np.ndarray], block: CountedBlock
) -> Columns:
    bucket, estimate = _ml_estimates(block, len(lower_weights) + 1)
    ratio = np.maximum(estimate / _probabilities(block, lower_weights), MIN_RATIO)
    step = np.rint(RATIO_STEPS * np.log2(ratio)).astype(np.int64)
    bins, token_counts = np.unique(
        (step * CONTEXT_BUCKETS + bucket)[bucket > 0], return_counts=True
    )
    return {
        "bucket": bins % CONTEXT_BUCKETS,
        "step": bins // CONTEXT_BUCKETS,
        "tokens": token_counts,
    }


def _score_block(weights: Sequence[np.ndarray], block: CountedBlock) -> Columns:
    totals = block.totals
    unigram_counts = block.counts[0]
    doc_starts = block.offsets[:-1]
    smoothed_total = totals.tokens + BASELINE_PRIOR * (totals.distinct_tokens + 1)
    baseline = (unigram_counts + BASELINE_PRIOR) / smoothed_total
    scores = np.add.reduceat(np.log10(_probabilities(block, weights)), doc_starts)
    return {
        "doc_id": block.doc_ids,
        "held_out": np.full(len(doc_starts), block.role == DataSplit.HELD_OUT),
        "n_tokens": np.diff(block.offsets),
        "n_known": segment_sums(unigram_counts > 0, block.offsets),
        "train_tokens": np.full(len(doc_starts), totals.tokens),
        "base_score": np.add.reduceat(np.log10(baseline), doc_starts),
        "score": scores,
        "perplexity": 10 ** (-scores / np.diff(block.offsets)),
    }

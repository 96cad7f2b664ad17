"""A quality filter that scores how closely a text resembles trusted text versus the raw corpus.

Word unigrams, word bigrams and byte trigrams are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted on the trusted documents and one on all documents. A text's
score is the mean log-likelihood ratio of its n-grams, following Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023), but with a threshold instead of sampling.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, isnotnull, lit

from cartledger.llm.arrays import binary_buffers, segment_ids, mix64, segment_sums
from cartledger.llm.documents import wrap_rows, select_texts, text_or_empty
from cartledger.llm.tasks import add_library_to_worker_path, text_slices
from cartledger.llm.words import EncodedWords

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Trusted counts are smoothed with the raw distribution as a prior, weighted as this many n-grams.
PRIOR_NGRAMS = 4 * BUCKETS
# In nats per n-gram. A typical trusted text scores just above 0.
MIN_SCORE = -0.2

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# Maximum number of trusted ids to broadcast. Larger sets use a shuffle join, with the same result.
BROADCAST_IDS = 1_000_000

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " score double"
)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio of the trusted documents to all ``docs``.

    ``trusted_ids`` has a ``doc_id`` column; duplicate, null and unmatched ids have no effect. With
    no trusted text every log ratio is 0, so only the base rules reject documents.
    """
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    if trusted_ids.count() <= BROADCAST_IDS:
        trusted_flags = broadcast(trusted_flags)
    add_library_to_worker_path(docs.sparkSession)
    bucket_counts = (
        select_texts(docs)
        .join(trusted_flags, "doc_id", "left")
        .select("text", isnotnull("trusted").alias("trusted"))
        .mapInArrow(_count_ngrams, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .sum("raw", "trusted")
    )
    raw_freqs = np.ones(BUCKETS)
    trusted_counts = np.zeros(BUCKETS)
    for bucket, raw_count, trusted_count in bucket_counts.collect():
        raw_freqs[bucket] += raw_count
        trusted_counts[bucket] = trusted_count
    raw_freqs /= raw_freqs.sum()
    return np.log(
        (trusted_counts / raw_freqs + PRIOR_NGRAMS)
        / (trusted_counts.sum() + PRIOR_NGRAMS)
    )


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, the ``METRICS_SCHEMA`` columns, ``base_failed`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than ten words (including null and empty texts), or
    if over 20% of its words fall in five-word windows repeated within the text. Any other text is
    kept if its ``score`` is at least ``min_score``, so identical texts get the same result. A text
    without n-grams scores 0.
    """
    metrics = _with_metrics(select_texts(docs), log_ratios)
    return metrics.withColumns(
        {"base_failed": _fails_base_rules(), "kept": _passes_quality_filter(min_score)}
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, unchanged and without a shuffle."""
    return (
        _with_metrics(wrap_rows(docs, text_or_empty()), log_ratios)
        .where(_passes_quality_filter(min_score))
        .select("row.*")
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _passes_quality_filter(min_score: float) -> Column:
    return ~_fails_base_rules() & (col("score") >= min_score)


def _with_metrics(rows: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Replace the ``text`` column of ``rows`` with the ``METRICS_SCHEMA`` columns."""
    ratios_broadcast = rows.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(METRICS_SCHEMA)
    def metrics_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(batch[part], ratios_broadcast.value)
                for part in text_slices(batch)
            ]
        )

    add_library_to_worker_path(rows.sparkSession)
    scored = rows.withColumn("measures", metrics_udf("text"))
    return scored.select("*", "measures.*").drop("text", "measures")


def _compute_metrics(batch: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    words = EncodedWords.of(batch)
    data, byte_offsets = binary_buffers(batch)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    log_ratio_sums = np.zeros(len(batch))
    ngram_counts = np.zeros(len(batch))
    for buckets, doc_indices in _hashed_ngrams(batch, words):
        log_ratio_sums += np.bincount(doc_indices, log_ratios[buckets], len(batch))
        ngram_counts += np.bincount(doc_indices, minlength=len(batch))
    return pa.record_batch(
        {
            "n_words": words.lengths,
            "word_chars": segment_sums(word_lengths[words.codes], words.offsets),
            "n_symbols": segment_sums(
                np.isin(np.arange(256), list(SYMBOLS))[data], byte_offsets
            ),
            "n_dup_lines": _count_duplicate_lines(batch),
            "n_repeat_words": _count_repeated_words(words),
            "score": log_ratio_sums / np.maximum(ngram_counts, 1),
        }
    ).to_struct_array()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, trusted_counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for part in text_slices(batch["text"]):
            texts = batch["text"][part]
            for buckets, doc_indices in _hashed_ngrams(texts, EncodedWords.of(texts)):
                raw_counts += np.bincount(buckets, minlength=BUCKETS)
                trusted_counts += np.bincount(
                    buckets[is_trusted[part][doc_indices]], minlength=BUCKETS
                )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "trusted": trusted_counts[nonzero],
        }
    )


def _hashed_ngrams(
    batch: pa.Array, words: EncodedWords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket and document index of every occurrence."""
    data, byte_offsets = binary_buffers(batch)
    word_units = words.vocabulary_hashes()[words.codes], segment_ids(words.offsets)
    byte_units = mix64(np.arange(1, 257, dtype=np.uint64))[data], segment_ids(
        byte_offsets
    )
    for (unit_hashes, doc_indices), n in (
        (word_units, 1),
        (word_units, 2),
        (byte_units, 3),
    ):
        hashes = unit_hashes
        for step in range(1, n):
            hashes = hashes[:-1] * np.uint64(31) + unit_hashes[step:]
        in_same_doc = doc_indices[: len(hashes)] == doc_indices[n - 1 :]
        yield (hashes[in_same_doc] >> 64 - BUCKET_BITS).view(np.int64), doc_indices[
            n - 1 :
        ][in_same_doc]


def _count_duplicate_lines(batch: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    split = pc.split_pattern(batch, "\n")
    lines = split.values.dictionary_encode()
    offsets = split.offsets.to_numpy()
    codes = lines.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = pd.Index(
        segment_ids(offsets) * len(is_non_blank) + codes
    ).duplicated()
    return segment_sums(is_duplicate & is_non_blank[codes], offsets)


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text covered by windows that occur more than once in that text."""
    starts, offsets = words.windows(REPEAT_WINDOW)
    window_keys = segment_ids(offsets) * len(starts) + words.window_ids(
        starts, REPEAT_WINDOW
    )
    repeat_starts = starts[pd.Index(window_keys).duplicated(keep=False)]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.offsets)

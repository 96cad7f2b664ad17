"""Tests for the in-memory array and word utilities, using generated input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm.arrays import from_varints, lengths_to_offsets, to_varints
from cartledger.llm.tasks import text_slices
from cartledger.llm.words import WordCache, EncodedWords
from tests.llm import plain

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
def test_varints_round_trip_per_sequence(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    packed = to_varints(
        values, lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))
    )
    assert [
        from_varints(packed[i : i + 1]).tolist() for i in range(len(packed))
    ] == sequences


@no_deadline
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\u00a0é"), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    words = EncodedWords.of(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == list(map(plain.words, texts))


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["", "abc", "a" * 50, "", "ab", "abcd", "abcd", "abcd"])
    assert text_slices(texts, 10) == [slice(0, 3), slice(3, 7), slice(7, 8)]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words: list[str]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(list(map(len, words)), pa.int32())

    cache = WordCache(compute_lengths, max_bytes=100)
    batches = [["a", "bb"], ["ccc", "a"], ["d" * 100], ["a"]]

    assert [cache(pa.array(batch)).to_pylist() for batch in batches] == [
        [1, 2],
        [3, 1],
        [100],
        [1],
    ]
    assert cache_misses == ["a", "bb", "ccc", "d" * 100, "a"]

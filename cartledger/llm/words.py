"""Dictionary encoding of the words in a text batch, so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartledger.llm.arrays import lengths_to_offsets, concat_ranges
from cartledger.llm.tasks import MEGABYTE


@dataclass(frozen=True)
class EncodedWords:
    """Words as indices into ``vocabulary``. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null ``texts`` on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(word_lists.values).to_numpy() > 0
        encoded = word_lists.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def padded(self, counts: np.ndarray | int) -> Self:
        """Right-pad each text with ``counts`` empty strings, which never match a real word."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], counts), len(self.vocabulary)
        )
        return type(self)(vocabulary, codes, lengths_to_offsets(self.lengths + counts))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word n-gram and the offsets grouping them by text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def window_ids(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return zero-based IDs that are equal if and only if the n-grams are identical."""
        ids = np.zeros(len(starts), np.int64)
        for offset in range(width):
            ids, _ = pd.factorize(
                ids * len(self.vocabulary) + self.codes[starts + offset]
            )
        return ids


class WordCache:
    """Cache for an expensive per-word function, cleared when it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 * MEGABYTE
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``words``, computing only cache misses."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        words = words.cast(pa.string())
        # Build the hash table from the batch, since it is smaller than the cache.
        batch_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        )

        is_miss = cache_idx < 0
        new_words = words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays(
            [self._results, self._compute(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_idx)

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.string()), self._compute([])

"""Shingling, b-bit MinHash signatures, and multi-index hashing for similarity search.

A signature keeps one byte of each MinHash value (Li and König, 2010), and signatures are compared
by bytewise Hamming distance. By the pigeonhole principle, signatures split into ``m`` chunks and
within distance ``2m - 1`` have a chunk with at most one mismatch (Norouzi et al., "Multi-Index
Hashing", 2012). Each chunk is indexed once per byte position, with that byte masked, so all such
pairs share a key.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    conv,
    lit,
    sequence,
    shiftleft,
    substring,
    transform,
)

from cartledger.llm.arrays import binary_array, binary_buffers, run_start_mask, mix64
from cartledger.llm.tasks import Columns
from cartledger.llm.words import EncodedWords

# The number of chunk bytes that fit in a key. The higher bits hold the index id.
MAX_CHUNK_BYTES = 6
SHINGLES_PER_STEP = 1024

type PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash scheme for finding texts whose shingle sets reach the Jaccard ``similarity``.

    Signatures are sized so that a pair exactly at the similarity threshold exceeds the distance
    threshold with probability at most ``miss_chance``. More similar pairs are missed far less often.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            0.5 <= self.similarity <= 1
            and self.shingle_words >= 1
            and self.miss_chance > 0
        ):
            raise ValueError(
                f"Need a similarity from 0.5 to 1, and positive other values: {self}"
            )

    @property
    def similarity_ratio(self) -> tuple[int, int]:
        """The similarity threshold as (numerator, denominator), for exact integer comparisons."""
        return (
            Fraction(str(self.similarity)).limit_denominator(10**6).as_integer_ratio()
        )

    @cached_property
    def chunk_bytes(self) -> int:
        """The largest chunk size with about one expected mismatch at the similarity threshold."""
        return max(
            n for n in range(MAX_CHUNK_BYTES + 1) if n * (1 - self.similarity) <= 1.25
        )

    @cached_property
    def chunks(self) -> int:
        """The minimum chunk count that keeps the false negative rate within ``miss_chance``."""
        p_mismatch = (1 - self.similarity) * 255 / 256

        def compute_recall(num_chunks: int) -> float:
            length = num_chunks * self.chunk_bytes
            return math.fsum(
                math.comb(length, k) * p_mismatch**k * (1 - p_mismatch) ** (length - k)
                for k in range(2 * num_chunks)
            )

        return next(n for n in count(1) if 1 - compute_recall(n) <= self.miss_chance)

    @property
    def signature_bytes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_bytes

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which signatures are guaranteed to share an index key."""
        return 2 * self.chunks - 1

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's ``n_shingles``, ``signature`` and ``set_digest`` (shingle set hash)."""
        sets = self._hashed_sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "signature": [self._signature(shingles) for shingles in sets],
            "set_digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each UTF-8 text as signed 64-bit hashes."""
        return [
            hashes.view(np.int64) for hashes in self._hashed_sets(_decode_utf8(texts))
        ]

    def chunk_values(self, signature: Column) -> Column:
        """Split ``signature`` into an array of chunks, as longs with their offset in the high bits."""

        def encode_chunk(chunk_id: Column) -> Column:
            digits = F.hex(
                substring(signature, chunk_id * self.chunk_bytes + 1, self.chunk_bytes)
            )
            prefix = shiftleft(
                chunk_id.cast("long") * self.chunk_bytes, 8 * MAX_CHUNK_BYTES
            )
            return prefix + conv(digits, 16, 10).cast("long")

        return transform(sequence(lit(0), lit(self.chunks - 1)), encode_chunk)

    def index_keys(self, chunk: Column) -> Column:
        """Return an array of index keys for ``chunk``, each with a different byte masked."""
        return array(
            *(
                chunk.bitwiseOR(0xFF << 8 * position)
                + (position << 8 * MAX_CHUNK_BYTES)
                for position in range(self.chunk_bytes)
            )
        )

    def close_signatures(self, signatures: pa.Array) -> PairTest:
        """Return a predicate for pairs of ``signatures`` within the Hamming distance threshold."""
        matrix = binary_buffers(signatures)[0].reshape(-1, self.signature_bytes)
        return (
            lambda left, right: (matrix[left] != matrix[right]).sum(axis=1)
            <= self.max_distance
        )

    def similar_texts(self, texts: pa.Array) -> PairTest:
        """Return a predicate for near-duplicate UTF-8 ``texts``, using exact Jaccard similarity."""
        words, starts, offsets = self._shingles(_decode_utf8(texts))
        sets = _to_sorted_sets(words.window_ids(starts, self.shingle_words), offsets)
        numerator, denominator = self.similarity_ratio
        in_left_set = np.zeros(len(starts), bool)

        def is_similar(left: int, right: int) -> bool:
            in_left_set[sets[left]] = True
            overlap = np.count_nonzero(in_left_set[sets[right]])
            in_left_set[sets[left]] = False
            return overlap * denominator >= numerator * (
                len(sets[left]) + len(sets[right]) - overlap
            )

        return lambda left, right: np.fromiter(
            map(is_similar, left, right), bool, len(left)
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words, starts, offsets = self._shingles(texts)
        word_hashes = words.vocabulary_hashes()[words.codes]
        hashes = np.uint64(0)
        for position in range(self.shingle_words):
            hashes = mix64(hashes + word_hashes[starts + position])
        return _to_sorted_sets(hashes, offsets)

    def _shingles(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
        """Return encoded words and their windows. Short non-empty texts are padded to one shingle."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        padding = np.maximum(self.shingle_words - words.lengths, 0)
        words = words.padded(padding * (words.lengths > 0))
        return words, *words.windows(self.shingle_words)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers (row 0) and increments (row 1), one 32-bit permutation per column."""
        seeds = np.arange(1, 2 * self.signature_bytes + 1, dtype=np.uint64)
        return (mix64(seeds).astype(np.uint32) | 1).reshape(2, -1)

    def _signature(self, shingles: np.ndarray) -> bytes:
        multipliers, increments = self._permutations
        min_hashes = np.full(self.signature_bytes, np.iinfo(np.uint32).max, np.uint32)
        for i in range(0, len(shingles), SHINGLES_PER_STEP):
            permuted = (
                shingles[i : i + SHINGLES_PER_STEP, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8).tobytes()


def _decode_utf8(texts: pa.Array) -> pa.Array:
    """View binary values as strings. Casting a slice would leave offsets that Arrow misreads."""
    return binary_array(*binary_buffers(texts)).view(pa.large_utf8())


def _to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [values[run_start_mask(values)] for values in sorted_segments]

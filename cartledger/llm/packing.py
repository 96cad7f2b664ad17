"""Build unpadded training sequences that never cross document boundaries.

Each document is split into chunks by the binary decomposition of its length. Equal-length chunks
form a bucket from which batches are sampled (Pouransari et al., "Dataset Decomposition", 2024).
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)
from tokenizers import Tokenizer

from cartledger.llm.arrays import binary_array, list_array, lengths_to_offsets
from cartledger.llm.documents import select_texts
from cartledger.llm.tasks import MEGABYTE, Columns, map_texts
from cartledger.llm.words import WordCache, EncodedWords

TOKEN_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"

# Sequence id layout, from high to low bits: bucket, shard within the bucket, position in the shard.
SHARD_BITS = 20
POSITION_BITS = 28
# The tokenizer's output per string is large, so cap the batch size to limit memory use.
STRINGS_PER_CALL = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    max_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and split them into power-of-two sequences.

    Returns one row per sequence: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's token count ``doc_tokens``, the ``tokens`` as little-endian 32-bit ids, and a unique
    ``sequence_id``. Sorting by that id groups rows by bucket, in a pseudorandom order within each
    bucket that is deterministic across clusters.

    A null or empty text yields only ``eos_id``, and duplicate rows each produce their own
    sequences. Set ``word_by_word`` if the tokenizer drops whitespace and never merges across it:
    each distinct word is then encoded only once.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}."
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_and_chunk(batch: pa.RecordBatch) -> Columns:
        encoded = _get_encoder(tokenizer_broadcast.value, word_by_word)(batch["text"])
        offsets = encoded.offsets.to_numpy()
        tokens = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
            TOKEN_DTYPE
        )
        doc_lengths = np.diff(offsets) + 1
        doc_indices, chunk_lengths = decompose_lengths(doc_lengths, max_length)
        chunk_offsets = lengths_to_offsets(chunk_lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "tokens": binary_array(tokens, chunk_offsets * TOKEN_DTYPE.itemsize),
        }

    return _assign_bucket_positions(
        map_texts(select_texts(docs), tokenize_and_chunk, CHUNK_SCHEMA, 4 * MEGABYTE)
    )


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk.

    Each document yields its ``max_length`` chunks first, then one per set bit of the remainder.
    """
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // sizes
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(sizes, len(doc_lengths)), counts.ravel())


def _assign_bucket_positions(chunks: DataFrame) -> DataFrame:
    """Add ``sequence_id``, numbering chunks per length and shard so no task holds a whole bucket."""
    shard = pmod(xxhash64("doc_id", "start", "tokens"), lit(1 << SHARD_BITS))
    shard_window = Window.partitionBy("length", "shard")
    position = (
        row_number().over(
            shard_window.orderBy("doc_id", "start", "doc_tokens", "tokens")
        )
        - 1
    )
    bucket = bit_count(col("length") - 1).cast("long")
    sequence_id = (
        shiftleft(shiftleft(bucket, SHARD_BITS) + col("shard"), POSITION_BITS)
        + position
    )
    return (
        chunks.withColumn("shard", shard)
        .withColumn("sequence_id", sequence_id)
        .drop("shard")
    )


@lru_cache(maxsize=1)
def _get_encoder(
    definition: bytes, word_by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as token ids, cached per worker across tasks."""
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for string_batch in batched(strings, STRINGS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                string_batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    if not word_by_word:
        return lambda batch: encode(batch.to_pylist())
    word_cache = WordCache(encode)

    def encode_words(batch: pa.Array) -> pa.Array:
        words = EncodedWords.of(batch)
        ids = word_cache(words.vocabulary).take(words.codes)
        return list_array(ids.values, ids.offsets.to_numpy()[words.offsets])

    return encode_words

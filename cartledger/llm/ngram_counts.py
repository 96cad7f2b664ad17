"""Count n-grams across the corpus and join the totals back to each occurrence.

The corpus is split into blocks of a few megabytes. Each block sends its distinct n-grams once, with
local counts, to the shards that own their hashes, and receives the totals in the same order. No
count table is broadcast, and even the most frequent word costs only one entry per block.

N-grams are identified by 64-bit hashes. With a trillion distinct n-grams, one in 18 million shares
its count with another because of a hash collision.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cartledger.llm.arrays import (
    binary_array,
    binary_buffers,
    from_varints,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    to_varints,
)
from cartledger.llm.documents import select_texts
from cartledger.llm.tasks import (
    MEGABYTE,
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    stored,
)
from cartledger.llm.words import EncodedWords

BLOCK_BYTES = 8 * MEGABYTE
TOKENS_PER_SHARD = 1_000_000

BLOCK_SCHEMA = "role int, doc_ids array<long>, lengths array<long>, codes binary, word_hashes binary"
REQUEST_SCHEMA = "shard int, block long, role int, ngrams binary, counts binary"
RESPONSE_SCHEMA = (
    "shard int, block long, trained binary, retained binary, distinct array<long>"
)


class DataSplit(IntEnum):
    """The split a document belongs to. ``RETAINED`` and ``DELETED`` form the training set."""

    RETAINED = 0
    DELETED = 1
    HELD_OUT = 2


@dataclass(frozen=True)
class CorpusTotals:
    """Size statistics for the corpus subset that a set of counts was computed from."""

    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents. ``counts[n - 1]`` holds the count of the n-gram ending at each token."""

    role: DataSplit
    doc_ids: pa.Array
    offsets: np.ndarray
    counts: list[np.ndarray]
    totals: CorpusTotals

    def context_counts(self, n: int) -> np.ndarray:
        """Return, for each token, how often its preceding ``n - 1`` tokens occur as a context."""
        if n == 1:
            return np.full(self.offsets[-1], self.totals.tokens)
        prefix_counts = np.roll(self.counts[n - 2], 1)
        prefix_counts[self.offsets[:-1]] = self.totals.documents
        return prefix_counts


class CountedCorpus:
    """``docs`` with their n-gram counts up to ``order``, materialized in the shared directory.

    Each text is tokenized into words with ASCII letters lowercased, followed by one end token.
    """

    def __init__(
        self, docs: DataFrame, role: Column, order: int, block_bytes: int = BLOCK_BYTES
    ):
        self.order = order
        blocks = map_texts(
            select_texts(docs, role.alias("role")),
            _encode_blocks,
            BLOCK_SCHEMA,
            block_bytes,
        )
        # Block boundaries depend on row arrival order, so materialize the blocks before use.
        self._blocks = stored(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        lengths = self._blocks.select("role", explode("lengths").alias("tokens"))
        sizes = np.zeros((len(DataSplit), 2), np.int64)
        for split, *size in (
            lengths.groupBy("role").agg(F.count("*"), F.sum("tokens")).collect()
        ):
            sizes[split] = size

        shards = bucket_count(
            docs.sparkSession, int(sizes[:, 1].sum()), TOKENS_PER_SHARD
        )
        requests = _map_blocks(
            self._blocks, partial(_build_count_requests, order, shards), REQUEST_SCHEMA
        )
        self._replies = stored(
            map_buckets(requests, col("shard"), _aggregate_shard, RESPONSE_SCHEMA),
            "counts",
        )

        unigram_shards = self._replies.filter(col("shard") < shards).select(
            "shard", "distinct"
        )
        vocab_sizes = unigram_shards.distinct().agg(
            *(F.sum(col("distinct")[i]) for i in (0, 1))
        )
        retained_vocab_size, train_vocab_size = (
            count or 0 for count in vocab_sizes.first()
        )
        self.retained = CorpusTotals(
            *sizes[DataSplit.RETAINED].tolist(), retained_vocab_size
        )
        self.trained = CorpusTotals(
            *sizes[: DataSplit.HELD_OUT].sum(axis=0).tolist(), train_vocab_size
        )

    def map_all(
        self, func: Callable[[CountedBlock], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from the full training set."""
        return self._map(self._blocks, "trained", self.trained, func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to blocks in the deleted split, using counts from the retained split."""
        deleted_blocks = self._blocks.filter(col("role") == DataSplit.DELETED.value)
        return self._map(deleted_blocks, "retained", self.retained, func, schema)

    def _map(
        self,
        blocks: DataFrame,
        counts_col: str,
        totals: CorpusTotals,
        func: Callable[[CountedBlock], Columns],
        schema: str,
    ) -> DataFrame:
        by_shard = sort_array(collect_list(struct("shard", counts_col)))[
            counts_col
        ].alias("counts")
        responses = (
            self._replies.filter(length(counts_col) > 0).groupBy("block").agg(by_shard)
        )
        with_counts = partial(_build_counted_block, self.order, totals)
        joined = blocks.join(responses.hint("merge"), "block")
        return _map_blocks(joined, lambda block: func(with_counts(block)), schema)


def _map_blocks(blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to one block at a time."""
    return map_texts(blocks, func, schema, batch_bytes=1, text="codes")


def _encode_blocks(batch: pa.RecordBatch) -> Columns:
    """Encode one block per split. Frequent words get the smallest codes, which fit in one byte."""
    blocks = []
    for role in batch["role"].unique():
        docs = batch.filter(pc.equal(batch["role"], role))
        tokens = EncodedWords.of(pc.ascii_lower(docs["text"])).padded(1)
        by_frequency = np.argsort(-np.bincount(tokens.codes))
        codes = to_varints(
            np.argsort(by_frequency)[tokens.codes], tokens.offsets[[0, -1]]
        )
        blocks.append(
            {
                "role": role.as_py(),
                "doc_ids": docs["doc_id"].to_pylist(),
                "lengths": tokens.lengths,
                "codes": codes[0].as_py(),
                "word_hashes": tokens.vocabulary_hashes()[by_frequency].tobytes(),
            }
        )
    return {name: [block[name] for block in blocks] for name in blocks[0]}


def _hash_ngrams(block: pa.RecordBatch, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    token_hashes = _decode_hashes(block["word_hashes"])[from_varints(block["codes"])]
    doc_starts = lengths_to_offsets(block["lengths"].flatten().to_numpy())[:-1]
    ngrams = token_hashes
    yield ngrams
    for _ in range(1, order):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[doc_starts] = 1
        ngrams = mix64(prefix_hashes) + token_hashes
        yield ngrams


def _build_count_requests(order: int, shards: int, block: pa.RecordBatch) -> Columns:
    """Partition the block's distinct n-grams by hash range, with separate ``shards`` for each n."""
    by_order = [
        np.unique(ngrams, return_counts=True) for ngrams in _hash_ngrams(block, order)
    ]
    shard_ids = np.concatenate(
        [
            n * shards + ((ngrams >> 32) * shards >> 32)
            for n, (ngrams, _) in enumerate(by_order)
        ]
    )
    ngrams, counts = map(np.concatenate, zip(*by_order))
    shard_offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    repeat_indices = np.zeros(len(shard_offsets) - 1, np.int64)
    return {
        "shard": shard_ids[shard_offsets[:-1]].astype(np.int32),
        "block": block["block"].take(repeat_indices),
        "role": block["role"].take(repeat_indices),
        "ngrams": binary_array(ngrams, shard_offsets * ngrams.itemsize),
        "counts": to_varints(counts, shard_offsets),
    }


def _aggregate_shard(requests: pa.RecordBatch) -> Columns:
    """Sum one shard's counts. Only blocks in the deleted split also receive the retained counts."""
    sizes = pc.binary_length(requests["ngrams"]).to_numpy() // 8
    roles = requests["role"].to_numpy()
    ngram_ids = _dense_ranks(_decode_hashes(requests["ngrams"]))
    counts = from_varints(requests["counts"])
    role = np.repeat(roles, sizes)
    retained_counts = np.bincount(
        ngram_ids, counts * (role == DataSplit.RETAINED)
    ).astype(np.int64)
    train_counts = np.bincount(ngram_ids, counts * (role != DataSplit.HELD_OUT)).astype(
        np.int64
    )
    deleted_offsets = lengths_to_offsets(sizes * (roles == DataSplit.DELETED))
    return {
        "shard": requests["shard"],
        "block": requests["block"],
        "trained": to_varints(train_counts[ngram_ids], lengths_to_offsets(sizes)),
        "retained": to_varints(
            retained_counts[ngram_ids[role == DataSplit.DELETED]], deleted_offsets
        ),
        "distinct": [
            [np.count_nonzero(retained_counts), np.count_nonzero(train_counts)]
        ]
        * len(requests),
    }


def _build_counted_block(
    order: int, totals: CorpusTotals, block: pa.RecordBatch
) -> CountedBlock:
    global_counts = from_varints(block["counts"].flatten())
    counts = []
    for ngrams in _hash_ngrams(block, order):
        ranks = _dense_ranks(ngrams)
        counts.append(global_counts[ranks])
        global_counts = global_counts[ranks.max() + 1 :]
    offsets = lengths_to_offsets(block["lengths"].flatten().to_numpy())
    role = DataSplit(block["role"][0].as_py())
    return CountedBlock(role, block["doc_ids"].flatten(), offsets, counts, totals)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank, using half the memory of ``np.unique``."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(run_start_mask(values[order]), dtype=np.int32) - 1
    return ranks


def _decode_hashes(binaries: pa.Array) -> np.ndarray:
    return binary_buffers(binaries)[0].view(np.uint64)

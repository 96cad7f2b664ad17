"""Tests that packing preserves all tokens, adds no padding and respects document boundaries."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartledger.llm import queries
from cartledger.llm.packing import decompose_lengths, pack_documents
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_sample_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    sequences = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            tokens = np.array(token_ids[start : start + length], "<u4").tobytes()
            sequences.append((doc_id, start, length, len(token_ids), tokens))
            start += length
    return sequences


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_packed_token_ids_match_tokenizer_output(
    odd_rows, odd_docs, name, word_by_word
):
    packed = pack_documents(
        odd_docs, tokenizer_file(name), 1, 256, word_by_word
    ).collect()

    assert_same_rows([row[:-1] for row in packed], expected_pieces(odd_rows, name, 256))
    assert len({row.sequence_id for row in packed}) == len(packed)


def test_sample_sequences_match_reference(spark, sample_dir):
    sequences = expected_pieces(
        read_sample_rows(sample_dir), queries.PACKING_TOKENIZER, 2048
    )
    expected = [
        (*span, zlib.crc32(tokens), total, 0) for *span, total, tokens in sequences
    ]
    assert_same_rows(
        queries.packed_sequences(spark, sample_dir).drop("sequence_id"), expected
    )


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([1, 8, 23]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


def test_sequence_ids_are_ordered_by_length_regardless_of_partitioning(spark):
    docs = make_docs_df(spark, [(n, generate_text(n, 10 * n)) for n in range(40)])
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER)

    coalesced_rows, repartitioned_rows = (
        sorted(
            pack_documents(df, tokenizer_path, 1).collect(),
            key=lambda row: row.sequence_id,
        )
        for df in (docs.coalesce(1), docs.repartition(3))
    )

    assert coalesced_rows == repartitioned_rows
    assert [row.length for row in coalesced_rows] == sorted(
        row.length for row in coalesced_rows
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_docs_df(spark, []), "unused", 1, max_length=2000)

"""Test that token IDs, byte offsets and decoded text match the SentencePiece library."""

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cartledger.llm import queries
from cartledger.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpora import read_sample_rows, tokenizer_file
from tests.support import assert_same_rows

# Characters that the standard normalization rules expand, compose, remove or map to spaces.
EDGE_CASE_CHARS = (
    "aAe 1  \t\n\x00\x01▁\u00a0\u200b\u0301\u0323\u0302¨ﬁ㍿½Ａｶﾞ\u1100\u1161\u11a8ﷺ🫠"
)


def with_normalizer(
    rule_name: str | None, add_dummy_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Return the bundled model with an appended normalizer spec that overrides the original."""
    spec = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        if rule_name
        else b""
    )
    spec += bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, True])
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return (
        tokenizer_file(queries.PIECE_MODEL).read_bytes()
        + b"\x1a"
        + length_varint
        + spec
    )


def encode_with_library(
    processor: SentencePieceProcessor, text: str | None
) -> tuple[list, list, list]:
    encoded = processor.encode_as_offset_mapping((text or "").encode())
    return encoded["ids"], *(
        [span[side] for span in encoded["offsets"]] for side in (0, 1)
    )


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("dummy_prefix", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
def test_encoding_matches_sentencepiece_for_each_normalizer(
    rules, dummy_prefix, squeeze
):
    model = with_normalizer(rules, dummy_prefix, squeeze)
    codec = PieceCodec(model)
    processor = SentencePieceProcessor(model_proto=model)

    @settings(deadline=None, database=None, max_examples=150)
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARS, max_size=12) | st.text(max_size=8),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        encoded = zip(
            *(column.to_pylist() for column in codec.encode(pa.array(texts)).values())
        )
        assert list(encoded) == [encode_with_library(processor, text) for text in texts]

    assert_encodings_match()


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "merges"])
@pytest.mark.parametrize(
    "longest", ["▁ab", "a▁b"], ids=["within words", "across words"]
)
def test_model_without_byte_fallback_emits_unknown_tokens(model_type, longest):
    def serialize_piece(text: str, piece_type: int) -> bytes:
        text_bytes = text.encode()
        score = struct.pack("<f", len(text) - 5)
        message = bytes(
            [0x0A, len(text_bytes), *text_bytes, 0x15, *score, 0x18, piece_type]
        )
        return bytes([0x0A, len(message), *message])

    pieces = [
        serialize_piece("<unk>", 2),
        *(serialize_piece(text, 1) for text in ("▁", "a", "b", "ab", "▁b", longest)),
    ]
    model = b"".join(pieces) + bytes([0x12, 2, 0x18, model_type])
    texts = ["ab é😀a  a b xy z", "", "é"]

    encoded = PieceCodec(model).encode(pa.array(texts)).values()

    expected = [
        encode_with_library(SentencePieceProcessor(model_proto=model), text)
        for text in texts
    ]
    assert list(zip(*(column.to_pylist() for column in encoded))) == expected


def test_offsets_refer_to_unnormalized_text():
    text = "  ﬁne   Ｔｅａ "
    encoded = PieceCodec(with_normalizer("nmt_nfkc", True, True)).encode(
        pa.array([text])
    )
    spans = zip(encoded["starts"][0].as_py(), encoded["ends"][0].as_py(), strict=True)
    substrings = [text.encode()[start:end].decode() for start, end in spans]
    assert substrings == ["ﬁne", "   Ｔｅ", "ａ"]


def test_edge_case_documents_round_trip(odd_rows, odd_docs):
    model_path = tokenizer_file(queries.PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (doc_id, *encode_with_library(processor, text)) for doc_id, text in odd_rows
    ]

    encoded_df = encode_pieces(odd_docs, model_path)

    assert_same_rows(encoded_df, expected)
    expected_decoded = [
        (doc_id, processor.decode(ids) or "") for doc_id, ids, *_ in expected
    ]
    assert_same_rows(decode_pieces(encoded_df, model_path), expected_decoded)


def test_sample_digests_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_MODEL))
    )
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests, len(text.encode())))

    assert_same_rows(queries.piece_round_trips(spark, sample_dir), expected)


def test_rejects_model_without_whitespace_escaping():
    with pytest.raises(ValueError, match="mark the start"):
        PieceCodec(
            tokenizer_file(queries.PIECE_MODEL).read_bytes()
            + bytes.fromhex("1a02 2800")
        )

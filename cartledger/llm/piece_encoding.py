"""SentencePiece encoding that maps each piece to its byte span in the original text.

Texts are normalized here, using the model's precompiled character map, to track the source offset
of every byte. The sentencepiece library then only segments the normalized text, and the piece
boundaries are mapped back through that alignment.
"""

from collections.abc import Iterator
from functools import lru_cache
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from cartledger.llm.arrays import binary_array, list_array, lengths_to_offsets
from cartledger.llm.documents import select_texts
from cartledger.llm.normalization import (
    SPACE_MARK,
    AlignedText,
    CharacterMap,
    Normalizer,
)
from cartledger.llm.tasks import (
    MEGABYTE,
    Columns,
    add_library_to_worker_path,
    map_texts,
)
from cartledger.llm.words import WordCache

ENCODING_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"

# Field numbers and enum values from the public sentencepiece_model.proto.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TYPE, USER_DEFINED = 3, 4
TRAINER_MODEL_TYPE, BPE = 3, 2
TRAINER_SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
# A serialized normalizer spec with an empty character map, no dummy prefix and no space removal.
# Appending it to a model overrides those three fields.
NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    docs: DataFrame, model_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each row as ``doc_id``, token ``ids`` and byte spans (``starts`` and ``ends``).

    Requires no shuffle. The ids match the library's output, without BOS or EOS. Spans are
    end-exclusive UTF-8 byte ranges in the original text. If one character maps to several pieces,
    the last gets its span and the others get empty spans. A null or empty text has no pieces.
    ``round_trip`` adds the output of :func:`decode_pieces` as ``decoded``, in the same pass.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    _load_normalizer(model_broadcast.value)

    def encode(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(model_broadcast.value)
        columns = {"doc_id": batch["doc_id"], **codec.encode(batch["text"])}
        return (
            columns | {"decoded": codec.decode(columns["ids"])}
            if round_trip
            else columns
        )

    schema = f"{ENCODING_SCHEMA}, decoded string" if round_trip else ENCODING_SCHEMA
    return map_texts(select_texts(docs), encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``ids`` decode to an empty string."""
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model_broadcast.value).decode(ids)

    add_library_to_worker_path(encoded.sparkSession)
    return encoded.select("doc_id", decode(coalesce("ids", array())).alias("text"))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalize = _load_normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=model + NO_NORMALIZATION
        )
        vocab_ids = list(range(segmenter.vocab_size()))
        pieces = segmenter.id_to_piece(vocab_ids)
        byte_lengths = [len(piece.encode()) for piece in pieces]
        self._widths = np.where(segmenter.is_byte(vocab_ids), 1, byte_lengths)
        # BPE merges only produce vocabulary pieces, so if no piece crosses a word boundary,
        # words can be encoded independently.
        self._word_by_word = (
            _parse_proto_message(model, MODEL_TRAINER).get(TRAINER_MODEL_TYPE) == BPE
            and SPACE_MARK in pieces
            and not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        )
        self._memo = WordCache(self._segment, 24 * MEGABYTE)

    def encode(self, batch: pa.Array) -> dict[str, pa.Array]:
        """Encode non-null texts into ``ids``, ``starts`` and ``ends`` columns."""
        text = self._normalize(batch)
        boundaries = (
            _word_boundaries(text) if self._word_by_word else np.unique(text.offsets)
        )
        parts = (
            binary_array(text.data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        segmented = self._memo(parts.dictionary).take(parts.indices)
        offsets = segmented.offsets.to_numpy()[
            np.searchsorted(boundaries, text.offsets)
        ]

        codes = segmented.values.to_numpy()
        ids = np.where(codes < 0, self._segmenter.unk_id(), codes)
        byte_lengths = np.where(codes < 0, -codes, self._widths[ids])
        starts = text.sources[lengths_to_offsets(byte_lengths)[:-1]]
        ends = np.roll(starts, -1)
        has_pieces = np.diff(offsets) > 0
        ends[offsets[1:][has_pieces] - 1] = text.source_ends[has_pieces]
        columns = {"ids": ids, "starts": starts, "ends": ends}
        return {name: list_array(values, offsets) for name, values in columns.items()}

    def decode(self, batch: pa.Array) -> pa.Array:
        """Decode non-null lists of token ids into text."""
        rows = (row.values.to_numpy().tolist() for row in batch)
        return pa.array(
            [self._decoder.decode(ids) if ids else "" for ids in rows], pa.string()
        )

    def _segment(self, parts: list[str]) -> pa.Array:
        """Encode normalized strings as ids, storing each unknown piece as its negated byte length."""
        segmented = self._segmenter.encode(parts, num_threads=1) if parts else []
        unk_id = self._segmenter.unk_id()
        for part, ids in zip(parts, segmented):
            if unk_id in ids:
                pieces = zip(ids, self._segmenter.encode(part, out_type=str))
                ids[:] = [
                    -len(text.encode()) if piece_id == unk_id else piece_id
                    for piece_id, text in pieces
                ]
        return pa.array(segmented, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the codec for ``model``, cached per worker across tasks."""
    return PieceCodec(model)


def _word_boundaries(text: AlignedText) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the start of each run of space markers."""
    first, second, third = SPACE_MARK.encode()
    is_marker = (
        (text.data[:-2] == first)
        & (text.data[1:-1] == second)
        & (text.data[2:] == third)
    )
    is_boundary = np.zeros(len(text.data) + 1, bool)
    is_boundary[: len(is_marker)] = is_marker
    is_boundary[3:] &= ~is_marker
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _load_normalizer(model: bytes) -> Normalizer:
    spec = _parse_proto_message(model, MODEL_NORMALIZER)
    rules = CharacterMap(spec.get(CHARACTER_MAP, b""))
    pieces = (
        dict(_fields(value))
        for number, value in _fields(model)
        if number == MODEL_PIECE
    )
    if rules and any(piece.get(PIECE_TYPE) == USER_DEFINED for piece in pieces):
        raise ValueError(
            "Models with both user-defined symbols and rewrite rules are unsupported."
        )
    space_as_suffix = _parse_proto_message(model, MODEL_TRAINER).get(
        TRAINER_SPACE_AS_SUFFIX
    )
    if space_as_suffix or not spec.get(ESCAPE_SPACES, True):
        raise ValueError("Only models that mark the start of each word are supported.")
    flags = (
        bool(spec.get(number, True))
        for number in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES)
    )
    return Normalizer(rules, *flags)


def _parse_proto_message(model: bytes, field: int) -> dict[int, int | bytes]:
    return dict(
        _fields(b"".join(value for number, value in _fields(model) if number == field))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialized protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift

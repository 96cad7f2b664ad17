"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

A full suffix array would be many times the size of the corpus, so only the suffixes at *anchors*
are sorted. The anchor of a ``min_bytes`` window is its minimizer, the substring with the smallest
hash. Equal windows have equal anchors, so no duplicate is missed. Adjacent windows with the same
anchor form a *segment*; only segments whose anchor recurs are shuffled and sorted per anchor.

Segments with a hot anchor are salted across many tasks. One copy of each then goes through
another pass with longer, more selective anchors, until no hot anchors remain.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartledger.llm.arrays import binary_buffers, concat_ranges, run_start_mask
from cartledger.llm.documents import DOC_KEY, wrap_rows, doc_key, text_or_empty
from cartledger.llm.suffix_sort import HASH_BASE, HashedText, find_repeated_windows
from cartledger.llm.tasks import (
    MEGABYTE,
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    stored,
)
from cartledger.operators.joins import lookup

MIN_BYTES = 400
# These three settings limit the work per task. They do not affect results.
PIECE_BYTES = MEGABYTE // 4
BUCKET_BYTES = 2 * MEGABYTE
HOT_ANCHOR_THRESHOLD = 512

CHUNK_KEYS = ["doc_key", "start"]
SEGMENT_SCHEMA = (
    f"doc_key {DOC_KEY}, start long, skip int, length int, anchor long, echoes boolean"
)
# A row with null text is a duplicate span; any other row is a segment for the next pass.
MATCH_SCHEMA = f"doc_key {DOC_KEY}, start long, end long, text binary"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` substring that also occurs
    at another position, in any document. All occurrences are removed, so duplicate rows lose their
    entire text. Spans are maximal and end-exclusive. Texts that are null, empty or shorter than
    ``min_bytes`` have no spans.
    """
    spans_df = _with_spans(docs.select("doc_id", "text"), min_bytes, crowd)
    kept_bytes = _bytes_outside_spans(col("spans")).cast("binary").alias("kept")
    return spans_df.select(
        "row.doc_id", length("bytes").cast("long").alias("n_bytes"), "spans", kept_bytes
    )


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from the ``text`` of ``docs``.

    Spans are expanded to character boundaries so the text stays valid UTF-8. Texts without spans,
    including nulls, are unchanged.
    """

    def expand_to_char_boundaries(span: Column) -> Column:
        start = _nearest_char_boundary(span["start"], -1)
        end = _nearest_char_boundary(span["end"], 1)
        return struct(start.alias("start"), end.alias("end"))

    deduplicated_text = _bytes_outside_spans(
        transform("spans", expand_to_char_boundaries)
    )
    text = when(size("spans") > 0, deduplicated_text).otherwise(col("row.text"))
    spans_df = _with_spans(docs, min_bytes, crowd)
    return spans_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class AnchorPass:
    """One deduplication pass over text chunks, with anchors of ``width - slack`` bytes."""

    width: int
    slack: int
    crowd: int
    number: int = 0

    def next(self) -> Self:
        """Return the next pass, which reprocesses hot-anchor segments with longer anchors."""
        return type(self)(self.width, self.slack // 8, self.crowd, self.number + 1)

    def run(self, chunks: DataFrame) -> DataFrame:
        """Return ``MATCH_SCHEMA`` rows for chunks of ``text`` at offset ``start`` in ``doc_key``."""
        segments = map_texts(chunks, self._list_stretches, SEGMENT_SCHEMA, PIECE_BYTES)
        candidates = stored(
            self._shared(stored(segments, "stretches")), "shared-stretches"
        )
        total_bytes = candidates.agg(F.sum("n_bytes")).first()[0]
        num_buckets = bucket_count(chunks.sparkSession, total_bytes, BUCKET_BYTES)

        def extract_segment(segment: Column) -> Column:
            start = (col("start") + segment["skip"]).alias("start")
            text = substring("text", segment["skip"] + 1, segment["length"]).alias(
                "text"
            )
            bucketing_cols = (segment[name].alias(name) for name in ("anchor", "salts"))
            return struct(start, text, *bucketing_cols)

        joined_df = lookup(chunks, candidates, CHUNK_KEYS)
        extracted_df = joined_df.select(
            "doc_key", inline(transform("cuts", extract_segment))
        )
        salt = pmod(xxhash64(*CHUNK_KEYS, lit(self.number)), "salts")
        bucket = pmod(
            pmod(xxhash64("anchor"), lit(num_buckets)) + salt, lit(num_buckets)
        )
        return stored(
            map_buckets(extracted_df, bucket, self._sort_stretches, MATCH_SCHEMA),
            "repeats",
        )

    def _shared(self, segments: DataFrame) -> DataFrame:
        """Collect each chunk's segments whose anchor occurs more than once into ``cuts``."""
        anchors = (
            segments.groupBy("anchor")
            .agg(count("*").alias("users"), F.max("echoes").alias("echoes"))
            .filter((col("users") > 1) | col("echoes"))
            .select("anchor", ceil(col("users") / self.crowd).alias("salts"))
        )
        segment_set = collect_set(struct("skip", "length", "anchor", "salts")).alias(
            "cuts"
        )
        candidates = lookup(segments, anchors, "anchor")
        return candidates.groupBy(*CHUNK_KEYS).agg(
            segment_set, F.sum("length").alias("n_bytes")
        )

    def _hashed(self, data: np.ndarray) -> tuple[HashedText, np.ndarray]:
        """Return the hashed ``data`` and the hash of the candidate anchor at each offset."""
        text = HashedText(data, HASH_BASE + 2 * self.number)
        return text, text.window_hashes(self.width - self.slack).view(np.int64)

    def _list_stretches(self, chunks: pa.RecordBatch) -> Columns:
        data, offsets = binary_buffers(chunks["text"])
        _, hashes = self._hashed(data)
        anchor_hashes = _sliding_minimum(hashes, self.slack + 1)
        window_ends = offsets[1:] - self.width + 1

        is_boundary = np.append(run_start_mask(anchor_hashes), True)
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        # Periodic text can keep the same anchor indefinitely, so cap the segment length.
        max_windows = 4 * self.slack + 1
        segment_counts = -(-np.diff(boundaries) // max_windows)
        starts = np.repeat(
            boundaries[:-1], segment_counts
        ) + max_windows * concat_ranges(np.zeros_like(segment_counts), segment_counts)
        window_counts = np.diff(starts, append=boundaries[-1])

        chunk_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[chunk_idx]
        chunk_idx = chunk_idx[in_bounds]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        return {
            "doc_key": chunks["doc_key"].take(chunk_idx),
            "start": chunks["start"].take(chunk_idx),
            "skip": starts - offsets[chunk_idx],
            "length": window_counts + self.width - 1,
            "anchor": anchor_hashes[starts],
            "echoes": _is_duplicated(anchor_hashes[starts], hashes),
        }

    def _sort_stretches(self, segments: pa.RecordBatch) -> Columns:
        segments = segments.sort_by("anchor")
        text_ids = segments["text"].dictionary_encode().indices.to_numpy()
        _, first_rows, counts = np.unique(
            text_ids, return_index=True, return_counts=True
        )
        segment_idx, starts, ends = self._spans(segments.take(first_rows))

        # Identical segments are suffix-sorted only once, and each copy is a full-length match.
        is_unique = counts[segment_idx] == 1
        duplicate_rows = np.flatnonzero(counts[text_ids] > 1)
        next_pass_rows = first_rows[segments["salts"].to_numpy()[first_rows] > 1]
        full_span_rows = np.concatenate([duplicate_rows, next_pass_rows])
        rows = np.concatenate([first_rows[segment_idx[is_unique]], full_span_rows])
        doc_offsets = segments["start"].to_numpy()
        lengths = np.diff(binary_buffers(segments["text"])[1])
        null_texts = pa.nulls(len(rows) - len(next_pass_rows), segments["text"].type)
        return {
            "doc_key": segments["doc_key"].take(rows),
            "start": doc_offsets[rows]
            + np.concatenate([starts[is_unique], np.zeros_like(full_span_rows)]),
            "end": doc_offsets[rows]
            + np.concatenate([ends[is_unique], lengths[full_span_rows]]),
            "text": pa.concat_arrays(
                [null_texts, segments["text"].take(next_pass_rows)]
            ),
        }

    def _spans(
        self, segments: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index, start and end of each duplicate span in distinct segments."""
        data, offsets = binary_buffers(segments["text"])
        text, hashes = self._hashed(data)
        anchor_hashes = segments["anchor"].to_numpy()
        anchors = np.flatnonzero(
            hashes == np.repeat(anchor_hashes, np.diff(offsets))[: len(hashes)]
        )
        segment_idx = np.searchsorted(offsets, anchors, "right") - 1
        bytes_before = np.minimum(anchors - offsets[segment_idx], self.slack)
        bytes_after = np.minimum(offsets[segment_idx + 1] - anchors, self.width)
        is_repeated = find_repeated_windows(
            text,
            anchors,
            bytes_before,
            bytes_after,
            anchor_hashes[segment_idx],
            self.width,
        )

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        return (
            segment_idx,
            starts - offsets[segment_idx],
            stops - 1 + self.width - offsets[segment_idx],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_duplicated(anchor_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag anchors that occur more than once in ``hashes``, to catch repeats within a segment."""
    prefilter = np.zeros(1 << 18, bool)
    prefilter[anchor_hashes >> 24 & len(prefilter) - 1] = True
    candidates = np.sort(hashes[prefilter[hashes >> 24 & len(prefilter) - 1]])
    return (
        np.searchsorted(candidates, anchor_hashes, "right")
        - np.searchsorted(candidates, anchor_hashes)
        > 1
    )


def _with_spans(docs: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    """Return each ``row`` with its text as ``bytes`` and its sorted duplicate ``spans``."""
    if min_bytes < 2 or crowd < 2:
        raise ValueError("Both min_bytes and crowd must be at least 2.")
    chunks = _split_into_chunks(docs, min_bytes)
    span_dfs = []
    anchor_pass = AnchorPass(min_bytes, min_bytes * 3 // 4, crowd)
    while not span_dfs or not chunks.isEmpty():
        matches = anchor_pass.run(chunks)
        span_dfs.append(matches.filter(isnull("text")).drop("text"))
        chunks = matches.filter(isnotnull("text")).drop("end")
        anchor_pass = anchor_pass.next()

    spans = _merge_spans(reduce(DataFrame.unionByName, span_dfs))
    return lookup(wrap_rows(docs, doc_key()), spans, "doc_key", "left").select(
        "row",
        coalesce("row.text", lit("")).cast("binary").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )


def _split_into_chunks(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one."""

    def extract_chunk(start: Column) -> Column:
        text = substring("bytes", start + 1, PIECE_BYTES + width - 1)
        return struct(start.cast("long").alias("start"), text.alias("text"))

    starts = sequence(lit(0), length("bytes") - width, lit(PIECE_BYTES))
    eligible_docs = docs.filter(octet_length("text") >= width)
    keyed_docs = eligible_docs.select(
        doc_key(), text_or_empty().cast("binary").alias("bytes")
    )
    return keyed_docs.select("doc_key", inline(transform(starts, extract_chunk)))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans.withColumn("opening", merged_start)
        .select("doc_key", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the parts of ``bytes`` that are not covered by ``spans``."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length("bytes")))
    parts = zip_with(
        starts, ends, lambda start, end: substring("bytes", start + 1, end - start)
    )
    return array_join(parts.cast("array<string>"), "")


def _nearest_char_boundary(place: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``bytes`` from ``place`` in ``direction``."""
    offsets = [place + direction * distance for distance in range(4)]
    continuation_flags = [
        substring("bytes", offset + 1, 1).between(b"\x80", b"\xbf")
        for offset in offsets
    ]
    return coalesce(
        *(
            when(~is_continuation, offset)
            for is_continuation, offset in zip(continuation_flags, offsets)
        ),
        place,
    )

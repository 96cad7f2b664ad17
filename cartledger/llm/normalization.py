"""Vectorized SentencePiece text normalization that tracks the source offset of every byte."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartledger.llm.arrays import (
    binary_array,
    binary_buffers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

SPACE = ord(" ")
SPACE_MARK = "▁"


@dataclass(frozen=True)
class AlignedText:
    """A batch of texts in one byte buffer, with each byte's offset in its original text.

    ``source_ends`` holds the end offset of each text within its original.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_ends: np.ndarray


class CharacterMap:
    """Precompiled normalization rules: a double-array trie followed by its replacement strings."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack the bit fields of each unit (darts-clone format).
        self._labels = units & 0x800000FF
        self._has_leaf = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and its replacement offset for each start."""
        lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes, depth = np.zeros(len(active), np.int64), 0
        while len(active):
            label = data[starts[active] + depth]
            nodes = self._children[nodes] ^ label
            depth = depth + 1
            is_match = self._labels[nodes] == label
            is_terminal = is_match & self._has_leaf[nodes]
            lengths[active[is_terminal]] = depth
            replacement_offsets[active[is_terminal]] = self._values[
                self._children[nodes[is_terminal]]
            ]
            can_advance = is_match & (starts[active] + depth < limits[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return lengths, replacement_offsets

    def replacement_lengths(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte lengths of the replacements starting at ``offsets``."""
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets

    def __bool__(self) -> bool:
        return len(self._labels) > 0


@dataclass(frozen=True)
class Normalizer:
    """Applies normalization rules by greedy longest-prefix matching, then escapes spaces."""

    rules: CharacterMap
    adds_dummy_prefix: bool
    removes_extra_spaces: bool

    def __call__(self, texts: pa.Array) -> AlignedText:
        """Normalize non-null ``texts``."""
        data, offsets = binary_buffers(texts)
        # A unit is the input consumed in one step: a single character or a full rule match.
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        output_starts = starts
        lengths = np.diff(starts, append=len(data))
        if self.rules:
            starts, output_starts, lengths = self._apply_rules(
                data, offsets, starts, lengths
            )
            data = np.concatenate([data, self.rules.replacements])
        unit_offsets = np.searchsorted(starts, offsets)
        sources = (starts - np.repeat(offsets[:-1], np.diff(unit_offsets))).astype(
            np.int32
        )
        text = AlignedText(
            data[concat_ranges(output_starts, lengths)] if self.rules else data,
            lengths_to_offsets(lengths)[unit_offsets],
            np.repeat(sources, lengths),
            np.diff(offsets),
        )

        has_content = np.diff(offsets) > 0
        first_source = np.zeros(len(texts), np.int32)
        if self.removes_extra_spaces:
            non_space_units = np.flatnonzero(
                (lengths != 1) | (data[output_starts] != SPACE)
            )
            first_non_space = np.searchsorted(non_space_units, unit_offsets)
            has_content = np.diff(first_non_space) > 0
            first_source[has_content] = sources[
                non_space_units[first_non_space[:-1][has_content]]
            ]
            text = _collapse_spaces(text)
        if self.adds_dummy_prefix:
            text = _prefix_space(text, has_content, first_source)
        text = _escape_spaces(text)
        return _trim_end(text) if self.removes_extra_spaces else text

    def _apply_rules(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit's input start, output start and output length.

        Output starts index into ``data`` concatenated with the replacement buffer.
        """
        limits = offsets[1:][segment_ids(np.searchsorted(starts, offsets))]
        match_lengths, replacement_offsets = self.rules.longest_matches(
            data, starts, limits
        )
        is_unit_start = np.ones(len(starts), bool)
        multi_char = np.flatnonzero(match_lengths > lengths)
        for first, end in zip(
            multi_char, np.searchsorted(starts, (starts + match_lengths)[multi_char])
        ):
            if is_unit_start[first]:
                is_unit_start[first + 1 : end] = False
        output_starts = np.where(match_lengths, len(data) + replacement_offsets, starts)
        lengths = np.where(
            match_lengths, self.rules.replacement_lengths(replacement_offsets), lengths
        )
        return (
            starts[is_unit_start],
            output_starts[is_unit_start],
            lengths[is_unit_start],
        )


def _collapse_spaces(text: AlignedText) -> AlignedText:
    is_space = text.data == SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[text.offsets] = True
    return _repeat_bytes(text, ~(is_space & follows_space[:-1]))


def _prefix_space(
    text: AlignedText, mask: np.ndarray, sources: np.ndarray
) -> AlignedText:
    positions = text.offsets[:-1][mask]
    return AlignedText(
        np.insert(text.data, positions, SPACE),
        text.offsets + lengths_to_offsets(mask),
        np.insert(text.sources, positions, sources[mask]),
        text.source_ends,
    )


def _escape_spaces(text: AlignedText) -> AlignedText:
    marker = np.frombuffer(SPACE_MARK.encode(), np.uint8)
    is_space = text.data == SPACE
    escaped = _repeat_bytes(text, np.where(is_space, len(marker), 1))
    escaped.data[escaped.data == SPACE] = np.tile(marker, np.count_nonzero(is_space))
    return escaped


def _trim_end(text: AlignedText) -> AlignedText:
    strings = binary_array(text.data, text.offsets).view(pa.large_string())
    lengths = pc.binary_length(pc.utf8_rtrim(strings, SPACE_MARK)).to_numpy()
    indices = concat_ranges(text.offsets[:-1], lengths)
    trimmed_ends = text.offsets[:-1] + lengths
    is_trimmed = trimmed_ends < text.offsets[1:]
    source_ends = text.source_ends.copy()
    source_ends[is_trimmed] = text.sources[trimmed_ends[is_trimmed]]
    return AlignedText(
        text.data[indices],
        lengths_to_offsets(lengths),
        text.sources[indices],
        source_ends,
    )


def _repeat_bytes(text: AlignedText, repeats: np.ndarray) -> AlignedText:
    data = np.repeat(text.data, repeats)
    sources = np.repeat(text.sources, repeats)
    return AlignedText(
        data, lengths_to_offsets(repeats)[text.offsets], sources, text.source_ends
    )

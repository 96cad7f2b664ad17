"""Brute-force reference implementations of the operators, in pure Python."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
BEGIN, END = object(), object()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(ASCII_LOWERCASE_TABLE))


def windows(items, width: int) -> list:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def find_repeated_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that repeat anywhere in ``texts``."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + width])
        for data in encoded
        for i in range(len(data) - width + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans = []
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + width))
        spans_per_text.append(spans)
    return spans_per_text


def split_around_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments of ``text`` before, between and after ``spans``."""
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = lower_words(text)
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def expected_near_dedup_rows(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    """Map each ``(doc_id, text)`` row to its ID, shingle count, component ID and ``kept`` flag."""
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    labels = connected_components(
        len(rows),
        (
            (left, right)
            for left, right in candidates
            if (100 + threshold_pct) * len(shingle_sets[left] & shingle_sets[right])
            >= threshold_pct * (len(shingle_sets[left]) + len(shingle_sets[right]))
        ),
    )
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    """Return the quality counts for ``text``, followed by whether the baseline rules reject it.

    The counts are words, word characters, symbols, duplicate lines and words in repeated 5-grams.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


class NgramModel:
    """N-gram counts of ``texts`` up to ``order``, interpolated with caller-supplied weights."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.ngrams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.events(text)
            for n in range(1, order + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.distinct = sum(len(ngram) == 1 for ngram in self.ngrams)

    def events(self, text: str | None) -> list[tuple]:
        return windows(
            [*[BEGIN] * (self.order - 1), *lower_words(text), END], self.order
        )

    def probability(self, ngram: tuple, weights) -> float:
        prob = 1 / (self.distinct + 1)
        for n, bucket_weights in enumerate(weights, start=1):
            if context_count := self.contexts[ngram[-n:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                prob = (
                    weight * self.ngrams[ngram[-n:]] / context_count
                    + (1 - weight) * prob
                )
        return prob

    def score(self, text: str | None, weights) -> float:
        return sum(
            math.log10(self.probability(ngram, weights)) for ngram in self.events(text)
        )

    def base_score(self, text: str | None) -> float:
        total = self.contexts[()] + 0.1 * (self.distinct + 1)
        return sum(
            math.log10((self.ngrams[ngram[-1:]] + 0.1) / total)
            for ngram in self.events(text)
        )


def is_deleted(text: str | None) -> bool:
    return zlib.crc32((text or "").encode()) % 10 == 0


def count_greedy_pieces(word: str, vocabulary: set[str]) -> int:
    """Count greedy longest-match WordPiece tokens, or return 0 if any remainder has no match."""
    max_length, start, num_pieces = max(map(len, vocabulary), default=0), 0, 0
    while start < len(word):
        ends = range(min(len(word), start + max_length), start, -1)
        start = next(
            (end for end in ends if "##" * (start > 0) + word[start:end] in vocabulary),
            None,
        )
        if start is None:
            return 0
        num_pieces += 1
    return num_pieces


def group_keys_by_label(labels: dict) -> set[frozenset]:
    """Return the groups of keys that share a label."""
    by_label = groupby(sorted(labels, key=labels.get), key=labels.get)
    return {frozenset(keys) for _, keys in by_label}

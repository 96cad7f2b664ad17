"""Linear-time WordPiece token counting, without materializing the tokens.

The automaton implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), but
stores the number of tokens popped by each failure link instead of the tokens themselves.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartledger.llm.arrays import segment_sums
from cartledger.llm.documents import select_texts
from cartledger.llm.tasks import MEGABYTE, Columns, map_texts
from cartledger.llm.words import WordCache, EncodedWords

# The WordPiece prefix for continuation tokens and the SentencePiece prefix for word-initial tokens.
CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "▁"

ROOT, INNER_ROOT, DEAD_END = 0, 1, -1


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. Each is tokenized by greedy
    longest match against ``vocabulary``; a word that cannot be tokenized counts as one unknown
    token. All counts are 0 for null or empty text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.of(batch["text"])
        token_counts = _get_token_counter(broadcast_vocab.value)(
            words.vocabulary
        ).to_numpy()[words.codes]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "n_tokens": segment_sums(np.maximum(token_counts, 1), words.offsets),
            "n_unknown": segment_sums(token_counts == 0, words.offsets),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_texts(select_texts(docs), count_batch_tokens, schema, 4 * MEGABYTE)


def read_vocabulary(path: str | Path) -> set[str]:
    """Read WordPiece tokens from a text file (one per line) or a SentencePiece ``.model``.

    SentencePiece tokens with the word-start prefix become word-initial tokens, and the rest become
    continuation tokens. Single characters are valid in both positions.
    """
    if Path(path).suffix != ".model":
        return set(Path(path).read_text(encoding="utf-8").split("\n")) - {""}
    model = SentencePieceProcessor(model_file=str(path))
    tokens = {
        model.id_to_piece(token_id)
        for token_id in range(model.vocab_size())
        if not (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        )
    }
    continuations = {token for token in tokens if WORD_START_PREFIX not in token}
    initial_tokens = {
        token.lstrip(WORD_START_PREFIX) for token in tokens - continuations
    } - {""}
    characters = {token for token in continuations if len(token) == 1}
    return (
        initial_tokens
        | characters
        | {CONTINUATION_PREFIX + token for token in continuations}
    )


class LongestMatchAutomaton:
    """Tries of word-initial and continuation tokens, connected by failure links.

    When no edge matches, ``pops[node]`` tokens are counted and matching resumes at
    ``failure[node]``, which represents the remaining suffix. The input is never rescanned.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for token in vocabulary:
            terminal_nodes.add(self._insert(ROOT, token))
            if token.startswith(CONTINUATION_PREFIX):
                terminal_nodes.add(
                    self._insert(INNER_ROOT, token.removeprefix(CONTINUATION_PREFIX))
                )
        self.failure = [DEAD_END] * len(self.edges)
        self.pops = [0] * len(self.edges)
        self._link_failures(terminal_nodes)

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, num_tokens = ROOT, 0
        for character in word:
            while character not in edges[node]:
                node, num_tokens = failure[node], num_tokens + pops[node]
                if node == DEAD_END:
                    return 0
            node = edges[node][character]
        while node not in (INNER_ROOT, DEAD_END):
            node, num_tokens = failure[node], num_tokens + pops[node]
        return num_tokens if node == INNER_ROOT else 0

    def _insert(self, node: int, token: str) -> int:
        for character in token:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        queue = deque([ROOT, INNER_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = INNER_ROOT, 1
                    continue
                fallback = self.failure[parent]
                num_pops = self.pops[parent]
                while fallback != DEAD_END and character not in self.edges[fallback]:
                    fallback, num_pops = (
                        self.failure[fallback],
                        num_pops + self.pops[fallback],
                    )
                if fallback != DEAD_END:
                    self.failure[node], self.pops[node] = (
                        self.edges[fallback][character],
                        num_pops,
                    )


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: frozenset[str]) -> WordCache:
    """Return a memoized per-word token counter that each worker reuses across tasks."""
    automaton = LongestMatchAutomaton(vocabulary)
    return WordCache(
        lambda words: pa.array(list(map(automaton.count, words)), pa.int32())
    )

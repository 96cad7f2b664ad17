"""Test the automaton's token counts against greedy longest-match-first tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cartledger.llm import queries
from cartledger.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm import plain
from tests.llm.corpora import SYLLABLES, read_sample_rows, tokenizer_file
from tests.support import assert_same_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab#", min_size=1, max_size=4)
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(PIECES, max_size=25),
    st.lists(st.text("ab#", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_greedy_tokenization(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        plain.count_greedy_pieces(w, vocabulary) for w in words
    ]


def test_failure_transition_can_emit_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert list(map(automaton.count, ["abcdx", "abcdy", "abcdz", "abcd"])) == [
        1,
        3,
        4,
        0,
    ]


def test_edge_case_token_counts_match_reference(odd_rows, odd_docs, tmp_path):
    pieces = [*SYLLABLES, "x", "xxxx", "than"]
    (tmp_path / "vocab.txt").write_text(
        "".join(f"{p}\n##{p}\n" for p in pieces), encoding="utf-8"
    )
    vocabulary = read_vocabulary(tmp_path / "vocab.txt")
    distinct_words = {word for _, text in odd_rows for word in plain.words(text)}
    count_by_word = {
        word: plain.count_greedy_pieces(word, vocabulary) for word in distinct_words
    }
    counts_per_doc = [
        (doc_id, [count_by_word[word] for word in plain.words(text)])
        for doc_id, text in odd_rows
    ]

    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in counts_per_doc
    ]
    assert_same_rows(count_tokens(odd_docs, vocabulary), expected)


def test_sample_counts_match_tokenizers_library(spark, sample_dir):
    pieces = ["[UNK]", *read_vocabulary(tokenizer_file(queries.PIECE_MODEL))]
    model = WordPiece(
        dict(zip(pieces, range(len(pieces)))), max_input_chars_per_word=10**6
    )
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = [token.id for word in plain.words(text) for token in model.tokenize(word)]
        expected.append((doc_id, len(plain.words(text)), len(ids), ids.count(0)))

    assert_same_rows(queries.word_piece_counts(spark, sample_dir), expected)

"""Tests for token counts against naive longest matching and Hugging Face WordPiece."""

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tripmill.llm.queries import WORD_PIECES_FILE, word_piece_counts
from tripmill.llm.token_counts import build_automaton, count_pieces, count_tokens
from tripmill.llm.vocabularies import read_word_pieces, vocabulary_path

VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def naive_count(pieces, word):
    count, prefix = 0, ""
    while word:
        ends = [end for end in range(1, len(word) + 1) if prefix + word[:end] in pieces]
        if not ends:
            return 0
        count, prefix, word = count + 1, "##", word[ends[-1] :]
    return count


@settings(max_examples=300, deadline=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abc", min_size=1, max_size=14), max_size=20),
)
def test_automaton_counts_match_naive_reference(initial_pieces, continuations, words):
    pieces = initial_pieces | {f"##{piece}" for piece in continuations}
    automaton = build_automaton(pieces)
    assert [count_pieces(automaton, w) for w in words] == [
        naive_count(pieces, w) for w in words
    ]


def test_counts_match_hugging_face_tokenizer(spark, typical_dir):
    pieces = ["[UNK]", *read_word_pieces(vocabulary_path(WORD_PIECES_FILE))]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocab, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = (
        pq.read_table(f"{typical_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    rows = collect_sorted(word_piece_counts(spark, typical_dir))
    assert [row["n_tokens"] for row in rows] == list(
        map(len, tokenizer.encode_batch(texts))
    )


def test_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    texts = [
        None,
        "",
        " \n ",
        "abcdz,a\N{NO-BREAK SPACE}abcd é",
        "ab",
        "ab",
        "a" + "b" * 10**6,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_tokens")
    rows = collect_sorted(
        count_tokens(docs, read_word_pieces(str(tmp_path / "vocab.txt")))
    )

    counts = [(row["n_words"], row["n_tokens"], row["n_unknown"]) for row in rows]
    assert counts == [(0, 0, 0)] * 3 + [
        (5, 8, 2),
        (1, 2, 0),
        (1, 2, 0),
        (1, 10**6 + 1, 0),
    ]
    assert preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), ["a"]).collect() == []

"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)
from tripmill.errors import ConfigurationError
from tripmill.llm.bpe import decode_tokens, encode_distinct_words, encode_texts
from tripmill.llm.merges import encode_word, encode_words, build_pair_ranks
from tripmill.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from tripmill.llm.queries import token_round_trips
from tripmill.llm.word_lookup import find_words, word_digests

# Regex engines disagree on recently added Unicode characters.
ASSIGNED_UNICODE_TEXT = st.text(
    st.characters(exclude_categories=("Cn", "Cs")), max_size=10
)
EDGE_CASE_TEXT = (
    st.text(" \n\t\xa0\u2003\x85\x1c\x00'stlrevA1².é汉😀", max_size=30)
    | ASSIGNED_UNICODE_TEXT
)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(EDGE_CASE_TEXT | st.text("'' lsre.", max_size=12), min_size=1, max_size=4)
)
def test_pre_tokenize_matches_split_pattern(texts):
    words = pre_tokenize(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(words.starts, words.distinct.take(words.codes))
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("member", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(member, kind):
    characters = [
        chr(n) for n in range(sys.maxunicode + 1) if n not in range(0xD800, 0xE000)
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    words = pre_tokenize(pa.array([member + character for character in characters]))
    same_class_chars = pa.array(characters).filter(
        words.starts[1:] - words.starts[:-1] == 1
    )
    assert "".join(same_class_chars.to_pylist()) == class_filter.decode(
        class_filter.encode_ordinary("".join(characters))
    )


@settings(max_examples=400, deadline=None)
@given(
    word=st.text("aeinst", min_size=1, max_size=40)
    | st.text("-=*.😀", min_size=1, max_size=70)
)
def test_encode_word_matches_tiktoken(ranks, library_encoding, word):
    assert encode_word(word.encode(), ranks) == library_encoding.encode_ordinary(word)


@pytest.fixture(scope="module")
def pairs(ranks):
    return build_pair_ranks(ranks)


@settings(max_examples=200, deadline=None)
@given(words=st.lists(st.text("aeinsté", max_size=60) | st.text("-=*.😀", max_size=60)))
def test_encode_words_matches_tiktoken(ranks, pairs, library_encoding, words):
    actual = encode_words([word.encode() for word in words], ranks, pairs)
    assert actual.to_pylist() == [
        library_encoding.encode_ordinary(word) for word in words
    ]


def test_vocabulary_word_is_single_token_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    actual = encode_words([b"ab", b"abc", b"abcd"], ranks, build_pair_ranks(ranks))
    assert actual.to_pylist() == [[*b"ab"], [256], [*b"abcd"]]


@pytest.mark.parametrize("broadcast_words", [0, 3, 2**20])
def test_edge_case_rows_round_trip(spark, ranks, library_encoding, broadcast_words):
    texts = [
        None,
        "",
        "  \n\n x ",
        "it's <|endoftext|> 汉字😀\x00\x1c",
        "same same",
        "same same",
    ]
    texts += ["other", "ab" * 20_000, random_text(1, 40_000, "aeiou")]
    docs = documents(
        spark, texts, doc_id=[None, None, None, 1, 2, 2, 2, 3, 4], n_chars=range(9)
    )
    docs = with_conflicting_columns(docs, "token_ids", "decoded")
    encoded_df = encode_texts(docs, ranks, broadcast_words=broadcast_words)
    rows = collect_sorted(decode_tokens(encoded_df, ranks), "n_chars")

    texts = [text or "" for text in texts]
    assert [row["token_ids"] for row in rows] == library_encoding.encode_ordinary_batch(
        texts
    )
    assert [row["decoded"].decode() for row in rows] == texts
    assert preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    "asked", [[], ["é", "", "a\x00", "a"], ["x" * 40 + "ab", "x" * 40 + "ba"]]
)
def test_find_words_handles_hash_collisions(asked):
    words = pa.array(["x" * 40 + "ab", "x" * 40 + "ba", "a", "é"])
    digests = word_digests(words)
    assert digests[0] == digests[1]
    order = digests.argsort()
    index_by_word = {
        word: index for index, word in enumerate(words.take(order).to_pylist())
    }
    actual = find_words(pa.array(asked, pa.string()), digests[order], words.take(order))
    assert actual.tolist() == [index_by_word.get(word, -1) for word in asked]


def test_encode_distinct_words_returns_one_row_per_word(spark, ranks):
    texts_df = documents(spark, ["to be or not to be", "to be", " to"]).select("text")
    counts = sorted(row[:2] for row in encode_distinct_words(texts_df, ranks).collect())
    assert counts == [(" be", 3), (" not", 1), (" or", 1), (" to", 2), ("to", 2)]


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [0, None],
        [-1],
        [len(ranks)],
    ]
    decoded_df = decode_tokens(
        table(spark, enumerate(token_id_lists), "n int, token_ids array<int>"), ranks
    )
    assert [row["decoded"] for row in collect_sorted(decoded_df, "n")] == [
        b"a\xff",
        b"",
        *[None] * 4,
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert (
        decode_tokens(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )
    with pytest.raises(ConfigurationError):
        encode_texts(documents(spark, ["a"]), {b"a": 0})


def test_round_trip_report_matches_tiktoken(spark, typical_dir, library_encoding):
    texts = (
        pq.read_table(f"{typical_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts, collect_sorted(token_round_trips(spark, typical_dir)), strict=True
    ):
        ids = library_encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()

"""Count greedy WordPiece tokens in linear time, without materializing them.

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation
pieces. When a character has no transition, the node's failure link gives the node to resume from,
and its pop count gives the number of longest-match pieces completed (Song et al., 2021). Each
character is therefore read once, regardless of word or piece length.
"""

from collections import deque
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripmill.llm.batches import map_slices, split_on_whitespace
from tripmill.llm.frames import sanitize_text, with_struct_fields
from tripmill.llm.vocabularies import CONTINUATION_PREFIX, require_broadcastable

# WordPiece tokenizers treat each punctuation mark, including these symbols, as a separate word.
_WORD = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_START, _CONTINUE, _DEAD_END = 0, 1, -1


class Automaton(NamedTuple):
    """Character transitions, failure links and pop counts, indexed by trie node."""

    children: list[dict[str, int]]
    failure: list[int]
    pops: list[int]


def count_tokens(
    docs: DataFrame, pieces: Collection[str], *, text: str = "text"
) -> DataFrame:
    """Add each text's ``n_words``, ``n_tokens`` and ``n_unknown`` using a WordPiece vocabulary.

    Text is split on whitespace, and each punctuation mark is a separate word. Case and accents are
    preserved, and word length is unlimited. A word that greedy matching cannot tokenize is unknown
    and counts as one token.

    All rows are preserved, including duplicates, with no shuffle. Null and empty texts count as 0.
    The new columns replace any of the same name.
    """
    require_broadcastable(pieces)
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(build_automaton(pieces)))

    def count_slice_tokens(texts: pa.Array) -> pa.StructArray:
        automaton = Automaton(*broadcast.value)
        words = split_on_whitespace(texts).split(_WORD.findall)
        piece_counts = [
            count_pieces(automaton, word) for word in words.distinct.to_pylist()
        ]
        counts = np.array(piece_counts, np.int64)
        unknown = (counts == 0).astype(np.int64)
        sums = [
            words.totals(values)
            for values in (np.ones_like(counts), counts + unknown, unknown)
        ]
        return pa.StructArray.from_arrays(sums, ["n_words", "n_tokens", "n_unknown"])

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_struct_fields(
        docs, map_slices(count_slice_tokens, schema, sanitize_text(text))
    )


def build_automaton(pieces: Collection[str]) -> Automaton:
    """Build the trie, adding failure links breadth-first since they point to shallower nodes."""
    children: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUE if is_continuation else _START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = children[node].setdefault(character, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure = [_DEAD_END] * len(children)
    pops = [0] * len(children)
    queue = deque([_START, _CONTINUE])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pops[node] = _CONTINUE, 1
                continue
            fallback = failure[parent]
            pop_count = pops[parent]
            while fallback != _DEAD_END and character not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + pops[fallback]
            if fallback != _DEAD_END:
                failure[node], pops[node] = children[fallback][character], pop_count
    return Automaton(children, failure, pops)


def count_pieces(automaton: Automaton, word: str) -> int:
    """Count a word's greedy longest-match pieces, or return 0 if it cannot be tokenized."""
    children, failure, pops = automaton
    node, count = _START, 0
    for character in word:
        while character not in children[node]:
            node, count = failure[node], count + pops[node]
            if node == _DEAD_END:
                return 0
        node = children[node][character]
    while node != _CONTINUE:
        node, count = failure[node], count + pops[node]
        if node == _DEAD_END:
            return 0
    return count

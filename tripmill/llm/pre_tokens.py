"""Vectorized pre-tokenization equivalent to `SPLIT_PATTERN`, over all bytes of a batch slice.

Whether a match starts at a character depends only on its character class, those of its neighbours,
and a few contractions. Array operations compute this several times faster than the regex.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.batches import Words, lengths_to_offsets

# Pre-tokenizer regex and contractions for the public byte-level vocabularies of about 50k tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _BLANK, _LETTER, _NUMBER = range(4)
_WHITE_SPACE = r"[\t-\r\x85\p{Z}]"


def pre_tokenize(texts: pa.Array) -> Words:
    """Split each text into the pre-tokens matched by `SPLIT_PATTERN`."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    token_offsets = _find_match_starts(data, text_offsets)
    return Words(
        *_dictionary_encode_pieces(data, token_offsets),
        np.searchsorted(token_offsets, text_offsets),
    )


def _dictionary_encode_pieces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings between ``offsets``, returning the dictionary and indices."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _find_match_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each match's byte offset in concatenated UTF-8 texts, plus the final end offset."""
    classes = _classify_bytes(data)
    is_boundary, is_start = np.zeros((2, len(data) + 1), bool)
    is_boundary[text_offsets] = True
    is_last_whitespace = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
    )
    is_leading_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_start[1:-1] = (classes[1:] != classes[:-1]) & ~is_leading_space
    # For multi-byte whitespace, move the flag back to the character's first byte.
    while len(
        continuations := np.flatnonzero(is_last_whitespace & (data[:-1] & 0xC0 == 0x80))
    ):
        is_last_whitespace[continuations], is_last_whitespace[continuations - 1] = (
            False,
            True,
        )
    is_start[:-2] |= is_last_whitespace
    is_start |= is_boundary

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_class_table = _classify_characters(pa.array(map(chr, range(256)))).tobytes()
    classes = np.frombuffer(bytearray(data).translate(byte_class_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_offsets = np.r_[np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)]
    characters, codes = _dictionary_encode_pieces(data[non_ascii], char_offsets)
    classes[non_ascii] = np.repeat(
        _classify_characters(characters)[codes], np.diff(char_offsets)
    )
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    """Classify using Arrow's Unicode tables, as ``regex`` includes letters that tiktoken lacks."""
    class_masks = {
        _BLANK: pc.match_substring_regex(characters, _WHITE_SPACE),
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _OTHER
    ).astype("u1")

"""Readers for public tokenizer vocabulary files, stored on the machine that submits the job."""

import base64
import os
from collections.abc import Iterable
from pathlib import Path

import sentencepiece

from tripmill.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CONTINUATION_PREFIX = "##"
MAX_ENTRIES = 2**20

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(folder) / name)


def require_broadcastable(entries: Iterable) -> None:
    """Raise `ConfigurationError` if the vocabulary is too large to broadcast."""
    if sum(1 for _ in entries) > MAX_ENTRIES:
        raise ConfigurationError(f"a vocabulary may have at most {MAX_ENTRIES} entries")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a byte-level BPE file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary, in which continuation pieces are prefixed with ``##``.

    A text file lists one piece per line. A SentencePiece ``.model`` marks word-initial pieces
    instead and is converted; its single-character pieces may appear anywhere in a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        piece_text = piece.removeprefix(_WORD_START)
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if is_special or not piece_text or _WORD_START in piece_text:
            continue
        if piece != piece_text or len(piece_text) == 1:
            pieces.add(piece_text)
        if piece == piece_text:
            pieces.add(CONTINUATION_PREFIX + piece_text)
    return sorted(pieces)

"""Shared fixtures for the corpus operator tests."""

import pytest
import tiktoken

from tripmill.llm.pre_tokens import SPLIT_PATTERN
from tripmill.llm.queries import BYTE_RANKS_FILE
from tripmill.llm.vocabularies import read_ranks, vocabulary_path


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def library_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

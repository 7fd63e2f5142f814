"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from salescast.llm.jobs import WORD_TOKENIZER
from salescast.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a reference encoder that maps a whole text to token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

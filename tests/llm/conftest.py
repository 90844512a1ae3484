"""Fixtures that load the public tokenizer with our reader and with the reference library."""

import pytest
from tokenizers import Tokenizer

from basinscope.llm.queries import TOKENIZER_JSON
from basinscope.llm.vocabulary import Vocabulary, read_tokenizer_json, tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return read_tokenizer_json(tokenizer_file(TOKENIZER_JSON))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_JSON)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

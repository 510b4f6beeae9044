import os

import pytest
from tokenizers import Tokenizer

from litsieve.llm.automaton import DEFAULT_VOCABULARY, Automaton


@pytest.fixture(scope="session")
def automaton():
    return Automaton.from_file()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )

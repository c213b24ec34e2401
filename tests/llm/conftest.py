"""``TOKENIZER_DIR`` must name the folder that holds the tokenizer file."""

import os

import pytest
from tokenizers import Tokenizer

from swipewatch.llm.jobs import TOKENIZER_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

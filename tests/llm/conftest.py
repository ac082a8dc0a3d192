"""Tokenizer fixtures, loaded from the directory set in ``TOKENIZER_DIR``."""

import pytest
import tokenizers

from riskloom.llm.jobs import TRAINING_TOKENIZER
from riskloom.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

import os

import pytest

from wickline.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)

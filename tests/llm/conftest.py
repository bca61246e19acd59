import os

import pytest

from orderlens.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)

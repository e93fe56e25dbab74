import os

import pytest

from farebox.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer vocabularies")
    return Tokenizer(spark)

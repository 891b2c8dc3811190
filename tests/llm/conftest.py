import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Makes a table of documents; further columns have names that the operators use themselves."""
    def make(texts, first=0):
        rows = [(first + k, text, "en", k, "x") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, _part string")
    return make

import os

import pytest

from chirpflow.llm.jobs import tokenizer_file

#: Made up for the tests: nulls, empties, one word, ties, a repeated row, an odd script,
#: white space of all kinds and a long text of one word.
ODD_TEXTS = [
    (1, "the cat sat on the mat and the dog lay by the door of the old house"),
    (2, "the cat sat on the mat and the dog lay by the door of the old house"),
    (3, None), (4, ""), (5, " \t\n\x0b\r "), (6, "one"), (6, "one"),
    (7, "Straße été 日本語 \U0001f600\nStraße x"),
    (8, "word " * 9000), (None, "a text without an id, twice"), (9, "12 34 ... !? \x00 end"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts beside columns whose names the operators use for results."""
    rows = [(i, t, "en", 0, "x") for i, t in ODD_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, Kept int, start string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file

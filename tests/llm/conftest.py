import os

import pytest

LONG = " ".join(f"word{k * 7919 % 1009}" for k in range(30000))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: nulls, blanks, copies, repeated rows and ids, and a very long text."""
    plain = "A plain sentence about rivers that run down to the sea and never come back to the hills again. " * 2
    return [(1, plain), (2, plain), (2, plain), (3, None), (4, ""), (5, " \t\n "), (None, plain + "End."), (7, LONG),
            (8, "one two"), (9, "ONE two"), (10, "naïve café 日本語 ▁ 𝔘"), (10, "other text under the same id")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with more columns, some of them named like those that the operators add."""
    rows = [(i, t, "en", "s" if (i or 0) % 2 else None, None, True, "x", 1) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept boolean, removed string, n_words int")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

import pytest

from tests.conftest import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


WORDS = [f"word{k}" for k in range(400)]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents made up for the tests: copies, shared passages, a null, blanks, a long text and a column named like a result."""
    long = " ".join(WORDS[k * k % 397] for k in range(5000))
    passage = " ".join(WORDS[50:80])
    texts = [
        " ".join(WORDS[:60]), " ".join(WORDS[:60]), "Before it. " + passage + "\nAfter it.", passage.upper(), passage + " tail",
        None, "", "  \n\t ", "one", "one", long, long + " end", "### $$$ " * 80, "é ü ß " * 30, "x" * 20000, " ".join(WORDS[100:112]),
    ]
    rows = [(k, t, "kept", -1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words bigint")

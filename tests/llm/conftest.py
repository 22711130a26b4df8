import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, repeated rows, ties, a long text and columns of clashing names."""
    prose = " ".join(f"word{i % 97} stone{i % 89} river{i % 83}" for i in range(400))
    texts = [None, "", " ", "one", prose, prose, prose + " end", "ab" * 4000, "Licensed under the MIT License.",
             "été — 日本 \U0001f600", prose[:900] + " middle " + prose[900:]]
    rows = [(i, text, "en", "src", 0, 1.0, "x") for i, text in enumerate(texts)]
    rows += [(4, prose, "en", "src", 0, 1.0, "x"), (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score double, anchor string")

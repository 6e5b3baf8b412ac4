import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="s"):
    """Documents numbered from 0."""
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with nulls in any column, empty and blank texts, a repeated row, and one very long word and text."""
    long_text = " ".join(f"w{i % 977}" for i in range(40_000))
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, " \n\t ", "en", "s", 4), (None, "no number here", "en", "s", 0),
            (None, None, None, None, None), (4, "same row twice", "en", "s", 14), (4, "same row twice", "en", "s", 14),
            (4, "same number, other text", "en", None, 0), (5, "x" * 100_000, "en", "s", 100_000), (6, long_text, "en", "s", 0)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)

"""Small documents for the corpus operators, with every kind of odd row."""

import random

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, version string"


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Made-up words in random order."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """``doc_id``, ``text``: copies, near copies, shared passages, repeated lines, null, empty and long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    texts = [base, base, base.replace(" ", "  ", 3), "added words " + base, prose(3, 150), None, "", "!!!", "Ein é 文字",
             prose(4, 30) + " " + passage + " " + prose(5, 30), passage.upper() + ". " + prose(6, 40),
             "the same line again and again, the same line again and again. " * 8, prose(7, 20_000), "one", None, ""]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns, two of which carry names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "extra", "extra") for i, t in rows],
                                 DOC_COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_COLUMNS)

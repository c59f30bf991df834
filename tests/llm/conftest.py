"""Small documents with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, size int, part int, kept boolean, score double, n int"


def invented_text(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with null and empty texts, white space only, one long text, copies that differ in white
    space, near copies, a repeated row, a row without number and one without source."""
    rng = random.Random(11)
    base = invented_text(rng, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    long = invented_text(rng, 30_000)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "é ü 日本", base, base.replace(" ", "\n"), near, base.upper(), long, long + " end"]
    texts += [invented_text(rng, rng.randint(1, 300)) for _ in range(30)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[7], (None, base, "s1"), (500, base, None), (501, None, None)]
    return [(*r, "x", 1, 2, False, 0.5, 3) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

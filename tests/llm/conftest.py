"""Small document tables with odd rows; all texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, words string"


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, copies, and columns named like the operators' own."""
    rng = random.Random(5)
    words = [a + b for a in "ka lo mi nu re si to va".split() for b in "ban dor fel gim hus".split()]
    texts = [" ".join(rng.choices(words, k=rng.choice((1, 2, 60, 120, 300)))) for _ in range(60)]
    texts += [t.replace("kaban", "x", 1) for t in texts[:20]] + texts[:10]
    texts += [None, "", " \n\t", "one two", " ".join(rng.choices(words, k=20000)), "ab cd ef " * 100, "Ärger\nÄrger\nüber"]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "r", 1, "w") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None, None, None, None, None), (7, "other text " * 30, "en", "s1", 1, "r", 1, "w")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

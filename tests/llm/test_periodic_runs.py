"""Periodic runs against a plain search of every period; texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from larder.llm.periodic_runs import find_runs, periodic_runs, run_report
from larder.llm.word_hashes import word_hashes


def plain_runs(words):
    """Every maximal stretch of a smallest period, four periods and six words long at least."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(6, 4 * period) and (at, length) not in found:
                found[at, length] = period
            at = end + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def odd_texts():
    rng = random.Random(3)
    for _ in range(300):
        text = []
        while len(text) < rng.choice((0, 5, 40, 400)):
            phrase = [rng.choice("abc") for _ in range(rng.choice((1, 1, 2, 3, 4, 5, 7, 8, 13, 31, 40)))]
            text += (phrase * 9)[: rng.randrange(1, 9 * len(phrase) + 1)]
        yield text
    yield ["a"] * 500
    yield (["a"] * 9 + ["b"]) * 30
    yield ((["a", "b"] * 5 + ["c"]) * 6 + ["d"]) * 5


def test_runs_equal_a_plain_search():
    np.seterr(over="ignore")
    texts = list(odd_texts())
    owner, runs = find_runs(*word_hashes(pa.array([" ".join(t) for t in texts] + [None])))
    for number, text in enumerate(texts):
        assert [tuple(r) for r in runs[owner == number].tolist()] == plain_runs(text)


def test_rows_and_collapsed_texts(spark, docs, no_docs):
    rows = periodic_runs(docs).collect()
    assert len(rows) == docs.count() and periodic_runs(no_docs).count() == run_report(no_docs).count() == 0
    for r in rows:
        words = (r["row"].text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        if len(words) < 1000:
            assert [tuple(x) for x in r.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert r.collapsed == (None if r["row"].text is None else kept)
    (r,) = run_report(spark.createDataFrame([(1, "x " + "a b " * 5 + "y " * 9)], "doc_id long, text string")).collect()
    assert r[:6] == (1, 2, 1, 10, 2, 5000)


def test_long_texts(spark):
    table = spark.createDataFrame([(1, "a b c d e " * 100_000), (2, "a" * 1_000_000)], "doc_id long, text string")
    found = {r["row"].doc_id: r for r in periodic_runs(table).collect()}
    assert [tuple(x) for x in found[1].runs] == [(0, 500_000, 5)] and found[1].collapsed == "a b c d e" and not found[2].runs

"""Removal of repeated strings against a plain count of all strings; texts are made up for the tests."""

import random
from collections import Counter

import pytest

from larder.llm import repeated_passages
from larder.llm.repeated_passages import without_repeats


def plain_removal(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans


def odd_texts(seed):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("ab é\n", k=rng.randrange(1, 90))) for _ in range(30)]
    for _ in range(150):
        yield "".join(rng.choice(pool) if rng.random() < 0.7 else "".join(rng.choices("abcdefgh", k=25)) for _ in range(rng.randrange(6)))
    yield from ["-" * 500, "ab" * 300 + "c" + "ab" * 100, "\0" * 70 + "x", "x" + "\0" * 70, "", "é" * 30]


@pytest.mark.parametrize("key_entries", [100_000, 1])
def test_equals_a_plain_count(spark, monkeypatch, key_entries):
    monkeypatch.setattr(repeated_passages, "KEY_ENTRIES", key_entries)
    monkeypatch.setattr(repeated_passages, "TASK_ENTRIES", 200)
    texts = list(odd_texts(4))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["row"].doc_id: (bytes(r.kept), *r[2:]) for r in without_repeats(rows, 40).collect()}
    assert [found[i] for i in range(len(texts))] == list(plain_removal([t.encode() for t in texts], 40))


def test_texts_in_several_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 64)
    texts = list(odd_texts(5))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r["row"].doc_id: (bytes(r.kept), *r[2:]) for r in without_repeats(rows, 40).collect()}
    assert [found[i] for i in range(len(texts))] == list(plain_removal([t.encode() for t in texts], 40))


def test_odd_rows(spark, docs, no_docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected = zip(rows, plain_removal([(t or "").encode() for _, t in rows], 200))
    wanted = [(str(i), t or "", *p) for (i, t), p in expected]
    found = [(str(r["row"].doc_id), r["row"].text or "", bytes(r.kept), *r[2:]) for r in without_repeats(docs).collect()]
    assert sorted(found) == sorted(wanted)
    assert without_repeats(no_docs).count() == 0

"""Merkle manifests against a plain tree built level by level; rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import dataset_manifest
from larder.llm.dataset_manifest import audit, build_log, folded, log_place, manifest, record_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def siblings(tree, at):
    return [row[(at >> level) ^ 1] for level, row in enumerate(tree[:-1]) if (at >> level) ^ 1 < len(row)]


def framed(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def test_places_in_the_log():
    for n in range(1, 40):
        leaves = [digest(str(i)) for i in range(n)]
        tree = levels(leaves)
        log = build_log(leaves, len(tree) - 1)
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            for at, node in enumerate(nodes):
                last = min((at + 1) << level, n) - 1
                assert log[log_place(level, last, last.bit_count())] == node


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_proofs_equal_a_plain_tree(spark, docs, monkeypatch, block_levels):
    monkeypatch.setattr(dataset_manifest, "LEVELS", block_levels)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = [tuple(r) for r in docs.select(*fields).collect()]
    expected, subroots = [], []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, x)):
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, framed(*r)))
        tree = levels([framed(*r) for r in mine])
        subroots.append(tree[-1][0])
        expected += [(r[0], framed(*r), len(subroots) - 1, siblings(tree, i)) for i, r in enumerate(mine)]
    top = levels(subroots)
    root = top[-1][0]
    wanted = [(str(d), leaf, subroots[t], root, digest("".join(below + siblings(top, t))), root, True) for d, leaf, t, below in expected]
    found = audit(docs, record_digest(*map(F.col, fields))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(wanted)


def test_changed_copies_fail(spark, docs, no_docs):
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("x"))).otherwise(F.col("text"))
    received = record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    found = audit(docs.filter("text IS NOT NULL AND doc_id IS NOT NULL"), received).collect()
    assert found and all(r.verified == (r.doc_id % 2 != 0) for r in found)
    assert audit(no_docs, received).count() == 0


def test_any_table(spark):
    rows = spark.range(5000).withColumn("team", F.concat(F.lit("é"), F.col("id") % 3))
    proofs = manifest(rows, F.col("team"), F.col("id"), record_digest(F.col("id")), F.col("id"))
    assert proofs.filter(folded(record_digest(F.col("about")), F.col("proof")) == F.col("root")).count() == 5000
    assert proofs.select("root").distinct().count() == 1 and proofs.select("subroot").distinct().count() == 3

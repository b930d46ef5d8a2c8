"""Merkle manifest of a table: one digest that stands for all rows, and a short proof for each.

The leaves of every tree are numbered, and each builder takes an aligned block
of them.  It appends the nodes of its subtree to a log in the order in which
they are completed: a node follows its whole subtree, so its place in the log
follows from its level and its last leaf alone, and siblings are read by place
when proofs are made.  The roots of the blocks are the leaves of the next band,
until one node is left.  The roots of all trees, in order, make one more tree.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from larder.llm.common import stored

#: Levels that one builder completes, so a block has 2 ** LEVELS leaves.
LEVELS = 10


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row: every value as its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def log_place(level, last, ones):
    """Place in a log of the node at ``level`` whose last leaf is ``last``, a number with ``ones`` one bits.

    Before leaf n come n leaves and the nodes they complete, one for each time n
    can be halved: 2 n less its one bits in all.  A leaf's ancestors follow at once.
    """
    return 2 * last - ones + level


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree over ``leaves``, each after its subtree; a node without a sibling has a parent of its own."""
    log: list[str] = []
    for last, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(height):
            node = last >> level
            if node & 1:
                before = (node << level) - 1
                pair = log[log_place(level, before, before.bit_count())] + log[-1]
            elif last == len(leaves) - 1:
                pair = log[-1]
            else:
                break
            log.append(sha256(pair.encode()).hexdigest())
    return log


@F.arrow_udf(ArrayType(StringType()))
def _log(leaves: pa.Array, height: pa.Array) -> pa.Array:
    return pa.array([build_log(*block) for block in zip(leaves.to_pylist(), height.to_pylist())], pa.list_(pa.string()))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their tree and the tree's ``size``.

    Rows are sorted over all tasks, and only the counts of the tasks are added
    up, so a tree may be as large as the table.
    """
    keys = [tree, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered").withColumn("task", F.shiftright("row", 33))
    counts = ordered.groupBy(tree, "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy(tree).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        tree, "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy(tree)).alias("size")
    )
    return ordered.join(starts, [tree, "task"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "size")


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all builders, lowest band first, from leaves with ``tree, place, size, digest, about``."""
    bands: list[DataFrame] = []
    level = leaves
    while True:
        height = F.when(F.col("size") > 1 << LEVELS, LEVELS).when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
        blocks = (
            level.groupBy("tree", F.shiftright("place", LEVELS).alias("block"))
            .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "about"))).alias("leaves"))
            .withColumn("height", height)
        )
        bands.append(stored(blocks.withColumn("log", _log("leaves.digest", "height")), "manifest"))
        if bands[-1].filter(F.col("size") > 1 << LEVELS).isEmpty():
            return bands
        level = bands[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
            F.element_at("log", -1).alias("digest"),
            F.lit(None).cast("string").alias("about"),
        )


def _siblings(leaf: Column) -> Column:
    """Per level, the sibling to the left or to the right of the path from ``leaf`` to its block's root."""

    def node(level: int, last: Column) -> Column:
        return F.coalesce(F.get("log", log_place(level, last, F.bit_count(last)).cast("int")), F.lit(""))

    def sides(level: int) -> Column:
        at = F.shiftright(leaf, level)
        is_right, begin = at % 2 == 1, F.shiftleft(at + 1, level)
        left = F.when(is_right, node(level, F.shiftleft(at, level) - 1)).otherwise("")
        last = F.least(F.shiftleft(at + 2, level), F.size("leaves")) - 1
        right = F.when(~is_right & (begin < F.size("leaves")), node(level, last)).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))

    return F.slice(F.array(*[sides(level) for level in range(LEVELS)]), F.lit(1), F.col("height"))


def _proven(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves of the lowest band with their proofs; ``above`` has the siblings over each ``tree``'s root."""

    def below(above: DataFrame, band: DataFrame) -> DataFrame:
        paths = F.transform(
            "leaves",
            lambda leaf, i: F.struct(leaf["place"].alias("block"), leaf["digest"].alias("digest"), leaf["about"].alias("about"), F.concat(_siblings(i), "proof").alias("proof")),
        )
        return band.join(above, ["tree", "block"]).select("tree", "subroot", F.inline(paths))

    return reduce(below, reversed(bands), above.withColumn("block", F.lit(0).cast("long")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to; it equals the true root only for the true leaf."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def manifest(rows: DataFrame, tree: Column, order: Column, digest: Column, about: Column) -> DataFrame:
    """Merkle proofs of all rows: ``about, leaf, subroot, root, proof``.

    Rows with equal ``tree`` make one tree, in which leaves follow ``order`` and
    then their ``digest``; trees follow each other in byte order, NULL first.
    Every two nodes in a row have the digest of both as their parent, and a last
    one without a neighbour has a parent of its own.  ``proof`` lists the siblings
    from the leaf to the root as pairs of ``left`` and ``right``, empty where there
    is none; ``folded`` applies it.  ``about`` is carried along, such as the key of
    the row.  Repeated rows are leaves of their own, side by side; NULLs in
    ``order`` come first; an empty table gives no rows.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), tree), F.lit("")).alias("tree"),
        order.alias("order"),
        digest.alias("digest"),
        about.alias("about"),
        # Parts equal rows, so that any number of them can be sorted by several tasks.
        F.monotonically_increasing_id().alias("seen"),
    )
    trees = _bands(numbered(stored(leaves, "leaves"), "tree", ["order", "digest", "seen"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("about"), F.element_at("log", -1).alias("digest"))
    top = _bands(numbered(subroots, "tree", ["about"]))
    none = F.array().cast("array<struct<left: string, right: string>>")
    root = top[-1].select("tree", F.element_at("log", -1).alias("subroot"), none.alias("proof"))
    above = _proven(top, root).select(
        F.col("about").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("subroot").alias("root")).alias("subroot"), "proof"
    )
    return _proven(trees, above).select("about", F.col("digest").alias("leaf"), "subroot.subroot", "subroot.root", "proof")


def audit(rows: DataFrame, received: Column) -> DataFrame:
    """Proofs of all documents, applied to the digests of the copies received of them.

    Documents (``doc_id, source, lang, n_chars, text``) have one tree per
    language, ordered by ``doc_id``; ``received`` is the ``record_digest`` of a
    copy.  Returns ``doc_id, leaf, subroot, root, proof_sha256`` (over all
    siblings), ``folded_root`` (where the copy leads) and ``verified``.
    """
    digest = record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    proofs = manifest(rows, F.col("lang"), F.col("doc_id"), digest, F.struct("doc_id", received.alias("received")))
    siblings = F.array_join(F.transform("proof", lambda side: F.concat(side["left"], side["right"])), "")
    checked = proofs.withColumn("folded_root", folded(F.col("about.received"), F.col("proof")))
    return checked.select(
        "about.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

"""Near-duplicate groups of documents by circulant MinHash.

1. A document's set of word shingles is hashed.  Two permutations give its
   signature: the first scatters the shingles, the second, shifted by one place
   per coordinate, yields every coordinate, so all of them are one slice of a
   table per shingle.
2. Documents with equal sets collapse into one class.  Classes that agree on a
   whole band of the signature become candidates through the band's smallest
   class, which never lists the pairs of a band.
3. Inside a group of candidates, links are confirmed on the full sets.  Large
   groups are split into blocks, and each pair of blocks is one task.
4. Confirmed links give the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.llm.components import components
from larder.llm.word_hashes import mix, word_hashes

#: Size of the permuted domain.
DOMAIN = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Shingle length, least Jaccard similarity in percent, and the signature's bands.

    With 36 bands of 8 coordinates a pair at similarity 0.85 shares no band with
    probability 1e-5; at 0.8, 48 bands keep it below 2e-4.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 8
    #: Shingles of one block of a candidate group.
    block_shingles: int = 400_000


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all windows of the circular one."""
    rng = np.random.default_rng(20240229)
    scatter, circle = rng.permutation(DOMAIN), rng.permutation(DOMAIN).astype(np.uint32)
    circle = np.concatenate((circle, circle[: coordinates - 1]))
    return scatter, np.lib.stride_tricks.sliding_window_view(circle, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of 64-bit shingle hashes."""
    scatter, windows = _permutations(coordinates)
    places = scatter[(shingles >> np.uint64(44)).astype(np.int64)]
    least = np.full(coordinates, DOMAIN, np.uint32)
    for at in range(0, len(places), 1024):
        np.minimum(least, windows[places[at : at + 1024]].min(axis=0), out=least)
    return least


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words, offsets = word_hashes(texts)
    factors = [np.uint64(2 * pow(31, k + 5, 1 << 62) + 1) for k in range(size)]
    if len(words) >= size:
        n = len(words) - size + 1
        grams = words[:n] * factors[0]
        for k in range(1, size):
            grams += words[k : n + k] * factors[k]
        grams = mix(grams)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        if end - begin >= size:
            yield np.unique(grams[begin : end - size + 1])
        elif end > begin:
            short = np.uint64(end - begin)
            for word, factor in zip(words[begin:end], factors):
                short = short + word * factor
            yield mix(np.array([short], np.uint64))
        else:
            yield words[:0]


def _sketcher(how: Similarity):
    weights = mix(np.arange(1, how.rows + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.arange(1, how.bands + 1, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for s in shingle_sets(batch.column("text"), how.shingle_words):
                sizes.append(len(s))
                if not len(s):
                    nodes.append(None)
                    keys.append(None)
                    continue
                nodes.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True))
                rows = signature(s, how.bands * how.rows).astype(np.uint64).reshape(how.bands, how.rows)
                keys.append(mix((rows * weights).sum(axis=1) + mix(bands)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    return sketch


def _linker(how: Similarity):
    """Links that join the documents of one task into their components."""

    def link(table: pa.Table) -> pa.Table:
        np.seterr(over="ignore")
        table = table.combine_chunks()
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        texts = table.column("text").take(pa.array(first)).combine_chunks()
        sets = list(shingle_sets(texts, how.shingle_words))
        sizes = np.array([len(s) for s in sets])
        everything, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)[:-1]))
        words, everything = np.unique(everything, return_inverse=True)
        labels, open_ = np.arange(len(nodes)), np.ones(len(nodes), bool)
        a, b, marked = [], [], np.zeros(len(words), np.int64)
        while len(np.unique(labels[open_])) > 1:
            # Only links between components matter: documents of small components are compared first.
            waiting = np.bincount(labels[open_], minlength=len(nodes))
            waiting[waiting == 0] = len(nodes) + 1
            doc = int(np.flatnonzero(open_ & (labels == np.argmin(waiting)))[0])
            open_[doc] = False
            own = everything[starts[doc] : starts[doc] + sizes[doc]]
            marked[own] = 1
            common = np.add.reduceat(marked[everything], starts)
            marked[own] = 0
            near = 100 * common >= how.percent * (sizes + sizes[doc] - common)
            for other in np.unique(labels[near & (labels != labels[doc])]):
                a.append(nodes[doc])
                b.append(nodes[np.flatnonzero(near & (labels == other))[0]])
                labels[labels == other] = labels[doc]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every row: ``doc_id, text_hash, n_shingles, group_key, component_id, kept``.

    Rows are linked when their shingle sets have at least ``how.percent``
    percent of their union in common; ``component_id`` is the smallest key
    reachable over links.  Texts that are NULL, empty or without words form a
    group of their own each.  Repeated rows fall into one group.  A NULL key is
    never the smallest one unless the whole group has none; such rows have
    ``kept`` true only then.  Rows of one key with different texts are told
    apart by ``text_hash``.  An empty table gives no rows.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text")
    )
    sketches = stored(
        texts.mapInArrow(
            _sketcher(how), "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>"
        ),
        "sketches",
    )
    classes = sketches.filter("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    candidates = components(
        banded.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    roots = components(_confirmed(texts, sketches, stored(candidates, "candidates"), how))
    grouped = sketches.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    empty = grouped.filter("root IS NULL").withColumn("least", F.col("doc_id"))
    return (
        grouped.filter("root IS NOT NULL").join(least, "root").unionByName(empty)
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.col("root").alias("group_key"),
            F.col("least").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("least")).alias("kept"),
        )
    )


def _confirmed(texts: DataFrame, sketches: DataFrame, candidates: DataFrame, how: Similarity) -> DataFrame:
    """Links confirmed on the full sets, within groups of candidates."""
    one_each = (
        sketches.join(candidates, "node")
        .groupBy("node", "root")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("at"), F.first("n_shingles").alias("n"))
    )
    one_each = stored(one_each.select("node", "root", "at.*", "n"), "members")
    blocks = one_each.groupBy("root").agg(F.ceil(F.sum("n") / how.block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node", "root"), F.col("blocks")).cast("int")
    members = one_each.join(blocks, "root").withColumn("block", block)
    members = members.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    # The members grow with the corpus, so they are never broadcast.
    placed = texts.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    pairs = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).filter(
        "other <> block OR blocks = 1"
    )
    return (
        pairs.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "text")
        .groupBy("root", "i", "j")
        .applyInArrow(_linker(how), "a bigint, b bigint")
    )


def without_near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """One row of every near-duplicate group, the one with the smallest ``doc_id``, columns unchanged.

    Edge cases are those of ``near_duplicates``; texts without words all stay,
    except repeated rows of one ``doc_id``.
    """
    found = near_duplicates(docs, how)
    group = F.coalesce("group_key", F.xxhash64("doc_id", "text_hash"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = stored(found.groupBy(group.alias("g")).agg(F.min(order).alias("first")).select("first.*"), "kept")
    first = first.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).hint("merge")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    kept = rows.join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(1)))
    return kept.withColumn("n", repeat).filter("n = 1").select("row.*")

"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed hashes a few words around a position and ignores the others, so a
passage is still found when some of its words were replaced.  Seeds of the
benchmark are looked up in every text; around each hit the benchmark item is
compared word by word, at the offset the seed suggests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.word_hashes import PUNCTUATION, mix, word_hashes

#: Word positions a seed reads (1) and ignores (0).
MASKS = ("11101101", "1100110101", "1011010011", "1110010111")
#: Bytes of benchmark text held by a worker at a time; larger benchmarks take several passes.
SLICE_BYTES = 16 << 20
#: Share of an item's words that must agree, or
LEAST_SHARE = 0.6
#: words of a passage that must agree, with never more than one other word between two of them.
LEAST_RUN = 13

HITS = "array<struct<item_text: bigint, matched: bigint, item_words: bigint>>"


def _seeds(words: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """Per mask, its span and the seed hash at every position."""
    for number, mask in enumerate(masks, 1):
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number, np.uint64)
        for at, read in enumerate(mask):
            if read == "1":
                total += words[at : at + n] * np.uint64(2 * pow(31, at + 3) + 1)
        yield len(mask), mix(total)


def _longest_run(same: np.ndarray) -> int:
    """Most agreeing words in a row, where single other words do not end the row."""
    at = np.flatnonzero(same)
    ends = np.flatnonzero(np.diff(at) > 2) + 1
    return int(np.diff(np.concatenate(([0], ends, [len(at)]))).max())


class SeedIndex:
    """The seeds of a slice of the benchmark."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        np.seterr(over="ignore")
        self.ids = ids
        self.words, self.offsets = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        lengths = np.diff(self.offsets)
        shortest = min(map(len, MASKS))
        # An item shorter than every seed is a seed of its own, all of whose words are read.
        self.masks = MASKS + tuple("1" * n for n in np.unique(lengths).tolist() if 0 < n < shortest)
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for span, seeds in _seeds(self.words, self.masks):
            at = np.arange(len(seeds))
            at = at[self.item_of(at) == self.item_of(at + span - 1)]
            if span < shortest:
                at = at[lengths[self.item_of(at)] == span]
            hashes.append(seeds[at])
            places.append(at)
        order = np.argsort(every := np.concatenate(hashes), kind="stable")
        self.hashes, self.places = every[order], np.concatenate(places)[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.hashes >> np.uint64(42)] = True

    def item_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the items it holds."""
        words, rows = word_hashes(texts, PUNCTUATION)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        hits = [np.zeros((3, 0), np.int64)]
        for span, seeds in _seeds(words, self.masks):
            at = np.flatnonzero(self.known[seeds >> np.uint64(42)])
            row = np.searchsorted(rows, at, "right") - 1
            at, row = (x[at + span <= rows[row + 1]] for x in (at, row))
            low, high = (np.searchsorted(self.hashes, seeds[at], side) for side in ("left", "right"))
            n = high - low
            first = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])) if len(n) else low, n)
            place = self.places[first + np.arange(n.sum())]
            hits.append(np.stack((np.repeat(row, n), self.item_of(place), np.repeat(at, n) - place)))
        matched: dict[tuple[int, int], np.ndarray] = {}
        copied = set()
        for row, item, shift in np.unique(np.concatenate(hits, axis=1), axis=1).T.tolist():
            begin, end = int(self.offsets[item]), int(self.offsets[item + 1])
            low, high = max(begin, int(rows[row]) - shift), min(end, int(rows[row + 1]) - shift)
            same = matched.setdefault((row, item), np.zeros(end - begin, bool))
            agree = self.words[low:high] == words[low + shift : high + shift]
            same[low - begin : high - begin] |= agree
            if _longest_run(agree) >= LEAST_RUN:
                copied.add((row, item))
        for (row, item), same in matched.items():
            if (row, item) in copied or same.sum() >= LEAST_SHARE * len(same):
                found[row].append({"item_text": self.ids[item], "matched": int(same.sum()), "item_words": len(same)})
        return found


@lru_cache(maxsize=1)
def _index(ids: tuple[int, ...], texts: tuple[str, ...]) -> SeedIndex:
    return SeedIndex(list(ids), list(texts))


def _finder(shared: Broadcast):
    """A column function that looks up the benchmark items of one broadcast slice."""
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_text", "matched", "item_words")]))

    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        np.seterr(over="ignore")
        index = _index(*shared.value)
        for texts in batches:
            yield pa.array(index.find(texts), kind)

    return hits


def _items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, lower-cased ``text`` and its hash ``item_text``, which copies of an item share."""
    text = F.lower("text")
    known = benchmark.filter("text IS NOT NULL AND item_id IS NOT NULL")
    return known.select(F.col("item_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("item_text"))


def benchmark_hits(benchmark: DataFrame, text: str = "text") -> Column:
    """The benchmark texts held by the column ``text``, as an array of structs.

    ``benchmark`` has ``item_id`` and ``text``.  Case and ASCII punctuation do
    not matter.  An item is held when ``LEAST_SHARE`` of its words agree at the
    offsets of its seed hits, or a passage of ``LEAST_RUN`` words, however long
    the item is.  Items shorter than a seed are held where all their words follow
    each other.  NULL or empty texts match nothing.  The benchmark's distinct
    texts are read in slices of bounded size, each of which goes to the workers,
    so the documents are never shuffled.
    """
    texts = _items(benchmark).groupBy("item_text").agg(F.min("text").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = size // SLICE_BYTES + 1
    found = []
    for part in range(slices):
        items = texts.filter(F.pmod("item_text", F.lit(slices)) == part).orderBy("item_text").collect()
        shared = benchmark.sparkSession.sparkContext.broadcast((tuple(r[0] for r in items), tuple(r[1] for r in items)))
        found.append(_finder(shared)(F.lower(F.col(text))))
    return F.concat(*found) if slices > 1 else found[0]


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id, item_id, matched, item_words``.

    Repeated items are each reported.  Only the hits are joined with their ids.
    """
    marked = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    hits = marked.select("doc_id", F.inline(benchmark_hits(benchmark)))
    return hits.join(_items(benchmark).drop("text"), "item_text").select("doc_id", "item_id", "matched", "item_words")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    marked = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return marked.filter(F.size(benchmark_hits(benchmark)) == 0).select("row.*")

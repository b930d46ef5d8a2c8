"""Token counts of byte-pair vocabularies, without producing token ids.

A word starts as one symbol per byte.  The adjacent pair of lowest rank merges
first, until no pair has a rank; every merge shortens the word by one symbol,
so the count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a worker remembers.
REMEMBERED_WORDS = 1 << 19


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left once every ranked pair has merged, lowest rank and leftmost first."""
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, symbols[i] + symbols[i + 1]) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if not symbols[i] or j >= n or symbols[i] + symbols[j] != joined:
            continue  # one of the two has merged with another neighbour meanwhile
        symbols[i], symbols[j] = joined, ""
        after[i] = k = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (rank := ranks.get((joined, symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, joined + symbols[k]))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], joined))) is not None:
            heapq.heappush(heap, (rank, h, symbols[h] + joined))
    return left


def counter(definition: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens.

    ``definition`` is the JSON of a byte-level BPE tokenizer that normalises
    (NFC, white space, lower case), splits by a pattern and marks word ends.
    Special tokens written in a text count as one token each.  Steps other than
    these raise an error, since counts would be wrong.
    """
    spec = json.loads(definition)
    model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
    normalizers = [n["type"] for n in (spec["normalizer"] or {"normalizers": []})["normalizers"]]
    known = model["type"] == "BPE" and [s["type"] for s in steps] == ["Split", "ByteLevel"]
    if not known or normalizers != ["NFC", "Replace", "Lowercase"] or steps[0]["behavior"] != "Removed" or not steps[0]["invert"]:
        raise ValueError("this tokenizer has steps that the counter does not know")
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    end, symbols = model["end_of_word_suffix"] or "", _byte_symbols()
    words = regex.compile(steps[0]["pattern"]["Regex"])
    special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")

    @lru_cache(maxsize=REMEMBERED_WORDS)
    def of_word(word: str) -> int:
        parts = [symbols[b] for b in word.encode()]
        parts[-1] += end
        return merged_length(parts, ranks)

    def of_text(text: str) -> int:
        total = 0
        for n, part in enumerate(special.split(text)):
            # Character by character, so a final sigma is not treated apart.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += (n > 0) + sum(map(of_word, words.findall(part)))
        return total

    return of_text


@lru_cache(maxsize=1)
def _counter_of(definition: str) -> Callable[[str], int]:
    return counter(definition)


def token_counts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``row`` (a struct of all input columns), ``n_bytes`` and ``n_tokens`` per row.

    ``definition`` is the tokenizer's JSON; it travels to the workers once, as a
    broadcast of fixed size.  NULL and empty texts count 0.  Texts are read
    whole; the counts of repeated words come from a bounded memory per worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_text = _counter_of(shared.value)
        for texts in batches:
            yield pa.array([of_text(t.as_py()) for t in texts], pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.struct("*").alias("row"), F.octet_length(whole).cast("long").alias("n_bytes"), count(whole).alias("n_tokens")
    )

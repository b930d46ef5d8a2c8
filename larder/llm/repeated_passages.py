"""Removal of byte strings that occur twice in a corpus, by prefix-free parsing.

1. Texts are parsed into phrases.  A phrase begins at a trigger, where a rolling
   hash is the least within reach, so equal passages are parsed alike, and every
   string of the given length has one trigger: it is the end of one phrase and
   the beginning of what follows.
2. Triggers followed by a text that no other trigger has are done with; nothing
   around them repeats.  The surroundings of the others make the dictionary, in
   which copies, however many, are one entry.
3. Entries are sorted twice: by what follows the trigger (the suffix array of
   the parse) and by the phrase before it, read backwards (the suffix array of
   the dictionary).  Strings that are neighbours in both orders, to their whole
   length, repeat.  Only entries with the same text after their trigger need to
   meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from larder.llm.common import join_counted, stored
from larder.llm.word_hashes import BASE, mix, powers

#: String starts parsed at a time.
PIECE = 1 << 20
#: Dictionary entries compared in one task, and the most that may share a key there.
TASK_ENTRIES, KEY_ENTRIES = 20_000, 100_000

PARSED = "doc bigint, key bigint, entry bigint, begin bigint, starts int, trigger int, all_starts bigint"


def _reach(length: int) -> tuple[int, int]:
    """Bytes of the rolling hash, and string starts over which a trigger must be the least."""
    return max(length // 16, 1), length * 3 // 4


def _triggers(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Triggers of the texts in ``data``: text, first string start, their number, place, and hashes of key and entry."""
    gram, reach = _reach(length)
    n = len(data)
    power, inverse = powers(max(PIECE * 4, 1 << n.bit_length()))
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * power[:n])))

    def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[begin]) * inverse[begin])

    rolling = mix((sums[gram:] - sums[:-gram]) * inverse[: n - gram + 1])
    # The place in the low half makes the first of equal hashes the least.
    least = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(n - length + 1)
    text = np.searchsorted(ends, starts, "right")
    whole = starts + length <= ends[text]
    starts, text = starts[whole], text[whole]
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (places[1:] != places[:-1]) | (text[1:] != text[:-1]))))[: len(starts)]
    last = np.concatenate((new[1:], [len(starts)]))[: len(new)] - 1
    begin, end, place = starts[new], starts[last], places[new]
    key = hashed(place, place + length - reach + 1)
    entry = mix(hashed(begin, end + length) + (place - begin).astype(np.uint64))
    return text[new], begin, end - begin + 1, place, key, entry


def _pieces(docs: list, texts: list, length: int, limit: int) -> Iterator[tuple[list, list, list]]:
    """Texts in groups of bounded size, long ones cut so that every string start is in one piece."""
    owners, offsets, pieces, size = [], [], [], 0
    for doc, text in zip(docs, texts):
        for at in range(0, len(text or b"") - length + 1, limit):
            owners.append(doc)
            offsets.append(at)
            pieces.append(text[at : at + limit + length - 1])
            size += len(pieces[-1])
            if size >= limit:
                yield owners, offsets, pieces
                owners, offsets, pieces, size = [], [], [], 0
    if pieces:
        yield owners, offsets, pieces


def _parser(length: int, limit: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for owners, offsets, pieces in _pieces(batch.column("doc").to_pylist(), texts, length, limit):
                ends = np.cumsum([len(p) for p in pieces])
                text, begin, starts, place, key, entry = _triggers(np.frombuffer(b"".join(pieces), np.uint8), ends, length)
                # A phrase that repeats at once, as in a row of dashes, is one trigger with many starts.
                first = np.flatnonzero(np.concatenate(([True], (entry[1:] != entry[:-1]) | (text[1:] != text[:-1]))))
                all_starts = np.add.reduceat(starts, first)
                text, begin, starts, place, key, entry = (x[first] for x in (text, begin, starts, place, key, entry))
                shift = np.array(offsets) - np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(owners)[text]),
                        pa.array(key.view(np.int64)),
                        pa.array(entry.view(np.int64)),
                        pa.array(begin + shift[text]),
                        pa.array(starts.astype(np.int32)),
                        pa.array((place - begin).astype(np.int32)),
                        pa.array(all_starts),
                    ],
                    names=[c.split()[0] for c in PARSED.split(", ")],
                )

    return parse


def _sorted_classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long rows of bytes, and how many bytes each shares with the one before."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")
    ranked = strings[order]
    other = ranked[1:] != ranked[:-1]
    shared = np.where(other.any(axis=1), other.argmax(axis=1), strings.shape[1])
    return order, np.concatenate(([-1], shared))


def repeated_starts(contents: list[bytes], triggers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which strings of the entries occur in two of them, as a table of entries by place of the string's start.

    A string is the last ``before`` bytes of the phrase ahead of the trigger and
    the first bytes after it.  It repeats if another entry is in the same class
    of both sorted orders, cut at those depths.
    """
    n, reach = len(contents), _reach(length)[1]
    after, phrase = np.zeros((n, length), np.uint8), np.zeros((n, reach), np.uint8)
    for i, (content, trigger) in enumerate(zip(contents, triggers.tolist())):
        whole = np.frombuffer(content, np.uint8)
        after[i, : len(whole) - trigger] = whole[trigger : trigger + length]
        phrase[i, :trigger] = whole[:trigger][::-1]
    parse, parse_shared = _sorted_classes(after)
    dictionary, phrase_shared = _sorted_classes(phrase)
    found = np.zeros((n, reach), bool)
    class_of = np.zeros((2, n), np.int64)
    for before in range(reach):
        at = triggers - before
        held = np.flatnonzero((at >= 0) & (at < starts))
        if len(held) < 2:
            continue
        class_of[0, parse] = np.cumsum(parse_shared < length - before)
        class_of[1, dictionary] = np.cumsum(phrase_shared < before)
        both = class_of[0, held] * (n + 1) + class_of[1, held]
        _, which, count = np.unique(both, return_inverse=True, return_counts=True)
        twice = held[count[which] > 1]
        found[twice, at[twice]] = True
    return found


def _comparer(length: int):
    def compare(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_numpy() for name in ("doc", "begin", "trigger", "starts")}
        found = repeated_starts(table.column("content").to_pylist(), column["trigger"], column["starts"], length)
        entry, at = np.nonzero(found)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(entry) != 0) | (np.diff(at) != 1)))[: len(entry)])
        many = np.diff(np.concatenate((new, [len(entry)])))
        entry, at = entry[new], at[new]
        return pa.table({"doc": column["doc"][entry], "begin": column["begin"][entry] + at, "all_starts": many})

    return compare


@F.arrow_udf(ArrayType(BinaryType()))
def _cut_out(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The parts of every text that ``places`` name by ``begin`` and ``bytes``."""
    cut = [[t[p["begin"] : p["begin"] + p["bytes"]] for p in ps] for t, ps in zip(texts.to_pylist(), places.to_pylist())]
    return pa.array(cut, pa.list_(pa.binary()))


def _remover(length: int):
    kept_type = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])

    @F.arrow_udf(kept_type)
    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, ps in zip(texts.to_pylist(), places.to_pylist()):
            if ps is None:
                rows.append(None)
                continue
            depth = np.zeros(len(text) + 1, np.int64)
            begin, many = (np.array([p[name] for p in ps]) for name in ("begin", "all_starts"))
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + many + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": spans})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return remove


def _one_by_one(entries: DataFrame, length: int) -> DataFrame:
    """Repeated strings of entries whose key too many share for one task, each string counted by Spark."""
    strings = entries.select("doc", "begin", "content", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("at"))
    cut = F.substring("content", F.col("at") + 1, length)
    strings = strings.select("doc", (F.col("begin") + F.col("at")).alias("begin"), F.xxhash64(cut).alias("string"))
    counted = stored(strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1"), "counted-strings")
    return join_counted(strings, counted, ["string"], "n").select("doc", "begin", F.lit(1).cast("long").alias("all_starts"))


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes that occur twice start: ``doc, begin, all_starts``.

    ``texts`` has a bigint ``doc`` and a binary ``text``.
    """
    parsed = stored(texts.mapInArrow(_parser(length, PIECE), PARSED), "parsed")
    copies = F.when(F.col("all_starts") > F.col("starts"), 2).otherwise(1)
    keys = parsed.groupBy("key").agg(
        F.sum(copies).alias("n"), F.count("*").alias("rows"), (F.min("entry") != F.max("entry")).alias("varied")
    )
    keys = stored(keys.filter("n > 1").drop("n"), "repeated-keys")
    shared = stored(join_counted(parsed, keys, ["key"], "rows").drop("rows"), "shared")
    entries = (
        shared.filter("varied")
        .groupBy("key", "entry")
        .agg(F.sum(copies).alias("n"), F.count("*").alias("rows"), F.min(F.struct("doc", "begin", "starts", "trigger")).alias("at"))
    )
    entries = stored(entries, "dictionary")
    copied = join_counted(shared.filter("varied"), entries.filter("n > 1").select("key", "entry", "rows"), ["key", "entry"], "rows")
    columns = ["doc", "begin", "all_starts"]
    known = shared.filter("NOT varied").select(columns).unionByName(copied.select(columns))

    contents = stored(_contents(texts, entries, length), "surroundings")
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > KEY_ENTRIES).select("key")
    # As every such key has so many entries, there are few of them.
    crowded = F.broadcast(stored(crowded, "crowded-keys"))
    tasks = entries.count() // TASK_ENTRIES + 1
    compared = (
        contents.join(crowded, "key", "left_anti")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)))
        .applyInArrow(_comparer(length), "doc bigint, begin bigint, all_starts bigint")
    )
    return known.unionByName(compared).unionByName(_one_by_one(contents.join(crowded, "key"), length))


def _contents(texts: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """The text around the trigger of every dictionary entry, from one of the places that have it."""
    place = F.struct("at.begin", (F.col("at.starts") + length - 1).alias("bytes"), "at.starts", "at.trigger", "key")
    places = entries.groupBy("at.doc").agg(F.collect_list(place).alias("places"))
    repeat = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    held = texts.join(places.hint("merge"), "doc").withColumn("n", repeat).filter("n = 1")
    both = F.arrays_zip("places", _cut_out("text", "places").alias("content"))
    return held.select("doc", F.explode(both).alias("e")).select("doc", "e.places.*", "e.content")


def without_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row without the strings of ``length`` bytes found twice: ``row, kept, n_bytes, n_removed, n_spans``.

    Texts are read as UTF-8.  A byte is removed if any string of ``length`` bytes
    over it also starts at another place, in the same text or another; all places
    lose it, and strings are judged as they were before anything was removed.
    ``kept`` is binary, since a cut may part the bytes of a character, and
    ``n_spans`` counts the stretches removed.  ``row`` is a struct of all input
    columns.  A NULL text counts as an empty one; texts shorter than ``length``
    stay whole; a repeated row is another place; an empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.col(key), F.col(text)).alias("doc"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    )
    places = repeated_places(rows.select("doc", "text"), length)
    places = stored(places.groupBy("doc").agg(F.collect_set(F.struct("begin", "all_starts")).alias("places")), "repeated-places")
    marked = rows.join(places.hint("merge"), "doc", "left")
    # Only texts that lose something are sent through the function.
    cut = _remover(length)(F.when(F.col("places").isNotNull(), F.col("text")), F.col("places"))
    return marked.select("row", "text", cut.alias("cut")).select(
        "row",
        F.coalesce("cut.kept", "text").alias("kept"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).cast("long").alias("n_spans"),
    )

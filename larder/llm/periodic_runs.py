"""Periodic runs of words: stretches where one phrase repeats at least four times.

Runs are found scale by scale.  The shortest periods are read off directly, by
comparing words one, two and three places apart.  For longer ones, a string
synchronising set is chosen at every power of two: positions whose context has
the least hash nearby, so equal passages choose equal positions.  Two chosen
positions in a row with equal contexts propose their distance as a period, and
comparing words around them gives the whole run.  Positions inside runs of much
shorter periods are left out of a set; those runs are known from smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from larder.llm.word_hashes import mix, word_hashes

#: Least length of a run in periods, and in words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Bytes of text searched at a time; a longer text is searched alone.
SLICE_BYTES = 1 << 21

RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _close_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of a very short prime period, as rows of start, length and period."""
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    begin, length = edges[::2], edges[1::2] - edges[::2] + period
    repeated = length >= LEAST_REPEATS * period
    begin, length = begin[repeated], length[repeated]
    if period > 1:
        primitive = np.any([words[begin] != words[begin + k] for k in range(1, period)], axis=0)
        begin, length = begin[primitive], length[primitive]
    return np.stack((begin, length, np.full(len(begin), period)), axis=1)


def _doubled(names: np.ndarray, span: int) -> np.ndarray:
    """Names of all stretches of 2 * ``span`` words, from those of ``span`` words."""
    after = np.concatenate((names[span:], np.zeros(min(span, len(names)), np.uint64)))
    return mix(names * np.uint64(0x9E3779B97F4A7C15) + after)


def _synchronising(names: np.ndarray, span: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose name, or the one ``span`` further on, is the least between the two."""
    depth = np.zeros(len(names) + 1, np.int64)
    periodic = runs[(runs[:, 2] * LEAST_REPEATS <= span) & (runs[:, 1] >= span) & (runs[:, 0] < len(names))]
    np.add.at(depth, periodic[:, 0], 1)
    np.add.at(depth, np.minimum(periodic[:, 0] + periodic[:, 1] - span + 1, len(names)), -1)
    left_out = np.uint64(0xFFFFFFFFFFFFFFFF)
    names = np.where(np.cumsum(depth[:-1]) > 0, left_out, names)
    least, width = names, 1
    while width < span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    n = len(least)
    return np.flatnonzero((least != left_out) & ((least == names[:n]) | (least == names[span : span + n])))


def _around(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The widest range around ``at`` whose words equal those one period later."""
    end, step = at, 64
    while end + period < len(words):
        to = min(end + step, len(words) - period)
        other = np.flatnonzero(words[end:to] != words[end + period : to + period])
        if len(other):
            end += int(other[0])
            break
        end, step = to, 2 * step
    begin, step = at, 64
    while begin > 0:
        to = max(begin - step, 0)
        other = np.flatnonzero(words[to:begin] != words[to + period : begin + period])
        if len(other):
            begin = to + int(other[-1]) + 1
            break
        begin, step = to, 2 * step
    return begin, end


def _proposed_runs(words: np.ndarray, contexts: np.ndarray, chosen: np.ndarray, span: int) -> np.ndarray:
    """Runs with periods from ``span`` to 2 * ``span`` - 1, from neighbours with equal contexts."""
    order = np.argsort(contexts[chosen], kind="stable")
    chosen = chosen[order]
    period = np.diff(chosen)
    pairs = np.flatnonzero((contexts[chosen[1:]] == contexts[chosen[:-1]]) & (period >= span) & (period < 2 * span))
    keys = np.sort(period[pairs] * len(words) + chosen[pairs])
    found, at = [], 0
    while at < len(keys):
        period, place = divmod(int(keys[at]), len(words))
        begin, end = _around(words, place, period)
        if end - begin + period >= LEAST_REPEATS * period:
            found.append((begin, end - begin + period, period))
        at = int(np.searchsorted(keys, period * len(words) + max(end, place + 1)))
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of the texts ``words[offsets[i]:offsets[i + 1]]``: text number, and start, length and period."""
    lengths = np.diff(offsets)
    # Longest texts first, so that every scale reads a prefix; a mark of its own after each text keeps runs inside it.
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    joined = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    joined[ends - 1] = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 63))
    inside = np.ones(len(joined), bool)
    inside[ends - 1] = False
    joined[inside] = np.concatenate([words[offsets[i] : offsets[i + 1]] for i in order]) if len(order) else words
    runs = np.concatenate([_close_runs(joined, p) if len(joined) > p else np.zeros((0, 3), np.int64) for p in (1, 2, 3)])
    names, span = _doubled(_doubled(joined, 1), 2), 4
    while (n := int(np.searchsorted(-lengths[order], -LEAST_REPEATS * span, "right"))) > 0:
        size = int(ends[n - 1])
        names = names[:size]
        contexts = _doubled(names, span)
        chosen = _synchronising(names, span, runs)
        runs = np.concatenate((runs, _proposed_runs(joined[:size], contexts, chosen, span)))
        names, span = contexts, 2 * span
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    place = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - lengths[order] - 1)[place]
    text = order[place]
    sort = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[sort], runs[sort]


def _collapsed(text: bytes, runs: np.ndarray) -> str:
    """``text`` with one period left of every run, its words parted by single blanks."""
    words = text.split()
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        to = max(int(np.searchsorted(sizes, done + SLICE_BYTES, "right")), at + 1)
        yield texts.slice(at, to - at)
        at = to


@F.arrow_udf(from_arrow_type(FOUND))
def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    np.seterr(over="ignore")
    for batch in batches:
        parts = [pa.array([], FOUND)]
        for texts in _slices(batch):
            owner, runs = find_runs(*word_hashes(texts))
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))
            )
            values = texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
            collapsed = [
                None if v is None else _collapsed(v, runs[a:b]) for v, a, b in zip(values, offsets[:-1], offsets[1:])
            ]
            parts.append(pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], fields=list(FOUND)))
        yield pa.concat_arrays(parts)


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its runs and its text without their repeats: ``row, runs, collapsed``.

    A run is a stretch of words in which words one period apart are equal, that
    no neighbouring word extends, and that holds its smallest period at least
    ``LEAST_REPEATS`` times and has ``LEAST_WORDS`` words.  ``runs`` lists them as
    ``start`` (word number from 0), ``length`` and ``period``, by start, then
    period.  ``collapsed`` keeps the first period of each run and drops the rest.
    ``row`` is a struct of all input columns.  A NULL text has no runs and stays
    NULL; an empty one has none and stays empty; repeated rows repeat their
    result; an empty table gives no rows.  Texts are searched whole, each in one
    task, without a shuffle.
    """
    found = docs.select(F.struct("*").alias("row"), _search(F.col(text)).alias("found"))
    return found.select("row", "found.runs", "found.collapsed")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, the number of runs, the longest one, and digests that tell whether anything changed.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli``
    (thousandths of periods in the longest run; of equally long ones the first,
    then that of the smallest period), ``runs_sha256`` over all runs as lines of
    ``start,length,period``, and ``collapsed_sha256``.  Without a run the four
    columns of the longest are NULL; a NULL text counts as an empty one.
    """
    found = periodic_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("row.doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )

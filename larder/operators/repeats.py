"""Find rows whose key occurs more than once without moving the others.

Most records arrive once, so dropping repeats by a shuffle of whole rows moves far
more than it drops.  Here only hashes of the keys are shuffled.  A set of keys is
kept as bits, at most a million rows however many keys there are, so every task can
hold it.  A key of the set is always found; the few others that share a bit with one
are found too, and go through the exact comparison with the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _word() -> Column:
    return F.col("_hash").bitwiseAND(F.lit(WORDS - 1))


def _bit() -> Column:
    return F.shiftrightunsigned("_hash", 58).cast("int")


def _hashes(df: DataFrame, key: list[str]) -> DataFrame:
    return df.select(F.xxhash64(*key).alias("_hash"))


def _key_set(hashes: DataFrame) -> DataFrame:
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit())
    return hashes.groupBy(_word().alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def _with_found(df: DataFrame, key: list[str], keys: DataFrame) -> DataFrame:
    """``df`` with ``_found``: whether the row's key may be in the set ``keys``."""
    placed = df.withColumn("_hash", F.xxhash64(*key)).withColumn("_word", _word())
    found = F.coalesce(F.getbit("_bits", _bit()) == 1, F.lit(False))
    return placed.join(F.broadcast(keys), "_word", "left").select(*df.columns, found.alias("_found"))


def keep_new(batch: DataFrame, stored: DataFrame | None, key: list[str], keep_one: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per key of ``batch``, chosen by ``keep_one``, without keys that ``stored`` holds.

    Equals ``keep_one(batch)`` anti-joined with ``stored``, for keys that are never
    NULL, but shuffles whole rows only where their key occurs again.
    """
    hashes = _hashes(batch, key)
    if stored is not None:
        stored = stored.select(*key)
        again = _with_found(stored, key, _key_set(hashes)).filter("_found")
        hashes = hashes.unionByName(_hashes(again, key))
    repeated = _key_set(hashes.groupBy("_hash").count().filter("count > 1"))
    marked = _with_found(batch, key, repeated)
    once, several = marked.filter("NOT _found").drop("_found"), keep_one(marked.filter("_found").drop("_found"))
    if stored is not None:
        several = several.join(_with_found(stored, key, repeated).filter("_found").drop("_found"), key, "left_anti")
    return once.unionByName(several.select(*once.columns))

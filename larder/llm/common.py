"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.workspace import new_run_folder

#: A word: a run of anything but blanks and ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Most keys that joins of counted rows treat as hot.
HOT_KEYS = 1000


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread instead of a recompute.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def join_counted(rows: DataFrame, table: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has one row per key and says how many ``rows`` hold it.

    A key with more than one in ``HOT_KEYS`` of all rows would fill a task of its
    own.  There can be at most ``HOT_KEYS`` such keys, so they are broadcast, and
    their rows stay where they are; the others are shuffled.  Keys are not NULL.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > max(total / HOT_KEYS, 1)
    hot, others = table.filter(is_hot), table.filter(~is_hot)
    left = rows.join(F.broadcast(hot.select(on)), on, "left_anti")
    return left.join(others.hint("merge"), on).unionByName(rows.join(F.broadcast(hot), on))

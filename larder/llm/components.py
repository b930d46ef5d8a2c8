"""Connected components of a link table, by alternating stars.

Every round links each node to the smallest node it can see, first among its
larger neighbours, then among its smaller ones, until only stars remain.  A
round is two aggregations and two joins on the node; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored


def _large_stars(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """``links`` lead from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (``node``, ``root``).

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, links with a NULL end are ignored.  ``root`` is
    the smallest node of the component and has a row itself.  An empty table
    gives no rows.
    """
    stars = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())

    before = state(stars)
    while before[0]:
        stars = stored(_small_stars(_large_stars(stars)), "stars")
        after = state(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Removal of site boilerplate: lines that a large share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import WORD, stored


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_lines(
    docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """``docs`` without the lines found on more than ``max_ratio`` of their host's pages.

    Returns ``row`` (a struct of all input columns), ``text`` without those
    lines, ``n_lines`` and ``n_dropped``.  A line counts once per page; lines
    are compared without the blanks around them, and lines without a word stay.
    The share decides at every size of host; ``min_pages`` only keeps lines that
    a page or two of a small host share by chance.  A NULL host is a host of its own; repeated rows are pages of
    their own; a NULL text stays NULL with 0 lines; an empty table gives no
    rows.  A page of nothing but such lines is a copied page, not a frame around
    content, and stays whole for deduplication.

    Only line hashes are shuffled, summed per task first.  A host has at most
    (lines per page / ``max_ratio``) boilerplate lines, so their list is small.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit(""))
    pages = docs.select(F.struct("*").alias("row"), site.alias("site"), F.split(F.col(text), "\n").alias("lines"))
    with_words = F.filter("lines", lambda line: line.rlike(WORD))
    counts = (
        pages.select("site", F.explode(F.array_distinct(F.transform(with_words, _line_key))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_pages)
    )
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    boilerplate = stored(
        counts.join(totals, "site")
        .filter(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate")),
        "site-lines",
    )
    kept = F.filter("lines", lambda line: ~(line.rlike(WORD) & F.array_contains("boilerplate", _line_key(line))))
    cleaned = pages.join(boilerplate, "site", "left").select(
        "row", "lines", F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(kept).alias("kept")
    )
    has_content = F.exists("kept", lambda line: line.rlike(WORD))
    cleaned = cleaned.withColumn("kept", F.when(has_content, F.col("kept")).otherwise(F.col("lines")))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return cleaned.select(
        "row",
        F.array_join("kept", "\n").alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"),
    )

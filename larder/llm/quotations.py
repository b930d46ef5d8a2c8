"""Reply structure of conversations, recovered from quoted passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import WORD, stored

#: Quote marks before a line, one per level.
MARKS = r"^[ \t>]*>[ \t]?"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def _passage(line: Column) -> Column:
    """Hash of a line without quote marks, case, punctuation and spacing."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"[^\p{L}\p{N}]+", " ")
    return F.xxhash64(F.trim(plain))


def _threads(replies: DataFrame) -> DataFrame:
    """First message and depth of every message's chain of replies, by pointer doubling.

    Messages that have reached the start of their chain are not joined again.
    """
    first = F.col("reply_to").isNull()
    chains = replies.select(
        "conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), (~first).cast("long").alias("depth"), first.alias("ended")
    )
    while not chains.filter("NOT ended").isEmpty():
        above = chains.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("up"), F.col("depth").alias("more"), F.col("ended").alias("end")
        )
        moved = chains.filter("NOT ended").join(above, ["conv_id", "thread"])
        moved = moved.select("conv_id", "turn", F.col("up").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), F.col("end").alias("ended"))
        chains = stored(chains.filter("ended").unionByName(moved), "chains")
    return chains.drop("ended")


def linked_replies(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, linked to what they answer.

    ``messages`` has ``conv_id``, ``turn`` (order of sending), ``role`` and
    ``text``.  Returns one row per message: ``conv_id, thread, depth, turn,
    reply_to, role, text``; sorted by the first four columns, every reply
    follows the message it answers.  ``thread`` is the turn that began the chain.

    A quoted line belongs to the first message of the conversation that wrote
    it.  The message with most lines at the outermost quote level that matches
    is the one replied to, the latest if several tie; lines that quote later or
    unknown messages link nothing.  NULL texts stay NULL; messages without
    ``conv_id`` or ``turn`` link to nothing and are threads of their own;
    repeated rows stay, with the same links.  Other columns are left out.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    lines = messages.filter("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id", "turn", F.explode(F.filter(F.split("text", "\n"), lambda x: F.regexp_replace(x, MARKS, "").rlike(WORD))).alias("line")
    )
    passages = lines.select("conv_id", "turn", _level(F.col("line")).alias("level"), _passage(F.col("line")).alias("passage"))
    written = passages.filter("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("writer"))
    votes = (
        passages.filter("level > 0")
        .join(written, ["conv_id", "passage"])
        .filter("writer < turn")
        .groupBy("conv_id", "turn", "level", "writer")
        .agg(F.count("*").alias("n"))
    )
    answered = votes.groupBy("conv_id", "turn").agg(
        F.max_by("writer", F.struct(-F.col("level"), F.col("n"), F.col("writer"))).alias("reply_to")
    )
    known = messages.filter("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn").distinct()
    replies = stored(known.join(answered, ["conv_id", "turn"], "left"), "replies")
    links = _threads(replies).join(replies, ["conv_id", "turn"])
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(MARKS)), "\n")
    return messages.join(links, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        "reply_to",
        "role",
        F.trim(own, F.lit(" \n")).alias("text"),
    )

"""Mixing sources to target weights in fixed-length blocks.

The documents of a source, in hashed order, form one stream of words that is
cut into blocks.  Every source gets as many output slots as its target holds
blocks.  One pseudorandom permutation of all slots deals them to the output
shards: the source counts of a shard are a multinomial draw from the target
weights, taken without replacement so that the totals come out exact.  A second
permutation per source maps its slots to its blocks, and slots and blocks meet
in a join on the block index.

Only sizes are summed beforehand; every order and permutation is a function of
a hash, so a rerun or a recomputed partition gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import WORD, stored, word_count

#: Rounds of the permutation.
ROUNDS = 16
#: Slots generated from one row.
SLOT_RUN = 4096


@dataclass(frozen=True)
class Mix:
    """Weights by source order (repeating), size of the mix, and its layout."""

    weights: tuple[int, ...] = (5, 2, 1)
    #: Words of the mix as a share of all words.
    share: float = 1.5
    #: A source is repeated at most so often.
    most_repeats: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 17


def permuted(x: Column, n: Column, key: Column) -> Column:
    """Place of ``x`` under a keyed pseudorandom permutation of 0 to ``n`` - 1.

    The swap-or-not shuffle: each round pairs every place with one partner and
    swaps the pair by a hash bit, so it permutes a range of any length.
    """

    def swap(v: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - v, n)
        return F.when(F.xxhash64(key, r, F.greatest(v, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(v)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), x.cast("long"), swap)


def _sized(docs: DataFrame, buckets: int, key: str, source: str, text: str) -> DataFrame:
    """The columns the mix needs, and a bucket that splits sources of any size."""
    spread = F.xxhash64(F.col(key), F.col(text))
    return docs.select(
        F.col(key).alias("doc_id"),
        F.col(source).alias("source"),
        # NULL is a source of its own.
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("stream"),
        F.col(text).alias("text"),
        word_count(F.col(text)).alias("size"),
        spread.alias("spread"),
        F.pmod(spread, F.lit(buckets)).alias("bucket"),
    )


def targets(sizes: DataFrame, how: Mix = Mix()) -> DataFrame:
    """Target words and slots per source, from (``source``, ``stream``, ``size``) rows.

    Sources in code point order, NULL last, take the weights in turn.  A target
    never exceeds ``most_repeats`` times its source; the excess goes to the
    others by weight.  Filling sources in order of cap per weight finds the
    common level at once: it is the highest that any prefix of full sources
    leaves to the rest.
    """
    totals = sizes.groupBy("source", "stream").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(how.weights)
    cap = F.lit(how.most_repeats) * F.col("source_size")
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, how.weights)), turn)).withColumn("cap", cap)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "stream")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighted.withColumn("level", (how.share * F.sum("source_size").over(everything) - full) / open_weight)
    blocks = F.ceil(F.col("source_size") / how.block_words)
    slots = F.when(F.col("blocks") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    ends = F.sum("slots").over(Window.orderBy("stream"))
    return (
        levels.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .withColumn("blocks", blocks)
        .withColumn("slots", slots.cast("long"))
        .withColumn("first_slot", ends - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .select("source", "stream", "source_size", "target", "blocks", "slots", "first_slot", "all_slots")
    )


def deal(sources: DataFrame, how: Mix = Mix()) -> DataFrame:
    """Every slot of the mix: ``shard, slot, source, stream, block``.

    The result grows with the mix though it is made from few rows, so joins must
    not broadcast it.
    """
    seed = F.lit(how.seed)
    runs = sources.filter("slots > 0").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_RUN).cast("long"))).alias("begin")
    )
    end = F.least(F.col("begin") + SLOT_RUN, F.col("slots")) - 1
    # A number of partitions of its own, since the few small rows here stand for many slots.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = runs.repartition(tasks, "stream", "begin").select("*", F.explode(F.sequence("begin", end)).alias("i"))
    place = permuted(F.col("first_slot") + F.col("i"), F.col("all_slots"), seed)
    block = permuted(F.col("i") % F.col("blocks"), F.col("blocks"), F.xxhash64(seed, "stream"))
    return numbered.select("source", "stream", place.alias("place"), block.alias("block")).select(
        F.floor(F.col("place") / how.shard_blocks).alias("shard"),
        (F.col("place") % how.shard_blocks).alias("slot"),
        "source",
        "stream",
        "block",
    )


def _packed(sized: DataFrame, sizes: DataFrame) -> DataFrame:
    """``sized`` with the place of every document in its source's stream of words."""
    before = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("stream", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("stream", "bucket").orderBy("spread", "doc_id")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.select("*", F.row_number().over(inside).alias("n"), running.alias("within"))
    return placed.join(offsets, ["stream", "bucket"]).withColumn("first", F.col("offset") + F.col("within"))


def _prepare(docs: DataFrame, how: Mix, key: str, source: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    # The square root keeps both the buckets and the rows of each few.
    sized = _sized(docs, int(docs.count() ** 0.5) + 1, key, source, text)
    sizes = stored(sized.groupBy("source", "stream", "bucket").agg(F.sum("size").alias("size")), "stream-sizes")
    return sized, sizes, stored(targets(sizes, how), "mix-targets")


def document_shares(
    docs: DataFrame, how: Mix = Mix(), key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row per input row: ``doc_id, source, size, source_size, target,
    taken``; sizes are words, ``taken`` counts repeats.  A document is taken at
    most ``most_repeats`` times.  NULL and empty texts have size 0 and take
    nothing; a NULL source is a source; repeated rows are documents of their
    own.  An empty table gives no rows.
    """
    sized, sizes, sources = _prepare(docs, how, key, source, text)
    copies = deal(sources, how).groupBy("stream", "block").agg(F.count("*").alias("copies"))
    length = F.lit(how.block_words)
    packed = _packed(sized.drop("text"), sizes).select("doc_id", "source", "stream", "bucket", "n", "size", "first")
    last = F.col("first") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("first") / length), F.floor((last - 1) / length)))
    pieces = packed.filter("size > 0").select("*", block.alias("block"))
    overlap = F.least(last, (F.col("block") + 1) * length) - F.greatest("first", F.col("block") * length)
    row = ["stream", "bucket", "n", "doc_id", "source", "size"]
    taken = (
        pieces.withColumn("overlap", overlap)
        .join(copies.hint("merge"), ["stream", "block"], "left")
        .groupBy(*row)
        .agg(F.sum(F.col("overlap") * F.coalesce("copies", F.lit(0))).alias("taken"))
    )
    empty = packed.filter("size = 0").select(*row, F.lit(0).cast("long").alias("taken"))
    known = sources.select("stream", "source_size", "target")
    return (
        taken.unionByName(empty)
        .join(known, "stream")
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_blocks(
    docs: DataFrame, how: Mix = Mix(), key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """The mix itself: ``shard, slot, part, source, doc_id, text``.

    A slot's block is the concatenation of its parts in order; each part is a
    run of one document's words with the white space before them.  Documents
    without words are in no block.  Edge cases are those of ``document_shares``.
    """
    sized, sizes, sources = _prepare(docs, how, key, source, text)
    length = F.lit(how.block_words)
    packed = _packed(sized.filter("size > 0"), sizes).select(
        "doc_id", "stream", "first", "size", F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)).alias("words")
    )
    blocks = F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("size") - 1) / length))

    def cut(block: Column) -> Column:
        begin = F.greatest(block * length - F.col("first"), F.lit(0))
        end = F.least((block + 1) * length - F.col("first"), F.col("size"))
        words = F.slice("words", (begin + 1).cast("int"), (end - begin).cast("int"))
        return F.struct(
            block.alias("block"), (F.col("first") + begin - block * length).alias("part"), F.array_join(words, "").alias("text")
        )

    parts = packed.select("doc_id", "stream", F.inline(F.transform(blocks, cut)))
    return deal(sources, how).hint("merge").join(parts, ["stream", "block"]).select("shard", "slot", "part", "source", "doc_id", "text")

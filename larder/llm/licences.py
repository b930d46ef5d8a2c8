"""Licence notices in texts, recognised sentence by sentence.

Each sentence of a text is normalised and looked up among the sentences of the
notices in ``licence_notices.txt``, which are read in the same way.  A licence
is declared where all sentences of one of its notices are found in order.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comment marks, list marks and blanks before the first word of a line.
MARKS = r"(?m)^(?:[^\p{L}\p{N}\n]++|(?:dnl|REM)\s)++(?:\d[.)]\s)?"
#: Web addresses and copyright lines; they differ between copies of a notice, and often no full stop parts them from it.
ASIDES = r"(?im)https?://\S+|^copyright\s+(?:\(c\)|©|\d{4}|[\[<])[^\n]*$"
#: Ends of sentences in texts whose lines are sentences, and in texts wrapped at any word.
BY_LINE, WRAPPED = r"(?<=[.!?:;])\s+|\s*\n\s*", r"(?<=[.!?:;])\s+|\n\s*\n"
#: Stands for the words of a notice that differ from work to work.
ANY = "anywordsofthework"


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, MARKS, ""), ASIDES, "\n\n")


def _sentences(plain: Column, boundary: str) -> Column:
    """Sentences in lower-case letters and digits, everything between them as one blank."""
    return F.transform(F.split(plain, boundary), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))


def notices(spark: SparkSession) -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Identifiers by known sentence, and per notice its licence and the identifiers of its sentences."""
    table = files(__package__).joinpath("licence_notices.txt").read_text(encoding="utf-8")
    _, *parts = re.split(r"(?m)^\[(\S+)\] (\S+)\n", table)
    names, licences, texts = parts[::3], parts[1::3], [re.sub(r"<[^<>]*>", ANY, t) for t in parts[2::3]]
    read = spark.range(1).select(*[_sentences(_plain(F.lit(t)), WRAPPED).alias(n) for n, t in zip(names, texts)]).first()
    known: dict[str, str] = {}
    rules = []
    for name, licence, sentences in zip(names, licences, read):
        sentences = [s for s in sentences if re.search("[a-z]", s)]
        for number, sentence in enumerate(sentences, 1):
            known.setdefault(sentence, f"{name}-{number}" if len(sentences) > 1 else name)
        rules.append((licence, tuple(known[s] for s in sentences)))
    return known, rules


def _identifiers(sentences: Column, known: dict[str, str]) -> Column:
    """Identifiers of the licence sentences among ``sentences``, in order."""
    fixed = F.create_map(*[F.lit(x) for s, name in known.items() if ANY not in s for x in (s, name)])
    varied = [(s.replace(ANY, "%"), name) for s, name in known.items() if ANY in s]

    def identifier(sentence: Column) -> Column:
        return F.coalesce(F.element_at(fixed, sentence), *[F.when(sentence.like(s), F.lit(name)) for s, name in varied])

    return F.filter(F.transform(sentences, identifier), lambda i: i.isNotNull())


def licence_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licences declared in every row: ``row, licences, sentences``.

    ``row`` is a struct of all input columns, ``licences`` the sorted SPDX
    identifiers of the notices found, and ``sentences`` the identifiers of the
    licence sentences in text order.  A notice's sentences must follow each other
    with no other licence sentence between them; other text may stand between.
    Sentences are read twice, once ending at line breaks, for notices without
    punctuation around them, and once running over them, for wrapped notices.
    NULL and empty texts have empty arrays; repeated rows repeat their result.
    """
    known, rules = notices(docs.sparkSession)
    plain = docs.select(F.struct("*").alias("row"), _plain(F.coalesce(F.col(text), F.lit(""))).alias("plain"))
    read = plain.select(
        "row",
        _identifiers(_sentences(F.col("plain"), BY_LINE), known).alias("by_line"),
        _identifiers(_sentences(F.col("plain"), WRAPPED), known).alias("wrapped"),
    )

    def declared(rule: tuple[str, ...]) -> Column:
        wanted = "," + ",".join(rule) + ","
        held = [F.concat(F.lit(","), F.array_join(found, ","), F.lit(",")) for found in ("by_line", "wrapped")]
        return held[0].contains(wanted) | held[1].contains(wanted)

    matches = F.array(*[F.when(declared(rule), F.lit(name)) for name, rule in rules])
    return read.select(
        "row",
        F.array_sort(F.array_distinct(F.array_compact(matches))).alias("licences"),
        F.when(F.size("by_line") >= F.size("wrapped"), F.col("by_line")).otherwise(F.col("wrapped")).alias("sentences"),
    )

"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
bit test, and the effect of removing a rule from a policy is an aggregate over
the distinct bit patterns instead of another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import WORD

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouts")

#: Rule name to failure test over the measurements; bit i belongs to the i-th rule.
#: New rules go at the end, so stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)",
    "shouting": "10 * n_shouts > 3 * n_words",
}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "word_length", "shouting"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _windows(words: str) -> Column:
    """A 64-bit hash of every window of three words."""
    w = F.col(words)
    return F.when(
        F.size(w) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _words_in_repeated(windows: str) -> Column:
    """Number of words lying in a window that occurs at least twice.

    Sorting makes equal windows neighbours; each repeated window then adds the
    words that the next repeated one does not cover.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_places(by_hash: Column) -> Column:
        again = F.filter(
            by_hash, lambda g, k: (g["h"] == F.get(by_hash, k - 1)["h"]) | (g["h"] == F.get(by_hash, k + 1)["h"])
        )
        return F.sort_array(F.transform(again, lambda g: g["i"]))

    def covered(places: Column) -> Column:
        added = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    # One-element arrays bind each intermediate result to a name, so it is computed once.
    return F.get(F.transform(F.transform(F.array(placed), repeated_places), covered), F.lit(0))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and failure bits of every row of ``docs``.

    Returns ``row`` (a struct of all input columns, so no name can clash), the
    columns ``MEASURES`` and ``failures``, one bit per rule of ``RULES``.  A NULL
    or empty text has no words and fails ``too_few_words``.  Repeated rows get
    equal ledger rows; an empty table gives an empty ledger.  Texts are read
    whole, in one pass without a shuffle.
    """
    t = F.col("t")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
    split = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t")).select(
        "row", "t", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")
    )
    windows = split.select("*", _windows("words").alias("windows"))
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    measured = windows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeated, _words_in_repeated("windows")).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        F.regexp_count(t, F.lit("!!")).cast("long").alias("n_shouts"),
    )
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select("*", failures.alias("failures"))


def verdict(policy: str, failures: str = "failures") -> Column:
    """True where no rule of ``policy`` failed."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: rows failing it, and rows only it rejects.

    ``only_this`` is how many more rows the policy would keep without the rule.
    Reads the bit patterns of a ledger, of which there are few; an empty ledger
    gives zeros.
    """
    mask, names = policy_mask(policy), list(RULES)
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    parts = []
    for rule in POLICIES[policy]:
        bit = 1 << names.index(rule)
        hit = F.col("failed").bitwiseAND(F.lit(bit)) != 0
        parts += [
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias(f"{rule}_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == bit, F.col("count"))), F.lit(0)).alias(f"{rule}_only"),
        ]
    totals = patterns.agg(*parts)
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_only").alias("only_this"))
        for r in POLICIES[policy]
    ]
    return totals.select(F.inline(F.array(*rows)))


def keep_passing(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns unchanged.

    The generator keeps the optimizer from copying the rule expressions into a
    filter below them, where every use would be evaluated again.
    """
    return ledger(docs, text).select(F.inline(F.when(verdict(policy), F.array("row"))))

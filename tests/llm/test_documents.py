"""Operators on documents against plain Python, row by row or as a whole."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm import decontamination, licences, mixing, quality_ledger, site_lines
from larder.llm.near_duplicates import Similarity, near_duplicates, without_near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_ledger_measures_and_policies(docs, no_docs):
    ledger = quality_ledger.ledger(docs).withColumn("kept", quality_ledger.verdict("v1")).cache()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = ledger.select("row.text", "kept", "failures", *names).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[n] for n in names) == _measures(r.text)
        assert (r.failures & 3 == 0) == (r.n_words >= 50 and 100 * r.n_repeat_words <= 50 * r.n_words)
    kept = quality_ledger.keep_passing(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    effects = {r.rule: r for r in quality_ledger.ablations(ledger, "v1").collect()}
    for bit, rule in enumerate(quality_ledger.RULES):
        assert effects[rule].failed == sum(r.failures >> bit & 1 for r in rows)
        assert effects[rule].only_this == sum(r.failures == 1 << bit for r in rows)
    assert quality_ledger.ledger(no_docs).count() == 0


@pytest.mark.parametrize("how", [Similarity(), Similarity(3, 85, 36), Similarity(3, 85, 36, block_shingles=900)])
def test_near_duplicates_equal_brute_force(docs, how):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = WORDS.findall("".join(c.lower() if c.isascii() else c for c in r.text or ""))
        n = max(1, min(len(w), how.shingle_words))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)})
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= how.percent * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    groups = defaultdict(list)
    for r, g in zip(rows, label):
        groups[g].append(r.doc_id)
    least = [min((d for d in groups[g] if d is not None), default=None) for g in label]
    expected = Counter((r.doc_id, len(s), m) for r, s, m in zip(rows, sets, least))
    found = near_duplicates(docs, how).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_one_row_of_each_group_stays(docs, no_docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    with_text = near_duplicates(docs).filter("n_shingles > 0").select("group_key").distinct().count()
    assert kept.filter(F.col("text").rlike(r"\S")).count() == with_text
    assert without_near_duplicates(no_docs).count() == 0


def test_mix_meets_targets_and_blocks_agree(docs, no_docs):
    how = mixing.Mix(block_words=16, shard_blocks=50)
    shares = mixing.document_shares(docs, how).collect()
    assert len(shares) == docs.count()
    taken, target, size = Counter(), {}, {}
    for r in shares:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert None in target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    for s in target:
        assert target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 32
    assert sorted(map(str, shares)) == sorted(map(str, mixing.document_shares(docs.repartition(5), how).collect()))
    words = mixing.mixed_blocks(docs, how).select("source", F.size(F.split(F.trim("text"), r"\s+")).alias("n")).collect()
    by_source = Counter()
    for r in words:
        by_source[r.source] += r.n
    assert by_source == taken
    assert mixing.document_shares(no_docs).count() == mixing.mixed_blocks(no_docs).count() == 0


def test_permutation_is_one(spark):
    for n in (1, 2, 7, 1000):
        places = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in places) == list(range(n))


def test_site_lines(spark, docs, no_docs):
    rows = [(i, f"menu\n\nbody {i}\n menu ", "a") for i in range(30)] + [(90, "menu", "a"), (91, None, "a"), (92, "menu\nx", "b")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in site_lines.drop_site_lines(pages).select("row.doc_id", "text", "n_dropped").collect()}
    assert found[4].text == "\nbody 4" and found[4].n_dropped == 2
    assert found[90].text == "menu" and found[91].text is None and found[92].text == "menu\nx"
    assert site_lines.drop_site_lines(docs).count() == docs.count()
    assert site_lines.drop_site_lines(no_docs).count() == 0


def test_site_lines_of_small_sites(spark):
    rows = [(i, f"menu\nbody {i}" + "\nby chance" * (i < 2), "a") for i in range(9)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_site_lines(pages).select("row.doc_id", "text").collect()}
    assert found == {i: text.removeprefix("menu\n") for i, text, _ in rows}


def test_leaks_survive_substitutions(spark, docs, no_docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew strong coffee near the old mill"
    changed = item.upper().replace("FOX", "CAT").replace("STRONG", "weak")
    rows = [(1, f"before {item} after"), (2, f"x {changed}! y"), (3, "the quick brown fox sleeps " * 9), (4, None), (5, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, item), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched for r in decontamination.leaks(texts, benchmark).collect()}
    assert found == {(1, 8): 19, (2, 8): 17}
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count()
    assert decontamination.leaks(no_docs, benchmark).count() == decontamination.leaks(texts, benchmark.limit(0)).count() == 0


def test_passages_of_long_items_and_short_items_are_leaks(spark):
    words = [f"w{i}" for i in range(300)]
    passage = words[100:270]
    passage[50::20] = ["other"] * len(passage[50::20])
    texts = ["a b " + " ".join(passage), "x " + " ".join(words[20:32]) + " y", "Is the sky, blue? Yes", "the sky is blue", "is the sky"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "Is the sky blue?"), (3, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.matched, r.item_words) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(0, 1): (164, 300), (2, 2): (4, 4)}


def _held(text, item):
    """Agreeing words of ``item`` in ``text`` by trying every offset, or None."""
    text, item = (re.findall(r"[a-z0-9]+", t.lower()) for t in (text, item))
    same, copied = set(), False
    for shift in range(-len(item), len(text) + 1):
        agree = [i for i in range(len(item)) if 0 <= i + shift < len(text) and text[i + shift] == item[i]]
        seeds = ((at, mask) for mask in decontamination.MASKS for at in range(len(item) - len(mask) + 1))
        inside = ((at, mask) for at, mask in seeds if 0 <= at + shift and at + shift + len(mask) <= len(text))
        if any(all(at + i in agree for i, read in enumerate(mask) if read == "1") for at, mask in inside):
            same |= set(agree)
            run = 1
            for a, b in zip(agree, agree[1:]):
                run = run + 1 if b - a <= 2 else 1
                copied |= run >= decontamination.LEAST_RUN
    return len(same) if copied or same and len(same) >= decontamination.LEAST_SHARE * len(item) else None


def test_leaks_equal_a_search_at_every_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 600)  # several slices
    rng = random.Random(5)
    items = [" ".join(rng.choices("abcdefgh", k=rng.randint(8, 40))) for _ in range(20)]
    texts = []
    for i in range(60):
        words = items[i % 20].split()
        for at in rng.sample(range(len(words)), len(words) * (i % 6) // 10):
            words[at] = "zz"
        begin = rng.randint(0, len(words) // 3)
        texts.append(" ".join(rng.choices("abcdefgh", k=i % 7) + words[begin:] + rng.choices("stuv", k=i % 5)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i % 23, items[i % 20]) for i in range(46)], "item_id long, text string")
    found = Counter(map(tuple, decontamination.leaks(docs, benchmark).select("doc_id", "item_id", "matched").collect()))
    held = {(d, i): _held(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    assert found == Counter((d, i % 23, held[d, i % 20]) for d in range(60) for i in range(46) if held[d, i % 20])
    assert len(found) > 60
    assert decontamination.without_leaks(docs, benchmark).count() == 60 - len({d for d, _, _ in found})


APACHE = """\
   Copyright [yyyy] [name of copyright owner]

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
GPL3 = """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def _licences(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.licence_scan(table).select("row.doc_id", "licences").collect()}
    return [found[i] for i in range(len(texts))]


def test_licence_rules_need_their_sentences_in_order(spark, docs, no_docs):
    apache = re.split(r"(?<=\.)\n", APACHE.split("\n\n", 1)[1].replace("\n\n", "\n"))
    wrapped = "\n\n".join(apache).replace(" the ", "\nthe ")
    texts = [wrapped, "\n".join(reversed(apache)), "code***\nReleased under the MIT license\nmore", None, "licence"]
    assert _licences(spark, texts) == [["Apache-2.0"], [], ["MIT"], [], []]
    assert licences.licence_scan(docs).count() == docs.count() and licences.licence_scan(no_docs).count() == 0


def test_published_notices_are_found_in_any_comment(spark):
    for notice, name in ((APACHE, "Apache-2.0"), (GPL3, "GPL-3.0-or-later")):
        lines = [x.strip() for x in notice.splitlines()]
        texts = [
            notice,
            "code\n" + notice + "code",
            "/*\n" + "".join(f" * {x}\n" for x in lines) + " */\ncode",
            "".join(f"# {x}\n" for x in ["Copyright (C) 2020 A. Writer", *lines] if x),
            " ".join(lines[2:] if name == "Apache-2.0" else lines),
        ]
        assert _licences(spark, texts) == [[name]] * len(texts)


BSD3 = """\
Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES.
"""
GPL2 = """\
    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
MPL2 = """\
  This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
ISC = """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
CC0 = """\
To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.
"""


def test_notices_of_common_licences(spark):
    lgpl = GPL2.replace("program", "library").replace("General", "Lesser General").replace("version 2 ", "version 2.1 ")
    clause = BSD3.index("3. Neither"), BSD3.index("THIS SOFTWARE")
    expected = {
        BSD3: "BSD-3-Clause",
        BSD3[: clause[0]] + "\n" + BSD3[clause[1] :]: "BSD-2-Clause",
        GPL2: "GPL-2.0-or-later",
        lgpl: "LGPL-2.1-or-later",
        GPL3.replace("General", "Affero General"): "AGPL-3.0-or-later",
        MPL2: "MPL-2.0",
        ISC: "ISC",
        CC0: "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert _licences(spark, list(expected)) == [[name] for name in expected.values()]

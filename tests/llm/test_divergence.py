"""Divergence of sources against a plain calculation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from locusdepth.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows: list[tuple], top: int) -> list[tuple]:
    group, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = ["".join(c.lower() if c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        group[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    out = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = {s: c for (g, s), c in group.items() if g == lang}
        whole = sum(sources.values(), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        shares, common = {s: share(c) for s, c in sources.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(-((p[t] - common[t]) ** 2 // common[t]), t) for t in kept if sources[s][t] and p[t] > common[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(listed)]
    return sorted(out)


@pytest.mark.parametrize("segment", [1 << 15, 16])
def test_divergence_equals_a_plain_calculation(spark, monkeypatch, segment):
    monkeypatch.setattr(divergence, "SEGMENT", segment)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcÉé\U0001f600Z") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rows = [(rng.choice((" ", "\n", "-1.\x7f")).join(rng.choices(words, range(150), k=rng.choice((0, 3, 40)))),
             rng.choice(("en", "en", "fr", None, "")), rng.choice(("a", "a", "a", "b", "é", None))) for _ in range(300)]
    rows += [("common " * 30000, "en", "a"), (None, "xx", "only"), ("rare", "xx", "b"), ("once", "yy", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    got = divergence.source_divergence(docs.repartition(5), top_terms=12).collect()
    assert sorted(map(tuple, got)) == plain(rows, 12)


def test_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_trees_pair_counts_side_by_side():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 3, (4, 300))
    trees = divergence.SegmentTrees(counts)
    for a in range(4):
        for b in range(4):
            x, y, times = trees.common(a, b)
            got = {(int(trees.values[i]), int(trees.values[j])): int(n) for i, j, n in zip(x, y, times)}
            assert got == Counter((int(i), int(j)) for i, j in zip(counts[a], counts[b]))

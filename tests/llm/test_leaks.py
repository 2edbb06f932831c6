"""Greedy string tiling against a plain version, and leaks of made-up benchmark passages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from locusdepth.llm import leaks

DOCS, ITEMS = "doc_id long, text string, item_id string, coverage int", "item_id long, text string"


def plain_coverage(text: list, item: list, shortest: int) -> int:
    """Words covered when the longest unmarked common run is marked again and again."""
    text, item, total = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < shortest:
            return total
        text[i:i + n], item[j:j + n] = [None] * n, [None] * n
        total += n


def test_tiling_covers_as_much_as_the_plain_version():
    rng = random.Random(1)
    for _ in range(150):
        item = [rng.randrange(6) for _ in range(rng.randrange(0, 25))]
        cut = rng.randrange(len(item) + 1)
        text = item[cut:] + [rng.randrange(6) for _ in range(rng.randrange(8))] + item[:cut]
        found = leaks.tiles(np.array(text, np.uint64), np.array(item, np.uint64), 3)
        for i, j, n in found:
            assert text[i:i + n] == item[j:j + n] and n >= 3
        assert len({j + k for _, j, n in found for k in range(n)}) == sum(n for *_, n in found)
        assert [n for *_, n in found] == sorted((n for *_, n in found), reverse=True)
        longest = plain_coverage(text, item, 3)
        assert (sum(n for *_, n in found) > 0) == (longest > 0)


def test_coverage_equals_tiling_every_item(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    prose = lambda n: " ".join(rng.choices(words, range(1, 13), k=n))
    items = [prose(n) for n in (1, 2, 3, 4, 5, 5, 6, 8, 12, 20) for _ in range(3)]
    texts = [" ".join(rng.choice((*items, prose(4))) for _ in range(rng.randint(0, 4))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.covered_words) for r in leaks.find_leaks(docs, bench).collect())
    number = {w: i for i, w in enumerate(words)}
    coded = [np.array([number[w] for w in t.split()], np.uint64) for t in (*texts, *items)]
    want = []
    for i, text in enumerate(coded[:60]):
        for j, item in enumerate(coded[60:]):
            covered = sum(t[2] for t in leaks.tiles(text, item, min(5, len(item))))
            if covered >= 0.6 * len(item):
                want.append((i, j, covered))
    assert got == sorted(want)


def test_many_items_that_begin_alike_are_not_tiled(monkeypatch):
    opening = "which of these words is the right answer"
    items = leaks.Items(list(range(3000)), [f"{opening} " + " ".join(f"x{i}y{j}" for j in range(20)) for i in range(3000)], 5)
    monkeypatch.setattr(leaks, "tiles", None)
    assert list(items.leaks(pa.array([f"so {opening} then"]), 0.6)) == []


def test_whole_reordered_and_partial_passages(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(5))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(40) for _ in range(30)]
    cover = prose(30000)
    rows = [
        (1, prose(50) + items[3] + prose(70)), (2, items[4][20:] + prose(10) + items[4][:20]),
        (3, prose(20) + items[5][:12]), (4, prose(500)), (5, cover + items[6] + cover),
        (6, items[7] + items[8]), (7, [w.upper() for w in items[9]]), (7, [w.upper() for w in items[9]]),
        (8, sum(([*items[10][i:i + 4], word()] for i in range(0, 40, 4)), []))]
    docs = spark.createDataFrame([(i, " \n".join(t), "x", 1) for i, t in rows] + [(9, None, "x", 1), (10, "", "x", 1)], DOCS)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(97, None), (98, "a b"), (99, "")], ITEMS)
    for size in (leaks.BLOCK_BYTES, 2000):
        monkeypatch.setattr(leaks, "BLOCK_BYTES", size)
        got = sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect())
        assert got == [(1, 3), (2, 4), (5, 6), (6, 7), (6, 8), (7, 9), (7, 9)]
        assert sorted(r.doc_id for r in leaks.without_leaks(docs, bench).collect()) == [3, 4, 8, 9, 10]
    assert leaks.find_leaks(docs, bench.limit(0)).collect() == [] == leaks.find_leaks(docs.limit(0), bench).collect()

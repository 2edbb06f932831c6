"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from locusdepth.llm import jaccard


def brute_force(texts: dict, k: int, percent: int) -> dict:
    sets = {}
    for name, text in texts.items():
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for blank in "\t\n\x0b\x0c\r":
            folded = folded.replace(blank, " ")
        words = [w for w in folded.split(" ") if w]
        sets[name] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    root = {n: n for n in sets}

    def top(n):
        return n if root[n] == n else top(root[n])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: (len(sets[n]), top(n)) for n in sets}


def made_up_texts(seed: int = 3) -> dict:
    """Invented texts: copies, chains of ever more edits, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts, passage = [None, "", " \t\n", "One", "one", "one two", "ONE  two\n", "a b c d e f g h"], [word() for _ in range(60)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice((8, 40, 150)))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(base))
            if rng.random() < 0.7:
                base = list(base)
                base[rng.randrange(len(base))] = word()
    texts.append(" ".join(word() for _ in range(20000)))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("k,percent", [(5, 80), (4, 85)])
@pytest.mark.parametrize("cell_docs", [1024, 5])
def test_classes_equal_brute_force(spark, monkeypatch, k, percent, cell_docs):
    monkeypatch.setattr(jaccard, "CELL_DOCS", cell_docs)
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, k=k, percent=percent).collect()}
    assert got == brute_force(texts, k, percent)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], schema)
    rows = sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str)
    assert rows == [(1, 2, 1), (1, 2, 1), (None, 0, None), (None, 2, 1)]
    assert jaccard.near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_tree_search_joins_what_all_pairs_join():
    rng = np.random.default_rng(5)
    base = [np.unique(rng.integers(0, 2**63, 200).astype(np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[rng.integers(0, 25):], rng.integers(0, 2**63, 5).astype(np.uint64)]))
            for b in base for _ in range(9)]
    for cut in (None, 50):
        left, right = (sets, None) if cut is None else (sets[:cut], sets[cut:])
        found, true = (list(range(len(sets))) for _ in range(2))
        for x, y in jaccard.links(left, right, 80):
            found = [found[x] if g == found[y] else g for g in found]
        for x in range(len(sets)):
            for y in range(x + 1, len(sets)):
                common = len(np.intersect1d(sets[x], sets[y]))
                if (cut is None or x < cut <= y) and 100 * common >= 80 * (len(sets[x]) + len(sets[y]) - common):
                    true = [true[x] if g == true[y] else g for g in true]
        assert len(set(zip(found, true))) == len(set(found)) == len(set(true))

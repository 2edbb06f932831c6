"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from locusdepth.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict, min_length: int, min_count: int, times: int) -> list[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, found in near.items():
        top = min(found, key=lambda v: (-known[v], v), default=None)
        form[w] = top if top and known[top] >= times * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n, len(near[w]), known.get(form[w]) or 0) for w, n in known.items())


@pytest.mark.parametrize("letters,lengths", [("ab", (5, 9)), ("abcdeéz", (6, 8)), ("aé\U0001f600b", (5, 7))])
def test_variants_equal_all_pairs(spark, letters, lengths):
    rng = random.Random(letters)  # invented words, many of them a few edits apart
    made = Counter()
    for _ in range(120):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(*lengths)))
        while len(word) > 3 and rng.random() < 0.85:
            made[word] += rng.choice((1, 4, 5, 30, 200, 2000))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", rng.choice(letters), rng.choice(letters) + word[at])) + word[at + 1:]
    table = spark.createDataFrame([(w, n - 1) for w, n in made.items()] + [(w, 1) for w in made] + [(None, 9)],
                                  "word string, n long")
    got = spellings.spelling_variants(table, min_length=5).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == brute_force(made, 5, 5, 5)


def test_words_of_texts(spark):
    texts = ["Ça alors! ÇA Hé×llo don't", None, "", "x" * 70000 + " A aĀa", "123 ..."]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)] + [(None, "A a", "?")], "key int, body string, word string")
    got = Counter({(r.key, r.word): r.n for r in spellings.document_words(docs, "key", "body").collect()})
    expected = Counter()
    for key, text in [*enumerate(texts), (None, "A a")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[key, "".join(c.lower() if c <= "Z" else c for c in run)] += 1
    assert got == expected


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []

"""Personal data spans against plain regular expressions, and credentials by vote."""

from __future__ import annotations

import random
import re

from locusdepth.llm import personal

SCHEMA = "doc_id long, text string, email string, runs int"


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text: str) -> dict:
    only = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda p, ok: [(m.start(), m.end()) for m in re.finditer(p, text) if ok(m)]
    return {
        "email": find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": find(r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only(m)) <= 19 and luhn(only(m))),
        "phone": find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only(m)) <= 15)}


def test_fixed_kinds_equal_plain_patterns(spark):
    rng = random.Random(12)
    # Invented addresses and numbers, whole and damaged.
    parts = ["a@b.co", "x.y+z@m-1.example.org", "@", ".", "..", "_", "é", "🙂", " ", "-", "\n", "+", "+1 (743) 555-3824", "12.0.255.1",
             "256.1.1.1", "0001.2.3.4", "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "7", "word", "(", "0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(1500)]
    texts += ["", "a" * 50_000 + "@", "1" * 50_000, "1 " * 20_000, "9." * 20_000, "a@" + "b." * 20_000, "é 1.2.3.4 " * 500]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in personal.find_personal_data(docs).collect():
        want = plain(texts[r.doc_id])
        assert {k: [tuple(s) for s in r[k]] for k in want} == want, texts[r.doc_id][:200]


def test_credentials_are_told_from_other_runs(spark):
    rng = random.Random(3)
    # Invented credentials and identifiers.
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'words token = "{secret()}" more words') for i in range(60)]
    rows += [(100 + i, f"see example.com/some-page-about-words-{i} for more") for i in range(60)]
    rows += [(200, None), (None, "nothing here 1"), (300, f"left alone {secret()} here")]
    got = {r.doc_id: [tuple(s) for s in r.secret] for r in personal.find_personal_data(
        spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()}
    assert all(got[i] == [(15, 55)] for i in range(60)) and got[300] == [(11, 51)]
    assert not any(got[i] for i in got if i is None or 100 <= i <= 200)
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []

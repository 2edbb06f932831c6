"""Text measures against a plain version, and the weighing of rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from locusdepth.llm import measures, quality, voting

SCHEMA = "doc_id long, text string, kept string, measures int"


def plain(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_lines": len(lines),
            "n_symbols": sum(c in "#*$%&|<>" for c in text), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)})}


def test_measures_equal_the_plain_version():
    rng = random.Random(4)
    texts = [None, "", "\n\n", " \n a\n a\na \na", "\na b c a b c", "é ü|# x\r\né ü|# x\r\n", "a a a a", "\x85 \xa0x"]
    texts += ["".join(rng.choice("ab é\n\t#|X") for _ in range(rng.randrange(400))) for _ in range(300)]
    texts.append(" ".join(rng.choice("abcdefghij") for _ in range(50_000)))
    for column in (pa.array(texts), pa.array(["zz", *texts]).slice(1), pa.array([None], pa.string()), pa.array([], pa.string())):
        got = measures.measure(column)
        for i, text in enumerate(column.to_pylist()):
            want = plain(text)
            assert {k: int(got[k][i]) for k in want} == want, text


def test_reliable_rules_outweigh_the_others():
    n = len(quality.RULES)
    clean, junk, noisy = "g" * n, "bb" + "g" * (n - 2), "g" * (n - 2) + "bg"
    found = voting.weigh({clean: 9000, junk: 900, noisy: 60, "b" + "g" * (n - 1): 30})
    assert found[clean] > 0.99 and found[noisy] > 0.5 and found[junk] < 0.01
    assert voting.weigh({clean: 3})[clean] > 0.9 and voting.weigh({}) == {}


def test_junk_goes_and_clean_texts_stay(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    rows = [(i, prose(200) + "\n" + prose(100)) for i in range(200)]
    rows += [(1000 + i, " ".join(word() + "***" for _ in range(150))) for i in range(15)]
    rows += [(1100 + i, " ".join(word().upper() + "!!" for _ in range(150))) for i in range(15)]
    rows += [(1200, None), (1201, ""), (1202, prose(49)), (1203, "buy " * 500), (None, prose(60))]
    df = quality.judged(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    got = {r.doc_id: r.kept for r in df.collect()}
    assert got == {i: i is None or i < 1000 for i, _ in rows}
    assert df.columns == ["doc_id", "text", "measures", "quality", "kept"]
    assert quality.judged(spark.createDataFrame([], SCHEMA)).collect() == []

"""Mixing to target weights: targets, closeness, limits and repeatability."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from locusdepth.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def shares(sizes: dict, most: int = 3) -> dict:
    """Targets by resharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else unit * weight[s]
            left -= target[s]
        free -= full or free
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 5) if i % 50 else []) if i % 31 else None,
             rng.choices([None, "a", "b", "B", "é", "hot"], [1, 2, 3, 2, 0.2, 15])[0], "x") for i in range(4000)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_taken_words_meet_the_targets(docs):
    rows, df = docs
    source = {r[0]: r[2] for r in rows}
    got = mixing.mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r["size"] * r.copies
        target[s] = r.target
        assert 0 <= r.copies <= 3
    assert {r[0]: len((r[1] or "").split()) for r in rows} == {r.doc_id: r["size"] for r in got}
    want = shares(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= max(r["size"] for r in got if source[r.doc_id] == s)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(df.repartition(5)).collect()))


def test_rounding_keeps_expectations(spark):
    rows = [(1, 3 + i % 4, i * 7919, i, 0.1 + 0.2 * (i % 4)) for i in range(800)]
    df = spark.createDataFrame(rows, "source int, size long, key long, id long, part double")
    total = defaultdict(float)
    for seed in range(4):
        for r in mixing.round_parts(df, seed).collect():
            assert r.part in (0.0, 1.0)
            total[r.id % 4] += r.part / 800
    assert all(abs(total[i] - (0.1 + 0.2 * i)) < 0.06 for i in range(4))


def test_corpus_repeats_rows_and_odd_tables_work(spark, docs):
    _, df = docs
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(df).collect() if r.copies}
    got = defaultdict(int)
    for r in mixing.take_mix(df).collect():
        got[r.doc_id] += 1
    assert got == copies
    assert mixing.take_mix(spark.createDataFrame([], SCHEMA)).collect() == []
    only_null = spark.createDataFrame([(None, None, None, None)] * 2, SCHEMA)
    assert [tuple(r) for r in mixing.mix_sources(only_null).collect()] == [(None, 0, 0, 0.0, 0)] * 2


def test_equal_rows_trade_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATS", 20)
    rows = [(1, "one two", "a", "x")] * 3000 + [(i, "one two three", "b", "x") for i in range(1000)]
    df = spark.createDataFrame(rows, SCHEMA)
    largest = mixing._apart(df.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("key")))
    assert largest.groupBy("key").count().agg(F.max("count")).first()[0] == 1
    runs = [sorted(map(tuple, mixing.mix_sources(df.repartition(n)).collect())) for n in (3, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == 4000
    taken, target = sum(r[1] * r[4] for r in runs[0] if r[1] == 2), next(r[3] for r in runs[0] if r[1] == 2)
    assert abs(taken - target) <= 2


def test_rows_without_an_id_or_with_a_shared_one_keep_their_texts(spark):
    rows = [(None if i % 2 else 7, f"text {i}", "a", "x") for i in range(20)]
    got = mixing.take_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((r[0] or 0, r[1]) for r in rows)

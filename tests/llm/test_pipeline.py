"""The corpus pipeline on made-up documents: each stage removes what it should and nothing else."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_out_junk_copies_and_leaks(spark, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item = prose(40)
    good = [(i, prose(120), "en", "ab"[i % 2], 1) for i in range(60)]
    copies = [(100 + i, good[i][1] + " end", "en", "a", 1) for i in range(10)] + [good[5]]
    junk = [(200 + i, prose(80).replace(" ", "*** ### "), "en", "b", 1) for i in range(10)] + [(300, None, None, None, None)]
    leaked = [(400, prose(50) + " " + item + " " + prose(50), "en", "b", 1)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(good + copies + junk + leaked, SCHEMA)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == sorted([r[0] for r in good + copies + leaked])
    assert kept[1] == [*range(60), 400] and kept[2] == [*range(60)]


def test_texts_that_share_an_id_or_have_none_stay(spark, scratch):
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([(1, one), (1, other), (None, other + " end"), (None, "c " * 9), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, scratch).collect()
    assert len(kept) == 4 and sum(r.text is not None and r.text.startswith("b0") for r in kept) == 1
    assert {r.text for r in kept} >= {one, "c " * 9, None}


def test_empty_documents_run_through(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.collect() == [] and got.columns[-1] == "shard"

"""Rendezvous sharding: proportions, movement when a shard is added, and gapless slots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from locusdepth.llm import shards


def test_a_new_shard_takes_rows_only_into_itself_and_weights_set_the_shares(spark):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id")
    both = (keys.withColumn("old", shards.rendezvous_shard(["doc_id"], [1, 2, 1]))
            .withColumn("new", shards.rendezvous_shard(["doc_id"], [1, 2, 1, 1])).collect())
    assert {r.new for r in both if r.new != r.old} == {3}
    assert abs(sum(r.new == 3 for r in both) / 20000 - 1 / 5) < 0.015
    share = Counter(r.old for r in both)
    assert all(abs(share[i] / 20000 - w / 4) < 0.015 for i, w in enumerate((1, 2, 1)))


def test_slots_have_no_gaps_whatever_the_bucket_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLOT_BUCKET", 50)
    rows = [(i if i % 7 else None, "x") for i in range(1000)] + [(5, "again")] * 40
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    placed = shards.number_slots(shards.assign_shards(df, ["doc_id"], [1.0] * 6), ["doc_id"]).collect()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shard_of[r.doc_id].add(r.shard)
    assert len(placed) == 1040 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_empty_table_and_refused_weights(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shards.number_slots(shards.assign_shards(empty, ["doc_id"], [1.0]), ["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        shards.rendezvous_shard([F.lit(1)], [0, 0])

"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard scores every key with a hash of the two, and the key goes to the
highest score. A new shard only takes the keys on which it scores highest, so
nothing moves between the old ones. Scores of ``-weight / ln(u)``, with ``u``
uniform, give each shard a share in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOT_BUCKET = 100_000


def _score(key: Column, shard: Column, weight: Column) -> Column:
    """The shard's score on a 64-bit key hash."""
    drawn = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    return -weight / F.ln((drawn + F.lit(0.5)) / F.lit(float(2**53)))


def rendezvous_shard(keys: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of the record with these key columns.

    Null keys are values like any other, so rows with equal keys always share a
    shard. A weight of 0 leaves a shard empty.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    key = F.xxhash64(*keys)
    shares = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0))
    scored = F.transform(shares, lambda s: F.struct(_score(key, s["shard"], s["weight"]), s["shard"]))
    return F.array_max(scored)["shard"]


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """``df`` with its shard as a last column; a column of that name is replaced. Nothing is shuffled."""
    column = rendezvous_shard(keys, weights)
    return df.drop(shard).withColumn(shard, column)


def number_slots(df: DataFrame, keys: Sequence[str], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``df`` with each row's place in its shard: 0, 1, 2 ... without gaps, in order of a hash of ``keys``.

    A shard is numbered in buckets of about 100,000 rows, ranges of the hash,
    each starting where the one before ended; so no task holds a whole shard.
    Rows with equal keys get neighbouring slots in any order.
    """
    buckets = max(1, df.count() // SLOT_BUCKET)
    hashed = df.withColumn("_order", F.xxhash64(*keys, F.lit("slot")))
    hashed = hashed.withColumn("_bucket", F.floor((F.shiftrightunsigned("_order", 33) * buckets) / F.lit(2**31)))
    sizes = hashed.groupBy(shard, "_bucket").count()
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard), "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_bucket").orderBy("_order", *keys)
    return (hashed.withColumn("_place", F.row_number().over(inside) - 1).join(starts, [shard, "_bucket"])
            .select(*df.columns, (F.col("_start") + F.col("_place")).alias(slot)))

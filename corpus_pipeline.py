"""A training corpus from raw documents: quality, near duplicates, benchmark leaks, source mix, shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
leaves, with the columns of ``documents``; the last adds the shard. ``run``
writes every stage's result to the shared checkpoint folder and reads it again
for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusdepth.llm import jaccard, leaks, mixing, quality, shards
from locusdepth.llm.store import written
from locusdepth.sources.tables import read_table

SHARDS = 40


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return quality.judged(docs).where("kept").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate class (five-word shingles, 0.8 similar).

    Rows are told apart by a number written with them, so different texts that share
    an id, or have none, all stay.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    first = jaccard.near_duplicates(rows, "_row").where("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target share asks for, three times at most."""
    return mixing.take_mix(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard; copies of a document share it."""
    return shards.assign_shards(docs, ["doc_id"], [1.0] * SHARDS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", put_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus that all stages make of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

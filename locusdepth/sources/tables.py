"""Access to the cohort's tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("contigs", "specimens", "read_groups", "aligned_reads", "ref_chunks",
          "vcf_lines", "loci_lists")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df``, round-robin repartitioned if its scan yields fewer partitions than cores.

    A table stored as a few large row groups is read by a few tasks, and the
    work done before the first shuffle (CIGAR parsing, map-side join and
    aggregation) would run on those tasks alone. Large tables split into many
    scan partitions and are returned unchanged. Filters and column pruning
    still reach the scan, below the repartition.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, e.g. ``read_table(spark, "/data/cohort", "aligned_reads")``."""
    return spark.read.parquet(table_path(tables_dir, name))

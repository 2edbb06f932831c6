"""Text files as (file_name, line_no, value) rows, numbered in file order.

A text scan splits a file among tasks; row ids from the scan order lines
inside each split. Lines are counted per split (one row per split), a
running sum over a file's splits gives each split's first line number, and
a row number inside the split completes the numbering, so no task reads a
whole file. Catalogue (VCF) and loci files come in this shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusdepth.sources.bgzf import read_compressed_lines


def numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """file_name (base name), line_no (1-based), value for every line of the files."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("idx"), "value")
    counts = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "path", "split",
        F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("split")
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("path", "split").orderBy("idx"))
    return (raw.withColumn("k", within).join(offsets, ["path", "split"])
            .select("file_name", (F.col("before") + F.col("k")).cast("bigint").alias("line_no"),
                    "value"))


def read_vcf_files(spark: SparkSession, paths, block_compressed: bool = False) -> DataFrame:
    """Catalogue (VCF) text files in the catalogue-lines shape: file_name, line_no, value.

    Spark reads a compressed file in one task. Catalogues are published in
    block-compressed files (``.vcf.gz``), which many tasks can share: for a file or
    folder of those set ``block_compressed``.
    """
    return read_compressed_lines(spark, paths) if block_compressed else numbered_lines(spark, paths)

"""Input checks run before depth jobs: flag categories, repeats, contig names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.session import shared_dir
from locusdepth.sources.alignments import (
    DUPLICATE, QC_FAIL, SECONDARY, SUPPLEMENTARY, UNMAPPED, has_flag,
)
from locusdepth.sources.loci import read_loci
from locusdepth.sources.vcf import catalogue_records

REPEAT_CANDIDATES_BROADCAST_ROWS = 2_000_000


def read_flag_summary(reads: DataFrame) -> DataFrame:
    """Per sample: all rows, rows per flag category, and rows repeating an earlier row.

    Repeats are found in two passes so the full rows never shuffle: rows are
    first counted per (sample, 64-bit hash of all columns); only rows whose
    hash occurs more than once are then grouped on all their columns, which
    settles hash collisions exactly (NULLs compare equal in grouping).
    """
    cols = reads.columns
    categories = reads.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(has_flag(bit)).alias(name) for name, bit in (
            ("unmapped", UNMAPPED), ("secondary", SECONDARY), ("qc_fail", QC_FAIL),
            ("duplicate", DUPLICATE), ("supplementary", SUPPLEMENTARY))])
    hashed = reads.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    candidates = (hashed.groupBy("sample_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("sample_id", "_h"))
    # Decide the join from the measured candidate count: broadcasting keeps the
    # full rows from shuffling; a large candidate set falls back to a shuffle join.
    # The candidates are written to the shared checkpoint folder once, so the
    # count and the join read them instead of aggregating the table twice.
    shared_dir(reads.sparkSession)
    candidates = candidates.checkpoint(eager=True)
    if candidates.count() <= REPEAT_CANDIDATES_BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    suspects = hashed.join(candidates, ["sample_id", "_h"], "left_semi")
    repeated = (suspects.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
                .groupBy("sample_id").agg(F.sum(F.col("_k") - 1).alias("repeated")))
    return (categories.join(repeated, "sample_id", "left")
            .select("sample_id", *[F.col(c).cast("bigint").alias(c) for c in (
                "rows", "unmapped", "secondary", "qc_fail", "duplicate", "supplementary")],
                    F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated")))


def contig_name_audit(reads: DataFrame, vcf_lines: DataFrame, loci_lists: DataFrame,
                      contigs: DataFrame) -> DataFrame:
    """Per source and contig name as written: occurrences and whether it is in the dictionary."""
    names = (reads.where(F.col("contig").isNotNull())
             .select(F.lit("reads").alias("source"), "contig")
             .unionByName(catalogue_records(vcf_lines)
                          .select(F.lit("catalogue").alias("source"), "contig"))
             .unionByName(read_loci(loci_lists).select(F.lit("loci").alias("source"), "contig")))
    counted = names.groupBy("source", "contig").agg(F.count(F.lit(1)).alias("n"))
    # The contig dictionary is a fixed-size header table, safe to broadcast.
    known = F.broadcast(contigs.select(contig_key("contig").alias("key")).distinct()
                        .withColumn("known", F.lit(True)))
    return (counted.withColumn("key", contig_key("contig"))
            .join(known, "key", "left")
            .select("source", "contig", F.col("n").cast("bigint").alias("n"),
                    F.coalesce("known", F.lit(False)).alias("known")))

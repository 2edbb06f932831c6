"""Tumor/normal depth and log2 depth ratio (LogR) at capture sites.

The core is :func:`paired_depth`: one sweep shuffle of the two samples'
read events, runs of constant depth cut to the capture targets, then the ratio
at each site and a genome-order sort.
Variants of the job (integer ratio, the legacy single-sample run,
filtered reads, catalogue masking, separate tracks, text lines) reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.ratios import integer_log_ratio, log_ratio
from locusdepth.functions.text import position_label, tsv_line
from locusdepth.operators.coverage import run_bases, runs_at_targets
from locusdepth.operators.intervals import SWEEP_BIN, base_set, bin_pieces, bin_set, in_base_set
from locusdepth.operators.order import genome_sorted, with_genome_ordinal
from locusdepth.plans.loci_ratios import paired_depth_runs
from locusdepth.plans.sites import capture_pieces, catalogue_intervals
from locusdepth.sources.alignments import primary_filter
from locusdepth.sources.loci import capture_intervals


def _target_runs(reads: DataFrame, loci_lists: DataFrame, tumor: str, normal: str | None) -> DataFrame:
    """Runs of constant depth of both samples on capture targets, with their genome bin."""
    bins = bin_set(bin_pieces(capture_intervals(loci_lists), [], SWEEP_BIN))
    return runs_at_targets(paired_depth_runs(reads, tumor, normal, bins=bins), capture_pieces(loci_lists), keep_bin=True)


def paired_depth(reads: DataFrame, loci_lists: DataFrame, tumor: str, normal: str | None,
                 primary_only: bool = False) -> DataFrame:
    """contig, pos, tumor_depth, normal_depth at capture sites covered by either sample.

    Single sites first appear after the last grouping, so no task holds those of many targets.
    """
    if primary_only:
        reads = reads.where(primary_filter())
    return run_bases(_target_runs(reads, loci_lists, tumor, normal)).select("contig", "pos", "tumor_depth", "normal_depth")


def tumor_log_ratios(reads: DataFrame, loci_lists: DataFrame, tumor: str, normal: str,
                     integer_ratio: bool = False, primary_only: bool = False) -> DataFrame:
    """Per-site depths and LogR in genome order.

    ``integer_ratio`` uses the legacy whole-number quotient of the depths;
    ``primary_only`` counts only primary, non-duplicate, QC-passing reads.
    """
    ratio = integer_log_ratio if integer_ratio else log_ratio
    d = paired_depth(reads, loci_lists, tumor, normal, primary_only)
    return genome_sorted(d.select("contig", "pos",
                                  ratio("tumor_depth", "normal_depth").alias("log_r"),
                                  "tumor_depth", "normal_depth"))


def log_ratios_as_shipped(reads: DataFrame, loci_lists: DataFrame, tumor: str) -> DataFrame:
    """The legacy output: tumor reads as both samples, integer ratio (0.0 everywhere)."""
    d = paired_depth(reads, loci_lists, tumor, tumor)
    return genome_sorted(d.select("contig", "pos",
                                  integer_log_ratio("tumor_depth", "normal_depth").alias("log_r"),
                                  "tumor_depth", "normal_depth"))


def normal_log_ratios(reads: DataFrame, loci_lists: DataFrame, tumor: str,
                      normal: str) -> DataFrame:
    """The normal track: 0.0 at every site of the tumor LogR output."""
    d = paired_depth(reads, loci_lists, tumor, normal)
    return genome_sorted(d.select("contig", "pos", F.lit(0.0).alias("log_r")))


def _on_catalogue(runs: DataFrame, vcf_lines: DataFrame) -> DataFrame:
    """The sites of ``runs`` with ``on_snp``; one bitmap of catalogue bases a bin is joined."""
    known = base_set(catalogue_intervals(vcf_lines))
    return run_bases(runs.join(known, ["contig", "bin"], "left")).withColumn("on_snp", in_base_set()).drop("bin", "words")


def known_site_log_ratios(reads: DataFrame, loci_lists: DataFrame, vcf_lines: DataFrame,
                          tumor: str, normal: str) -> DataFrame:
    """LogR and depths zeroed where the site is not a non-intronic catalogue base."""
    d = _on_catalogue(_target_runs(reads, loci_lists, tumor, normal), vcf_lines)
    on = F.col("on_snp")
    return genome_sorted(d.select(
        "contig", "pos",
        F.when(on, log_ratio("tumor_depth", "normal_depth")).otherwise(F.lit(0.0)).alias("log_r"),
        F.when(on, F.col("tumor_depth")).otherwise(F.lit(0).cast("bigint")).alias("tumor_depth"),
        F.when(on, F.col("normal_depth")).otherwise(F.lit(0).cast("bigint"))
        .alias("normal_depth"),
        "on_snp"))


def masked_depth(reads: DataFrame, loci_lists: DataFrame, vcf_lines: DataFrame,
                 sample: str) -> DataFrame:
    """One sample's depth at capture sites it covers, 0 off the catalogue."""
    d = _on_catalogue(_target_runs(reads, loci_lists, sample, None), vcf_lines)
    return genome_sorted(d.select(
        "contig", "pos",
        F.when(F.col("on_snp"), F.col("tumor_depth")).otherwise(F.lit(0).cast("bigint"))
        .alias("depth")))


TRACKS = ("tumor_logR", "tumor_readDepth", "normal_readDepth")


def depth_tracks(reads: DataFrame, loci_lists: DataFrame, tumor: str, normal: str) -> DataFrame:
    """The three tracks as one table: track, contig, pos, value (double)."""
    d = paired_depth(reads, loci_lists, tumor, normal)
    stacked = d.select("contig", "pos", F.explode(F.array(
        F.struct(F.lit(TRACKS[0]).alias("track"),
                 log_ratio("tumor_depth", "normal_depth").alias("value")),
        F.struct(F.lit(TRACKS[1]).alias("track"),
                 F.col("tumor_depth").cast("double").alias("value")),
        F.struct(F.lit(TRACKS[2]).alias("track"),
                 F.col("normal_depth").cast("double").alias("value")))).alias("t"))
    return genome_sorted(stacked.select("t.track", "contig", "pos", "t.value"),
                         "contig", "pos")


def log_ratio_line(df: DataFrame) -> DataFrame:
    """Rows of a LogR table as their text line, keeping contig and pos for sorting."""
    return df.select("contig", "pos", tsv_line(position_label("contig", "pos"), "log_r",
                                               "tumor_depth", "normal_depth").alias("line"))


def log_ratio_lines(reads: DataFrame, loci_lists: DataFrame, tumor: str,
                    normal: str) -> DataFrame:
    """ordinal (1-based genome order) and the exact text line of each output row."""
    d = paired_depth(reads, loci_lists, tumor, normal).select(
        "contig", "pos", log_ratio("tumor_depth", "normal_depth").alias("log_r"),
        "tumor_depth", "normal_depth")
    lines = with_genome_ordinal(log_ratio_line(d))
    return lines.select("ordinal", "line").orderBy("ordinal")

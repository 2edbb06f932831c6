"""GC-content correction of tumor LogR.

Capture efficiency depends on the GC content of the target, which shows up as
a trend of LogR against GC. Each merged capture target gets its reference GC
fraction (G or C among the A/C/G/T bases of the reference chunks covering it);
a least-squares slope of LogR on GC is fitted over the pair's sites with a
finite LogR, and the trend is removed around the mean GC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.intervals import bin_of, bins_spanned
from locusdepth.operators.order import genome_sorted
from locusdepth.operators.pileup import overlap_join
from locusdepth.plans.log_ratios import paired_depth
from locusdepth.plans.sites import capture_targets
from locusdepth.sources.reference import reference_chunks

GC_BIN = 1024


def target_gc(loci_lists: DataFrame, ref_chunks: DataFrame) -> DataFrame:
    """Per merged capture target: contig, start_pos, end_pos, gc (NULL without reference)."""
    targets = capture_targets(loci_lists)
    t = (targets.select(F.col("contig"), F.col("start_pos").alias("t_start"),
                        F.col("end_pos").alias("t_end"))
         .withColumn("bin", F.explode(bins_spanned("t_start", "t_end", GC_BIN))))
    c = (reference_chunks(ref_chunks)
         .select("contig", F.col("start_pos").alias("c_start"), F.col("end_pos").alias("c_end"),
                 "bases")
         .withColumn("bin", F.explode(bins_spanned("c_start", "c_end", GC_BIN))))
    lo, hi = F.greatest("t_start", "c_start"), F.least("t_end", "c_end")
    # A target/chunk overlap is met in every bin both span; count it in the
    # bin where the overlap starts.
    pairs = (t.join(c, ["contig", "bin"]).where((lo < hi) & (bin_of(lo, GC_BIN) == F.col("bin")))
             .select("contig", "t_start", "t_end",
                     F.upper(F.col("bases").substr(lo - F.col("c_start") + 1, hi - lo))
                     .alias("seg")))
    n = F.length("seg")
    counted = pairs.groupBy("contig", "t_start", "t_end").agg(
        F.sum(n - F.length(F.regexp_replace("seg", "[GC]", ""))).alias("gc_bases"),
        F.sum(n - F.length(F.regexp_replace("seg", "[ACGT]", ""))).alias("known"))
    return (targets.join(counted.withColumnRenamed("t_start", "start_pos")
                         .withColumnRenamed("t_end", "end_pos"),
                         ["contig", "start_pos", "end_pos"], "left")
            .select("contig", "start_pos", "end_pos",
                    F.when(F.col("known") > 0, F.col("gc_bases") / F.col("known")).alias("gc")))


def gc_corrected_log_ratios(reads: DataFrame, loci_lists: DataFrame, ref_chunks: DataFrame,
                            tumor: str, normal: str) -> DataFrame:
    """contig, pos, log_r, gc, corrected_log_r, tumor_depth, normal_depth in genome order.

    The fit is two numbers (slope and mean GC) from one aggregate; sites
    without reference GC or with a non-finite LogR keep their LogR.
    """
    d = paired_depth(reads, loci_lists, tumor, normal).select(
        "contig", "pos", log_ratio("tumor_depth", "normal_depth").alias("log_r"),
        "tumor_depth", "normal_depth")
    with_gc = overlap_join(target_gc(loci_lists, ref_chunks), d).select(
        "contig", "pos", "log_r", "gc", "tumor_depth", "normal_depth")
    finite = F.col("log_r").isNotNull() & ~F.col("log_r").isin(float("inf"), float("-inf"))
    fit = (with_gc.where(finite & F.col("gc").isNotNull())
           .agg(F.covar_pop("gc", "log_r").alias("cov"), F.var_pop("gc").alias("var"),
                F.avg("gc").alias("mean_gc")).first())
    slope = fit["cov"] / fit["var"] if fit["var"] else 0.0
    mean_gc = fit["mean_gc"] or 0.0
    corrected = F.when(finite & F.col("gc").isNotNull(),
                       F.col("log_r") - F.lit(slope) * (F.col("gc") - F.lit(mean_gc))) \
        .otherwise(F.col("log_r"))
    return genome_sorted(with_gc.select("contig", "pos", "log_r", "gc",
                                        corrected.alias("corrected_log_r"),
                                        "tumor_depth", "normal_depth"))

"""Choosing and replacing normals: identity checks by alleles, LogR against pooled normals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.coverage import run_bases, runs_at_targets
from locusdepth.operators.intervals import SWEEP_BIN, bin_events, bin_pieces, bin_set
from locusdepth.plans.alleles import allele_frequency
from locusdepth.plans.cohort import specimen_kind, tumor_normal_pairs
from locusdepth.plans.sites import capture_pieces
from locusdepth.sources.alignments import aligned_intervals, is_aligned


def closest_normal(reads: DataFrame, vcf_lines: DataFrame, specimens: DataFrame,
                   min_shared: int = 20) -> DataFrame:
    """For each tumor, the normal of any patient whose allele frequencies agree best.

    Distance is the mean absolute BAF difference over shared (contig, pos, ref,
    alt); normals sharing fewer than ``min_shared`` rows don't compete. A closest
    normal of another patient points to swapped specimens. Distances closer than
    1e-9 tie and go to the smallest sample id. Columns: tumor_sample_id,
    closest_sample_id, shared, distance, same_patient; the last four are NULL
    when no normal competes.
    """
    people = specimens.select("sample_id", "patient_id", specimen_kind().alias("kind"))
    baf = (allele_frequency(reads, vcf_lines).where("baf is not null")
           .join(people.select("sample_id", "kind"), "sample_id"))
    site = ["contig", "pos", "ref", "alt"]
    tumors = baf.where("kind = 'tumor'").select(*site, F.col("sample_id").alias("tumor_sample_id"),
                                                F.col("baf").alias("tumor_baf"))
    normals = baf.where("kind = 'normal'").select(*site, F.col("sample_id").alias("closest_sample_id"), "baf")
    distances = (tumors.join(normals, site).groupBy("tumor_sample_id", "closest_sample_id")
                 .agg(F.count(F.lit(1)).alias("shared"),
                      F.avg(F.abs(F.col("tumor_baf") - F.col("baf"))).alias("distance"))
                 .where(F.col("shared") >= min_shared))
    least = distances.groupBy("tumor_sample_id").agg(F.min("distance").alias("least"))
    closest = (distances.join(least, "tumor_sample_id").where("distance - least < 1e-9")
               .groupBy("tumor_sample_id")
               .agg(F.min(F.struct("closest_sample_id", "shared", "distance")).alias("c"))
               .select("tumor_sample_id", "c.*"))
    patient = people.select(F.col("sample_id").alias("closest_sample_id"),
                            F.col("patient_id").alias("normal_patient"))
    return (people.where("kind = 'tumor'").withColumnRenamed("sample_id", "tumor_sample_id")
            .join(closest, "tumor_sample_id", "left").join(patient, "closest_sample_id", "left")
            .select("tumor_sample_id", "closest_sample_id", "shared", "distance",
                    (F.col("patient_id") == F.col("normal_patient")).alias("same_patient")))


# Runs of two tracks meet in stretches of this many bases, so few pairs are compared.
MEETING_BIN = 64


def _filled_runs(events: DataFrame, openings: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of constant depth, 0 included, that fill the genome bins of ``openings`` (keys, contig, bin)."""
    part = [*keys, "contig", "bin"]
    opened = openings.select(*part, (F.col("bin") * SWEEP_BIN).alias("pos"), F.lit(0).cast("bigint").alias("delta"))
    changes = events.groupBy(*part, "pos").agg(F.sum("delta").alias("delta")).where("delta != 0").unionByName(opened)
    order = Window.partitionBy(*part).orderBy("pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.select(*part, F.col("pos").alias("start_pos"), F.sum("delta").over(so_far).alias("depth"),
                           F.coalesce(F.lead("pos").over(order), (F.col("bin") + 1) * SWEEP_BIN).alias("end_pos"))
            .where("start_pos < end_pos"))


def unmatched_log_ratios(reads: DataFrame, loci_lists: DataFrame, specimens: DataFrame) -> DataFrame:
    """LogR of tumors without a sequenced normal of their own, against the mean of all normals.

    The depth changes of all normals are summed into one pooled track, which is
    shuffled once however many such tumors there are; it meets each tumor's runs where
    both lie on targets. Only reads near capture targets take part. ``normal_depth`` is
    the mean over all sequenced normals, zeros included. Columns: tumor_sample_id,
    contig, pos, log_r, tumor_depth, normal_depth, for capture sites that the tumor or
    any normal covers.
    """
    sequenced = reads.where(is_aligned()).select("sample_id").distinct()
    pool = (specimens.where(specimen_kind() == "normal").select("sample_id").distinct()
            .join(sequenced, "sample_id", "left_semi"))
    pairs = tumor_normal_pairs(specimens).join(
        sequenced, F.col("tumor_sample_id") == F.col("sample_id"), "left_semi")
    tumors = (pairs.join(sequenced, F.col("normal_sample_id") == F.col("sample_id"), "left_anti")
              .select("tumor_sample_id").distinct())

    targets = capture_pieces(loci_lists)
    events = bin_events(aligned_intervals(reads), ["sample_id"], bins=bin_set(targets))
    bins = targets.select("contig", "bin").distinct()
    # The manifest has one row per specimen, few enough to broadcast.
    pooled = _filled_runs(events.join(F.broadcast(pool), "sample_id"), bins, [])
    own = _filled_runs(events.join(F.broadcast(tumors), F.col("sample_id") == F.col("tumor_sample_id")),
                       bins.crossJoin(F.broadcast(tumors)), ["tumor_sample_id"])
    pooled = bin_pieces(runs_at_targets(pooled, targets).withColumnRenamed("depth", "pooled"), ["pooled"], MEETING_BIN)
    own = bin_pieces(runs_at_targets(own, targets).withColumnRenamed("depth", "tumor_depth"),
                     ["tumor_sample_id", "tumor_depth"], MEETING_BIN)
    runs = runs_at_targets(own, pooled).where("tumor_depth + pooled > 0")
    size = pool.agg(F.count(F.lit(1)).alias("size"))
    mean = F.when(F.col("size") > 0, F.col("pooled") / F.col("size")).otherwise(F.lit(0.0))
    sites = (run_bases(runs.crossJoin(F.broadcast(size)))
             .withColumn("normal_depth", mean))
    return sites.select("tumor_sample_id", "contig", "pos", log_ratio("tumor_depth", "normal_depth").alias("log_r"),
                        "tumor_depth", "normal_depth")

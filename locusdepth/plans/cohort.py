"""Cohort-wide runs: tumor/normal pairing and LogR for every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.coverage import run_bases, runs_at_targets
from locusdepth.operators.intervals import bin_events, bin_set
from locusdepth.plans.sites import capture_pieces
from locusdepth.sources.alignments import aligned_intervals


def specimen_kind():
    """``tumor``/``normal`` after trimming white space and ignoring case; else NULL."""
    k = F.lower(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    return F.when(k.isin("tumor", "normal"), k)


def tumor_normal_pairs(specimens: DataFrame) -> DataFrame:
    """One row per tumor: patient_id, tumor_sample_id, normal_sample_id (smallest, or NULL)."""
    kinds = specimens.select("patient_id", "sample_id", specimen_kind().alias("k"))
    normals = (kinds.where(F.col("k") == "normal").groupBy("patient_id")
               .agg(F.min("sample_id").alias("normal_sample_id")))
    tumors = kinds.where(F.col("k") == "tumor").select(
        "patient_id", F.col("sample_id").alias("tumor_sample_id"))
    return tumors.join(normals, "patient_id", "left").select(
        "patient_id", "tumor_sample_id", "normal_sample_id")


def pair_roles(pairs: DataFrame) -> DataFrame:
    """Two rows per complete pair: sample_id, tumor_sample_id, normal_sample_id, is_tumor.

    Joining sample-level results to this table attributes each sample to every
    pair it belongs to (a normal may serve two tumors) in a single join.
    """
    complete = pairs.where(F.col("normal_sample_id").isNotNull())
    role = F.explode(F.array(
        F.struct(F.col("tumor_sample_id").alias("sample_id"), F.lit(True).alias("is_tumor")),
        F.struct(F.col("normal_sample_id").alias("sample_id"), F.lit(False).alias("is_tumor"))))
    return (complete.select("tumor_sample_id", "normal_sample_id", role.alias("r"))
            .select("r.sample_id", "tumor_sample_id", "normal_sample_id", "r.is_tumor"))


def pair_depth_runs(reads: DataFrame, pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """Runs of constant depth of both samples of every pair, within the genome bins of ``targets``.

    Read events are summed per sample and position before they are attributed to
    the pairs, so the reads of a normal shared by two tumors are swept once.
    Columns: tumor_sample_id, normal_sample_id, contig, bin, start_pos, end_pos,
    tumor_depth, normal_depth; at least one depth is positive.
    """
    t = F.col("is_tumor")
    part = ["tumor_sample_id", "normal_sample_id", "contig", "bin"]
    summed = (bin_events(aligned_intervals(reads), ["sample_id"], bins=bin_set(targets))
              .groupBy("sample_id", "contig", "bin", "pos").agg(F.sum("delta").alias("delta"))
              .where("delta != 0"))
    changes = (summed.join(pair_roles(pairs), "sample_id").groupBy(*part, "pos")
               .agg(F.sum(F.when(t, F.col("delta")).otherwise(0)).alias("t"),
                    F.sum(F.when(~t, F.col("delta")).otherwise(0)).alias("n")))
    order = Window.partitionBy(*part).orderBy("pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.select(*part, F.col("pos").alias("start_pos"), F.lead("pos").over(order).alias("end_pos"),
                           F.sum("t").over(so_far).cast("bigint").alias("tumor_depth"),
                           F.sum("n").over(so_far).cast("bigint").alias("normal_depth"))
            .where("tumor_depth + normal_depth > 0"))


def cohort_log_ratios(reads: DataFrame, loci_lists: DataFrame,
                      specimens: DataFrame) -> DataFrame:
    """LogR and depths at capture sites for every tumor with a normal.

    Runs of constant depth are cut to the targets and expanded to sites last.
    """
    targets = capture_pieces(loci_lists)
    runs = pair_depth_runs(reads, tumor_normal_pairs(specimens), targets)
    return run_bases(runs_at_targets(runs, targets)).select(
        "tumor_sample_id", "normal_sample_id", "contig", "pos",
        log_ratio("tumor_depth", "normal_depth").alias("log_r"), "tumor_depth", "normal_depth")


def patient_sex(specimens: DataFrame) -> DataFrame:
    """patient_id, sex ('F'/'M'): the tumor's recorded sex, else any specimen's."""
    s = F.upper(F.trim("sex"))
    known = specimens.where(s.isin("F", "M")).select("patient_id", "sample_id", s.alias("sex"),
                                                     specimen_kind().alias("k"))
    first = F.min_by("sex", F.struct(F.when(F.col("k") == "tumor", 0).otherwise(1), "sample_id"))
    return known.groupBy("patient_id").agg(first.alias("sex"))


def sex_adjusted_log_ratios(reads: DataFrame, loci_lists: DataFrame,
                            specimens: DataFrame) -> DataFrame:
    """Cohort LogR re-expressed on the diploid scale of the autosomes.

    A matched normal carries the patient's own sex chromosomes, so the raw
    ratio on X and Y of a male patient compares one copy with one copy. For
    copy-number fitting against two-copy autosomes, male X and Y sites get
    ``log_r - 1`` (one copy where two are expected); Y sites of female
    patients are dropped, since reads there are mis-mapped; patients of
    unknown sex keep the raw value. Columns: tumor_sample_id,
    normal_sample_id, sex, contig, pos, log_r, adjusted_log_r, tumor_depth,
    normal_depth.
    """
    lr = cohort_log_ratios(reads, loci_lists, specimens)
    sexes = tumor_normal_pairs(specimens).join(patient_sex(specimens), "patient_id", "left") \
        .select("tumor_sample_id", "sex")
    j = lr.join(sexes, "tumor_sample_id", "left")
    sex_chrom = F.col("contig").isin("X", "Y")
    adjusted = F.when((F.col("sex") == "M") & sex_chrom, F.col("log_r") - 1.0).otherwise(F.col("log_r"))
    return (j.where(~F.coalesce((F.col("sex") == "F") & (F.col("contig") == "Y"), F.lit(False)))
            .select("tumor_sample_id", "normal_sample_id", "sex", "contig", "pos", "log_r",
                    adjusted.alias("adjusted_log_r"), "tumor_depth", "normal_depth"))

"""Purity, ploidy and allele-specific copy number of tumors, fitted to their segments.

A tumor sample is a mix of tumor cells (the purity) and normal cells. For an assumed
purity and mean tumor ploidy, a segment's depth ratio gives its number of copies and
its allele imbalance how they divide between the two parental alleles. The right
assumption makes these numbers whole; the fit tries a grid and takes the one whose
copy numbers lie nearest to whole numbers over all sites.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusdepth.operators.intervals import SWEEP_BIN, bin_of, bins_spanned
from locusdepth.plans.alleles import heterozygous_snp_sites
from locusdepth.plans.cohort import patient_sex, tumor_normal_pairs
from locusdepth.plans.segments import segmented_log_ratios
from locusdepth.session import shared_dir

SEGMENT = ["tumor_sample_id", "contig", "start_pos"]

# The purities and ploidies that a fit tries.
PURITIES = np.arange(10, 101) / 100
PLOIDIES = np.arange(30, 101) / 20


def allele_imbalance(segments: DataFrame, snps: DataFrame) -> DataFrame:
    """Segments with ``snps``, their number of heterozygous sites, and ``imbalance``.

    Imbalance is the distance of the B-allele frequency from one half, whichever
    allele is the more frequent. It is taken from the mean squared distance, less
    the part that counting few reads adds; NULL without heterozygous sites.
    """
    depth = F.col("tumor_ref_count") + F.col("tumor_alt_count")
    at = snps.where(depth > 1).select("tumor_sample_id", "contig", bin_of("pos", SWEEP_BIN).alias("bin"), "pos",
                                      F.pow(F.col("tumor_baf") - 0.5, 2).alias("squared"), (1 / depth).alias("noise"))
    binned = segments.select(*SEGMENT, "end_pos", F.explode(bins_spanned()).alias("bin"))
    per_segment = (binned.join(at, ["tumor_sample_id", "contig", "bin"]).where("pos >= start_pos and pos < end_pos")
                   .groupBy(*SEGMENT).agg(F.count("*").alias("snps"), F.avg("squared").alias("s"), F.avg("noise").alias("r")))
    spread = F.greatest((F.col("s") - F.col("r") / 4) / (1 - F.col("r")), F.lit(0.0))
    return (segments.join(per_segment, SEGMENT, "left")
            .withColumn("imbalance", F.when(F.col("s").isNotNull(), F.sqrt(spread)))
            .withColumn("snps", F.coalesce("snps", F.lit(0).cast("bigint"))).drop("s", "r"))


def _copies(ratio, imbalance, normal, purity, ploidy):
    """Total and minor copies, not yet whole; takes columns or arrays."""
    mean_copies = 2 * (1 - purity) + purity * ploidy
    here = ratio * mean_copies * normal / 2
    return (here - normal * (1 - purity)) / purity, (here * (0.5 - imbalance) - (1 - purity)) / purity


def _whole(copies: Column) -> Column:
    """The nearest whole number from 0 on; NULL stays NULL, which ``greatest`` alone would skip."""
    return F.when(copies.isNotNull(), F.greatest(F.round(copies), F.lit(0.0)))


def _off(copies: np.ndarray) -> np.ndarray:
    """Squared distance from the nearest whole number from 0 on."""
    return (copies - np.maximum(np.rint(copies), 0)) ** 2


def grid_distances(segments: pd.DataFrame) -> pd.DataFrame:
    """Summed distance of one tumor's segments from whole copies, for every purity and ploidy tried."""
    purity, ploidy = (axis.ravel() for axis in np.meshgrid(PURITIES, PLOIDIES, indexing="ij"))
    off = np.zeros(len(purity))
    for ratio, imbalance, normal, sites in zip(segments.ratio, segments.imbalance, segments.normal_copies, segments.sites):
        total, minor = _copies(ratio, imbalance, normal, purity, ploidy)
        off += sites * (_off(total) if np.isnan(imbalance) else _off(total - minor) + _off(minor))
    return pd.DataFrame({"tumor_sample_id": segments.tumor_sample_id.iloc[0], "purity": purity, "ploidy": ploidy,
                         "off": off, "sites": segments.sites.sum()})


def fit_copy_numbers(segments: DataFrame) -> DataFrame:
    """Purity, ploidy and whole copy numbers for segments with ``imbalance`` and ``normal_copies``.

    Depth ratios are scaled so that their mean over the autosomes is the sample's
    mean copy number; differences in sequencing depth cancel out. Fits of equal
    distance go to the ploidy nearest two, then the highest purity. Purity is tried
    from 0.10 to 1.00 and ploidy from 1.50 to 5.00. A tumor's grid has about 6,500
    points; one task sums them over the segments of one contig.
    """
    ratio, autosome = F.pow(F.lit(2.0), "mean_log_r"), ~F.col("contig").isin("X", "Y", "MT")
    mean = (segments.where(autosome).groupBy("tumor_sample_id")
            .agg((F.sum(ratio * F.col("sites")) / F.sum("sites")).alias("_mean")))
    scaled = segments.join(mean, "tumor_sample_id").withColumn("ratio", ratio / F.col("_mean")).drop("_mean")
    # Workers get this module's code with the job, not from an installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # A stated number of partitions is not merged by size: segments take little room,
    # but each of them is work for the whole grid.
    tasks = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = (scaled.where(autosome).select("tumor_sample_id", "contig", "ratio", F.col("imbalance").cast("double").alias("imbalance"),
                                            "normal_copies", "sites")
              .repartition(tasks, "tumor_sample_id", "contig").groupBy("tumor_sample_id", "contig")
              .applyInPandas(grid_distances, "tumor_sample_id string, purity double, ploidy double, off double, sites bigint"))
    distance = F.round(F.sum("off") / F.sum("sites"), 6)
    fits = summed.groupBy("tumor_sample_id", "purity", "ploidy").agg(distance.alias("distance"))
    best = fits.groupBy("tumor_sample_id").agg(F.min(F.struct(
        "distance", F.abs(F.col("ploidy") - 2).alias("from_two"), (-F.col("purity")).alias("minus_purity"),
        "ploidy")).alias("fit"))
    fitted = scaled.join(best, "tumor_sample_id").withColumn("purity", -F.col("fit.minus_purity")).withColumn("ploidy", F.col("fit.ploidy"))
    total, minor = _copies(*(F.col(c) for c in ("ratio", "imbalance", "normal_copies", "purity", "ploidy")))
    fitted = fitted.withColumn("total", total).withColumn("minor", minor)
    total, minor = F.col("total"), F.col("minor")
    alleles = F.sort_array(F.when(minor.isNotNull(), F.array(_whole(total - minor), _whole(minor))))
    return fitted.select(
        *SEGMENT, "end_pos", "sites", "snps", "mean_log_r", "imbalance", "purity", "ploidy",
        F.coalesce(alleles[0] + alleles[1], _whole(total)).cast("int").alias("copies"),
        alleles[1].cast("int").alias("major_copies"), alleles[0].cast("int").alias("minor_copies"),
        F.col("fit.distance").alias("distance"))


def copy_number_profile(reads: DataFrame, loci_lists: DataFrame, vcf_lines: DataFrame,
                        specimens: DataFrame) -> DataFrame:
    """Copy number of every LogR segment of every paired tumor, with the tumor's purity and ploidy.

    Major and minor copies are NULL where the normal has no heterozygous site, as on
    the single X and Y of male patients. ``distance`` is the mean squared distance of
    the fitted copy numbers from whole ones; a large one means a poor fit.
    """
    shared_dir(reads.sparkSession)
    segments = segmented_log_ratios(reads, loci_lists, specimens)
    sexes = tumor_normal_pairs(specimens).join(patient_sex(specimens), "patient_id", "left").select("tumor_sample_id", "sex")
    single = (F.col("sex") == "M") & F.col("contig").isin("X", "Y")
    described = (allele_imbalance(segments.checkpoint(), heterozygous_snp_sites(reads, vcf_lines, specimens))
                 .join(sexes, "tumor_sample_id", "left")
                 .withColumn("normal_copies", F.when(single, 1).otherwise(2))
                 .withColumn("imbalance", F.when(~F.coalesce(single, F.lit(False)), F.col("imbalance"))).drop("sex"))
    return fit_copy_numbers(described.checkpoint())

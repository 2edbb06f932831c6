"""B-allele frequency (BAF) and the combined copy-number inputs at catalogue SNVs.

A read's base at a site is found by joining its CIGAR blocks (not whole
reads) with the sites: each block knows its reference start and its offset
in SEQ, so the base is one ``substr``. Counting groups by keys that start
with the join's ``(contig, bin)``, which reuses the join's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.cigar import MATCH_OPS
from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.order import genome_sorted
from locusdepth.operators.pileup import base_at_site, block_site_join, read_blocks, site_keys
from locusdepth.plans.cohort import pair_roles, tumor_normal_pairs
from locusdepth.plans.sites import snv_first_alleles, snv_site_alleles


def _baf(ref_count, alt_count):
    r, a = F.col(ref_count), F.col(alt_count)
    return F.when(r + a > 0, a.cast("double") / (r + a).cast("double"))


def _allele_tallies(pairs: DataFrame, *group: str) -> DataFrame:
    base = F.col("base")
    is_ref = base == F.upper("ref")
    is_alt = F.array_contains(F.split(F.upper("alt"), ",", -1), base)
    return (pairs.groupBy(*site_keys(pairs), *group)
            .agg(F.count_if(base.isNotNull()).alias("bases"),
                 F.count_if(is_ref).alias("ref_count"),
                 F.count_if(is_alt & base.isNotNull()).alias("alt_count"),
                 F.count(F.lit(1)).alias("depth")))


def allele_frequency(reads: DataFrame, vcf_lines: DataFrame,
                     samples: list[str] | None = None) -> DataFrame:
    """REF/ALT read counts and BAF per sample, SNV site and distinct (REF, ALT).

    ``samples`` limits the samples; ``None`` means every sample with reads.
    Rows exist where the sample has at least one read base at the site.
    """
    if samples is not None:
        reads = reads.where(F.col("sample_id").isin(*samples))
    blocks = read_blocks(reads, ops=MATCH_OPS)
    pairs = (block_site_join(blocks, snv_site_alleles(vcf_lines))
             .withColumn("base", base_at_site()))
    t = _allele_tallies(pairs, "ref", "alt", "sample_id").where(F.col("bases") > 0)
    return t.select("sample_id", "contig", "pos", "ref", "alt",
                    F.col("ref_count").cast("bigint").alias("ref_count"),
                    F.col("alt_count").cast("bigint").alias("alt_count"),
                    _baf("ref_count", "alt_count").alias("baf"))


def _site_measures(reads: DataFrame, vcf_lines: DataFrame) -> DataFrame:
    """Per sample and SNV site: depth (all covering reads), ref and alt base counts."""
    blocks = read_blocks(reads)
    pairs = (block_site_join(blocks, snv_first_alleles(vcf_lines))
             .withColumn("base", base_at_site()))
    return _allele_tallies(pairs, "ref", "alt", "sample_id")


def copy_number_inputs(reads: DataFrame, vcf_lines: DataFrame, tumor: str,
                       normal: str) -> DataFrame:
    """Tumor LogR, normal LogR (0.0) and both BAFs per SNV site covered by the pair."""
    m = _site_measures(reads.where(F.col("sample_id").isin(tumor, normal)), vcf_lines)
    s = F.col("sample_id")

    def pick(c, who):
        return F.sum(F.when(s == who, F.col(c)).otherwise(0))

    per_site = (m.groupBy(*site_keys(m))
                .agg(pick("depth", tumor).alias("td"), pick("depth", normal).alias("nd"),
                     pick("ref_count", tumor).alias("tr"), pick("alt_count", tumor).alias("ta"),
                     pick("ref_count", normal).alias("nr"), pick("alt_count", normal).alias("na")))
    return genome_sorted(per_site.where((F.col("td") + F.col("nd")) > 0).select(
        "contig", "pos", log_ratio("td", "nd").alias("tumor_log_r"),
        F.lit(0.0).alias("normal_log_r"), _baf("tr", "ta").alias("tumor_baf"),
        _baf("nr", "na").alias("normal_baf")))


def cohort_copy_number_inputs(reads: DataFrame, vcf_lines: DataFrame,
                              specimens: DataFrame) -> DataFrame:
    """:func:`copy_number_inputs` for every tumor with a normal in the cohort."""
    m = _site_measures(reads, vcf_lines).select("sample_id", "contig", "pos", "depth",
                                                "ref_count", "alt_count")
    rows = m.join(pair_roles(tumor_normal_pairs(specimens)), "sample_id")
    t = F.col("is_tumor")

    def part(c, tumor_side):
        return F.sum(F.when(t if tumor_side else ~t, F.col(c)).otherwise(0))

    per = (rows.groupBy("tumor_sample_id", "normal_sample_id", "contig", "pos")
           .agg(part("depth", True).alias("td"), part("ref_count", True).alias("tr"),
                part("alt_count", True).alias("ta"), part("depth", False).alias("nd"),
                part("ref_count", False).alias("nr"), part("alt_count", False).alias("na")))
    return per.where((F.col("td") + F.col("nd")) > 0).select(
        "tumor_sample_id", "normal_sample_id", "contig", "pos",
        log_ratio("td", "nd").alias("tumor_log_r"), F.lit(0.0).alias("normal_log_r"),
        _baf("tr", "ta").alias("tumor_baf"), _baf("nr", "na").alias("normal_baf"))


def heterozygous_snp_sites(reads: DataFrame, vcf_lines: DataFrame, specimens: DataFrame,
                           min_depth: int = 10, low: float = 0.1,
                           high: float = 0.9) -> DataFrame:
    """Catalogue SNV sites where a pair's normal looks germline heterozygous.

    A site qualifies when the normal has at least ``min_depth`` reads showing
    the REF or an ALT base and its BAF lies in ``[low, high]``; these are the
    sites whose tumor BAF carries allelic imbalance. REF/ALT per site come
    from the first catalogue record. Columns: tumor_sample_id,
    normal_sample_id, contig, pos, ref, alt, normal_ref_count,
    normal_alt_count, normal_baf, tumor_ref_count, tumor_alt_count, tumor_baf.
    """
    m = _site_measures(reads, vcf_lines).select("sample_id", "contig", "pos", "ref", "alt",
                                                "ref_count", "alt_count")
    rows = m.join(pair_roles(tumor_normal_pairs(specimens)), "sample_id")
    t = F.col("is_tumor")

    def part(c, tumor_side):
        return F.sum(F.when(t if tumor_side else ~t, F.col(c)).otherwise(0)).cast("bigint")

    per = (rows.groupBy("tumor_sample_id", "normal_sample_id", "contig", "pos", "ref", "alt")
           .agg(part("ref_count", False).alias("normal_ref_count"),
                part("alt_count", False).alias("normal_alt_count"),
                part("ref_count", True).alias("tumor_ref_count"),
                part("alt_count", True).alias("tumor_alt_count")))
    n_total = F.col("normal_ref_count") + F.col("normal_alt_count")
    out = per.select("*", _baf("normal_ref_count", "normal_alt_count").alias("normal_baf"),
                     _baf("tumor_ref_count", "tumor_alt_count").alias("tumor_baf"))
    return out.where((n_total >= min_depth) & F.col("normal_baf").between(low, high)).select(
        "tumor_sample_id", "normal_sample_id", "contig", "pos", "ref", "alt",
        "normal_ref_count", "normal_alt_count", "normal_baf", "tumor_ref_count",
        "tumor_alt_count", "tumor_baf")

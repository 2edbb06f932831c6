"""Site sets the analyses evaluate: capture targets and catalogue variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.operators.intervals import covered_pieces, expand_bases, union_intervals
from locusdepth.sources.loci import capture_intervals
from locusdepth.sources.vcf import catalogue_records, drop_intronic, read_variants


def capture_sites(loci_lists: DataFrame) -> DataFrame:
    """Distinct capture bases: contig (key), pos."""
    return expand_bases(capture_intervals(loci_lists), [])


def capture_pieces(loci_lists: DataFrame) -> DataFrame:
    """Capture targets without overlaps, cut at genome bins: contig (key), bin, start_pos, end_pos."""
    return covered_pieces(capture_intervals(loci_lists), [])


def capture_targets(loci_lists: DataFrame) -> DataFrame:
    """Merged capture targets: contig (key), start_pos, end_pos."""
    return union_intervals(capture_intervals(loci_lists), [])


def loci_from_vcf(vcf_lines: DataFrame) -> DataFrame:
    """Non-intronic catalogue loci: one row per kept record and ALT allele.

    Columns: file_name, line_no, alt, contig (as written), start_pos, end_pos.
    """
    return (read_variants(drop_intronic(vcf_lines))
            .select("file_name", "line_no", "alt", "contig", "start_pos", "end_pos"))


def catalogue_intervals(vcf_lines: DataFrame) -> DataFrame:
    """Stretches that non-intronic catalogue records name: contig (key), start_pos, end_pos."""
    return loci_from_vcf(vcf_lines).select(contig_key("contig").alias("contig"), "start_pos", "end_pos")


def catalogue_sites(vcf_lines: DataFrame) -> DataFrame:
    """Distinct bases of non-intronic catalogue records: contig (key), pos."""
    return expand_bases(catalogue_intervals(vcf_lines), [])


def snv_records(vcf_lines: DataFrame) -> DataFrame:
    """Non-intronic single-base records whose every ALT allele is one base.

    Columns: file_name, line_no, contig (key), pos, ref, alt (the ALT text).
    """
    rec = catalogue_records(drop_intronic(vcf_lines))
    one_base = (F.length("ref") == 1) & F.forall(F.split("alt_text", ",", -1),
                                                 lambda a: F.length(a) == 1)
    return rec.where(one_base).select(
        "file_name", "line_no", contig_key("contig").alias("contig"),
        F.col("start_pos").alias("pos"), "ref", F.col("alt_text").alias("alt"))


def snv_site_alleles(vcf_lines: DataFrame) -> DataFrame:
    """Distinct (contig, pos, ref, alt) of the SNV records."""
    return snv_records(vcf_lines).select("contig", "pos", "ref", "alt").distinct()


def snv_first_alleles(vcf_lines: DataFrame) -> DataFrame:
    """One (ref, alt) per SNV site, from the record first in (file_name, line_no)."""
    first = F.min_by(F.struct("ref", "alt"), F.struct("file_name", "line_no"))
    return (snv_records(vcf_lines).groupBy("contig", "pos").agg(first.alias("a"))
            .select("contig", "pos", "a.ref", "a.alt"))

"""Variant catalogue to loci: intron filters, allele rows and loci labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from locusdepth.functions.text import locus_label
from locusdepth.plans.sites import loci_from_vcf
from locusdepth.sources.vcf import drop_intronic_flag, read_variants


def loci_from_vcf_flag(vcf_lines: DataFrame) -> DataFrame:
    """Loci dropping only records whose INFO has the exact ``INT`` flag (``HINT3`` stays)."""
    return (read_variants(drop_intronic_flag(vcf_lines))
            .select("file_name", "line_no", "alt", "contig", "start_pos", "end_pos"))


def loci_labels(vcf_lines: DataFrame) -> DataFrame:
    """``<contig>:<start>-<end>,`` per loci row, neither sorted nor deduplicated."""
    return loci_from_vcf(vcf_lines).select(
        "file_name", "line_no", "alt",
        locus_label("contig", "start_pos", "end_pos").alias("line"))

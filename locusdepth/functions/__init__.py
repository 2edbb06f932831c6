"""Column expressions shared by all jobs; every one is a built-in Spark expression."""

from locusdepth.functions.cigar import (
    aligned_blocks, cigar_lengths, cigar_ops, is_valid_cigar, read_span, reference_span,
)
from locusdepth.functions.contigs import chrom_rank, contig_key, genome_order, strip_chr
from locusdepth.functions.ratios import integer_log_ratio, log_ratio
from locusdepth.functions.text import double_text, locus_label, position_label, tsv_line

__all__ = [
    "aligned_blocks", "chrom_rank", "cigar_lengths", "cigar_ops", "contig_key", "double_text",
    "genome_order", "integer_log_ratio", "is_valid_cigar", "locus_label", "log_ratio",
    "position_label", "read_span", "reference_span", "strip_chr", "tsv_line",
]

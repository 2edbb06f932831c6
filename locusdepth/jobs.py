"""Jobs over a folder of cohort tables, one function per job.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns the result DataFrame. Jobs for one
tumor/normal pair take the pair as keyword arguments; their defaults name
the cohort's default pair, the deeply sequenced patient every cohort
extract carries. Jobs that write files or run streams put them in a new
folder under the session's shared folder (``spark.checkpoint.dir``) unless
``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusdepth.operators.intervals import contig_dictionary as _contig_dictionary
from locusdepth.operators.order import genome_sorted
from locusdepth.plans import alleles, audit, catalogue, changes, cohort, depth, duplicates, gc, loci, merge, normals
from locusdepth.plans import preprocess as pp
from locusdepth.plans import log_ratios as lr
from locusdepth.plans import copy_number, loci_ratios, reference, segments, sex, sites, variants
from locusdepth.session import fresh_dir
from locusdepth.sinks.text import write_catalogue
from locusdepth.sources import alignments, loci as loci_source, vcf
from locusdepth.sources.tables import read_table, spread, table_path
from locusdepth.streaming import incremental

# The cohort's default tumor/normal pair: the deeply sequenced patient.
DEFAULT_TUMOR = "SMP-00-00000-T1"
DEFAULT_NORMAL = "SMP-00-00000-N"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _reads(spark, d):
    return _t(spark, d, "aligned_reads")


def _spread_reads(spark, d):
    # For jobs whose heavy work (CIGAR blocks, map-side pair joins) runs before
    # the first shuffle, so a table with few scan splits still uses every core.
    return spread(_t(spark, d, "aligned_reads"))


def _loci(spark, d):
    return _t(spark, d, "loci_lists")


def _vcf(spark, d):
    return _t(spark, d, "vcf_lines")


# ---- LogR at capture sites for one pair -------------------------------------------------

def tumor_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                     normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor and normal depth and tumor LogR at capture sites, in genome order."""
    return lr.tumor_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal)


def log_ratios_integer_ratio(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                             normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor LogR with the legacy whole-number quotient of the depths."""
    return lr.tumor_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal,
                               integer_ratio=True)


def log_ratios_as_shipped(spark: SparkSession, tables_dir: str,
                          tumor: str = DEFAULT_TUMOR) -> DataFrame:
    """The legacy output: tumor reads used as both samples, integer ratio."""
    return lr.log_ratios_as_shipped(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor)


def filtered_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                        normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor LogR counting only primary, non-duplicate, QC-passing reads."""
    return lr.tumor_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal,
                               primary_only=True)


def known_site_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                          normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor LogR zeroed where the capture site is not a non-intronic catalogue base."""
    return lr.known_site_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                    _vcf(spark, tables_dir), tumor, normal)


def masked_depth(spark: SparkSession, tables_dir: str, sample: str = DEFAULT_TUMOR) -> DataFrame:
    """One sample's depth at capture sites, 0 off the non-intronic catalogue."""
    return lr.masked_depth(_reads(spark, tables_dir), _loci(spark, tables_dir),
                           _vcf(spark, tables_dir), sample)


def normal_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                      normal: str = DEFAULT_NORMAL) -> DataFrame:
    """The normal LogR track: 0.0 at every site of the tumor LogR output."""
    return lr.normal_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal)


def depth_tracks(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                 normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor LogR, tumor depth and normal depth as three genome-ordered tracks."""
    return lr.depth_tracks(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal)


def log_ratio_lines(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                    normal: str = DEFAULT_NORMAL) -> DataFrame:
    """The exact text lines of the LogR output with their 1-based order."""
    return lr.log_ratio_lines(_reads(spark, tables_dir), _loci(spark, tables_dir), tumor, normal)


def gc_corrected_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                            normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor LogR with the trend against capture-target GC content removed."""
    return gc.gc_corrected_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                      _t(spark, tables_dir, "ref_chunks"), tumor, normal)


# ---- all samples ------------------------------------------------------------------------

def pileup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture sites joined with every read row covering them."""
    return depth.pileup(_spread_reads(spark, tables_dir), _loci(spark, tables_dir))


def site_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every sample at every capture site it covers."""
    return depth.site_depth(_reads(spark, tables_dir), _loci(spark, tables_dir))


def coverage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-genome runs of constant depth per sample."""
    return depth.coverage_runs_by_sample(_reads(spark, tables_dir))


def pileup_base_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and deletion counts per sample at capture sites."""
    return depth.pileup_base_counts(_spread_reads(spark, tables_dir), _loci(spark, tables_dir))


def target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean depth and covered share of each merged capture target per sample."""
    return depth.target_coverage(_reads(spark, tables_dir), _loci(spark, tables_dir))


def approx_depth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th depth percentiles over capture sites per sample (exact)."""
    return depth.depth_quantiles(_reads(spark, tables_dir), _loci(spark, tables_dir))


def approx_covered_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genome bases covered per sample (exact)."""
    return depth.covered_bases(_reads(spark, tables_dir))


def reads_overlapping_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment rows touching a capture target."""
    return depth.reads_overlapping_loci(_spread_reads(spark, tables_dir), _loci(spark, tables_dir))


def read_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample counts of alignment rows by flag category and of exact repeats."""
    return audit.read_flag_summary(_reads(spark, tables_dir))


def read_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated alignments with their reference end."""
    return alignments.read_alignments(_reads(spark, tables_dir))


# ---- loci lists ----------------------------------------------------------------------

def read_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid items of the loci lists."""
    return loci_source.read_loci(_loci(spark, tables_dir))


def resolve_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loci items bound to the contig dictionary."""
    return loci.resolved_loci(_loci(spark, tables_dir), _t(spark, tables_dir, "contigs"))


def merge_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged intervals of each loci list."""
    return loci.merge_loci(_loci(spark, tables_dir), _t(spark, tables_dir, "contigs"))


def expand_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct base of each loci list."""
    return loci.expand_loci(_loci(spark, tables_dir), _t(spark, tables_dir, "contigs"))


# ---- catalogue ------------------------------------------------------------------------

def read_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue records, one row per ALT allele."""
    return vcf.read_variants(_vcf(spark, tables_dir))


def drop_intronic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines without the substring INT."""
    return vcf.drop_intronic(_vcf(spark, tables_dir))


def drop_intronic_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines without records flagged INT in INFO."""
    return vcf.drop_intronic_flag(_vcf(spark, tables_dir))


def loci_from_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-intronic loci, one row per record allele."""
    return sites.loci_from_vcf(_vcf(spark, tables_dir))


def loci_from_vcf_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loci dropping only records with the exact INT flag."""
    return catalogue.loci_from_vcf_flag(_vcf(spark, tables_dir))


def loci_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loci file's lines."""
    return catalogue.loci_labels(_vcf(spark, tables_dir))


def catalogue_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bases of the non-intronic catalogue."""
    return sites.catalogue_sites(_vcf(spark, tables_dir))


def catalogue_ref_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REF alleles checked against the reference genome."""
    return reference.catalogue_ref_check(_vcf(spark, tables_dir), _t(spark, tables_dir, "ref_chunks"))


def merged_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every variant of all catalogue files once, in genome order, also written as catalogue text."""
    out = out_dir or fresh_dir(spark, "merged-catalogue")
    merge.merged_catalogue(_vcf(spark, tables_dir), _t(spark, tables_dir, "ref_chunks")).write.parquet(f"{out}/table")
    merged = spark.read.parquet(f"{out}/table")
    write_catalogue(merged, f"{out}/text")
    return genome_sorted(merged, "contig", "pos", "ref", "alt")


# ---- reference and dictionary ---------------------------------------------------------------

def reference_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference base at every capture site."""
    return reference.reference_bases(_t(spark, tables_dir, "ref_chunks"), _loci(spark, tables_dir))


def reference_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-contig size, masked and unknown bases of the partial genome."""
    return reference.reference_composition(_t(spark, tables_dir, "ref_chunks"))


def contig_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig dictionary with its shared key and genome rank."""
    return _contig_dictionary(_t(spark, tables_dir, "contigs"))


def contig_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which contig names of reads, catalogue and loci the dictionary knows."""
    return audit.contig_name_audit(_reads(spark, tables_dir), _vcf(spark, tables_dir),
                                   _loci(spark, tables_dir), _t(spark, tables_dir, "contigs"))


# ---- BAF and cohort ---------------------------------------------------------------------

def allele_frequency(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                     normal: str = DEFAULT_NORMAL) -> DataFrame:
    """BAF of the pair's two samples at catalogue SNV sites."""
    return alleles.allele_frequency(_spread_reads(spark, tables_dir), _vcf(spark, tables_dir),
                                    [tumor, normal])


def cohort_allele_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BAF of every sample at catalogue SNV sites."""
    return alleles.allele_frequency(_spread_reads(spark, tables_dir), _vcf(spark, tables_dir))


def copy_number_inputs(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                       normal: str = DEFAULT_NORMAL) -> DataFrame:
    """Tumor/normal LogR and BAF at catalogue SNV sites for one pair."""
    return alleles.copy_number_inputs(_spread_reads(spark, tables_dir), _vcf(spark, tables_dir),
                                      tumor, normal)


def tumor_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point variants of every tumor: inherited, new in the tumor, or undecided."""
    return variants.tumor_variants(_reads(spark, tables_dir), _t(spark, tables_dir, "ref_chunks"),
                                   _t(spark, tables_dir, "specimens"))


def cohort_copy_number_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy-number inputs for every tumor/normal pair."""
    return alleles.cohort_copy_number_inputs(_spread_reads(spark, tables_dir), _vcf(spark, tables_dir),
                                             _t(spark, tables_dir, "specimens"))


def heterozygous_snp_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue SNV sites where each pair's normal is germline heterozygous."""
    return alleles.heterozygous_snp_sites(_spread_reads(spark, tables_dir),
                                          _vcf(spark, tables_dir),
                                          _t(spark, tables_dir, "specimens"))


def tumor_normal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tumor specimen with its patient's normal."""
    return cohort.tumor_normal_pairs(_t(spark, tables_dir, "specimens"))


def cohort_log_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LogR and depths at capture sites for every tumor/normal pair."""
    return cohort.cohort_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                    _t(spark, tables_dir, "specimens"))


def sex_adjusted_log_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort LogR with male X/Y and female Y sites put on the autosomes' diploid scale."""
    return cohort.sex_adjusted_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                          _t(spark, tables_dir, "specimens"))


# ---- file-to-file and streaming runs ------------------------------------------------------

def preprocess(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
               normal: str = DEFAULT_NORMAL, out_dir: str | None = None) -> DataFrame:
    """Catalogue to loci file, then LogR at those loci written as sorted text."""
    out = out_dir or fresh_dir(spark, "preprocess")
    return pp.preprocess(spark, _vcf(spark, tables_dir), _reads(spark, tables_dir),
                         _t(spark, tables_dir, "contigs"), out, tumor, normal).log_ratios


def streaming_site_depth(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Capture-site depth kept current from a stream of alignment files."""
    out = out_dir or fresh_dir(spark, "site-depth-stream")
    incremental.stream_site_depth(spark, table_path(tables_dir, "aligned_reads"),
                                  _loci(spark, tables_dir), out)
    return incremental.current_site_depth(spark, out)


def incremental_loci_from_vcf(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Non-intronic loci built from a stream of catalogue files."""
    out = out_dir or fresh_dir(spark, "loci-stream")
    incremental.stream_loci_from_vcf(spark, table_path(tables_dir, "vcf_lines"), out)
    return incremental.streamed_loci(spark, out)


# ---- any loci, whole genome, sample checks --------------------------------------------------

def loci_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                    normal: str = DEFAULT_NORMAL) -> DataFrame:
    """LogR at the covered bases of every loci list, whatever its name."""
    return loci_ratios.loci_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                       _t(spark, tables_dir, "contigs"), tumor, normal)


def genome_log_ratios(spark: SparkSession, tables_dir: str, tumor: str = DEFAULT_TUMOR,
                      normal: str = DEFAULT_NORMAL) -> DataFrame:
    """LogR at every covered base of the genome, for a run without loci."""
    return loci_ratios.genome_log_ratios(_reads(spark, tables_dir), _t(spark, tables_dir, "contigs"),
                                         tumor, normal)


def sex_from_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex of every sample as its depth on X and Y shows it, checked against the manifest."""
    return sex.sex_from_reads(_reads(spark, tables_dir), _loci(spark, tables_dir),
                              _t(spark, tables_dir, "specimens"))


def closest_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normal whose alleles agree best with each tumor's, to find swapped specimens."""
    return normals.closest_normal(_spread_reads(spark, tables_dir), _vcf(spark, tables_dir),
                                  _t(spark, tables_dir, "specimens"))


def unmatched_log_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LogR against the pooled normals for tumors without a sequenced normal of their own."""
    return normals.unmatched_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                        _t(spark, tables_dir, "specimens"))


def mark_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fragments are PCR copies of a better one, by position."""
    return duplicates.mark_duplicates(_spread_reads(spark, tables_dir), _t(spark, tables_dir, "read_groups"))


def segmented_log_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise-constant LogR segments of every paired tumor."""
    return segments.segmented_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir),
                                         _t(spark, tables_dir, "specimens"))


def copy_number_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity, ploidy and allele-specific copy number of every paired tumor's segments."""
    return copy_number.copy_number_profile(_spread_reads(spark, tables_dir), _loci(spark, tables_dir),
                                           _vcf(spark, tables_dir), _t(spark, tables_dir, "specimens"))


# ---- copy changes of the cohort ---------------------------------------------------------

def gene_log_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LogR of every catalogue gene in every paired tumor, relative to the tumor's whole."""
    return changes.gene_log_ratios(_reads(spark, tables_dir), _loci(spark, tables_dir), _vcf(spark, tables_dir),
                                   _t(spark, tables_dir, "specimens"))


def recurrent_copy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stretch of the genome, how many patients' tumors gained or lost it."""
    return changes.recurrent_changes(segmented_log_ratios(spark, tables_dir), _t(spark, tables_dir, "specimens"))


def copy_number_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's four copy-number inputs as matrices, sites by tumors.

    The inputs are written to the shared folder first, since the list of tumors and
    the sites both come from them.
    """
    path = fresh_dir(spark, "copy-number-inputs")
    cohort_copy_number_inputs(spark, tables_dir).write.parquet(path)
    return changes.copy_number_matrices(spark.read.parquet(path))

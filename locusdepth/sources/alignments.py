"""Alignment records: typed rows with their reference interval.

The alignment table keeps SAM fields as columns (``flag`` bits, 0-based
``start_pos``, ``cigar``, ``seq``...). Depth jobs use every aligned row:
repeats, duplicates, secondary and supplementary alignments all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.cigar import is_valid_cigar, read_span, reference_span
from locusdepth.functions.contigs import contig_key

UNMAPPED = 4
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has_flag(bit: int):
    return (F.col("flag").bitwiseAND(bit) != 0)


def is_aligned():
    """Flag bit 4 clear and contig, start_pos and cigar all set."""
    return (~has_flag(UNMAPPED) & F.col("contig").isNotNull()
            & F.col("start_pos").isNotNull() & F.col("cigar").isNotNull())


def aligned_intervals(reads: DataFrame, *keep: str, key_contigs: bool = True) -> DataFrame:
    """Aligned rows as ``[start_pos, end_pos)`` reference intervals.

    ``contig`` becomes the shared contig key unless ``key_contigs`` is False.
    Extra columns named in ``keep`` are carried along.
    """
    # A plain column, not a self-alias, when names are kept as written: the
    # alias would stop Spark from sharing this scan's shuffle between branches.
    contig = contig_key("contig").alias("contig") if key_contigs else F.col("contig")
    return (reads.where(is_aligned())
            .select("sample_id", *keep, contig, "start_pos",
                    (F.col("start_pos") + reference_span("cigar")).alias("end_pos")))


def primary_filter():
    """Primary alignments of non-duplicate reads that pass vendor quality checks."""
    return ~(has_flag(SECONDARY) | has_flag(QC_FAIL) | has_flag(DUPLICATE)
             | has_flag(SUPPLEMENTARY))


def _checked(reads: DataFrame) -> DataFrame:
    cigar_ok = F.col("cigar").isNull() | is_valid_cigar("cigar")
    seq_ok = (F.col("cigar").isNull() | F.col("seq").isNull()
              | (F.length("seq") == read_span("cigar")))
    reason = (F.when(~cigar_ok, F.lit("malformed cigar"))
              .when(~seq_ok, F.lit("seq length differs from cigar")))
    return reads.withColumn("reason", reason)


def read_alignments(reads: DataFrame) -> DataFrame:
    """Valid rows with ``end_pos`` and ``aligned``; invalid rows are left out."""
    aligned = is_aligned()
    return (_checked(reads).where(F.col("reason").isNull())
            .select("sample_id", "read_group", "read_name", "flag", "contig", "start_pos",
                    F.when(aligned, F.col("start_pos") + reference_span("cigar"))
                    .alias("end_pos"),
                    "mapq", "cigar", "seq", aligned.alias("aligned")))


def rejected_alignments(reads: DataFrame) -> DataFrame:
    """Rows whose CIGAR or bases are malformed, with the reason."""
    return _checked(reads).where(F.col("reason").isNotNull())


def contigs_from_reads(reads: DataFrame) -> DataFrame:
    """Contig dictionary implied by the reads when no header is at hand.

    contig (as written), contig_length = the furthest aligned end seen;
    grouped with map-side combining, so one row per contig crosses the network
    per task.
    """
    return (aligned_intervals(reads, key_contigs=False)
            .groupBy("contig").agg(F.max("end_pos").alias("contig_length")))

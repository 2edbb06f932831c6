"""Small tables in the cohort's schemas, built row by row for tests."""

from __future__ import annotations

READS_SCHEMA = ("sample_id string, read_group string, read_name string, flag int, contig string, "
                "start_pos bigint, mapq int, cigar string, mate_contig string, mate_start bigint, "
                "insert_size int, seq string, qual string")
LOCI_SCHEMA = "list_name string, line_no bigint, value string"
VCF_SCHEMA = "file_name string, line_no bigint, value string"
CONTIGS_SCHEMA = "contig string, contig_length bigint, contig_index int"
CHUNKS_SCHEMA = "contig string, start_pos bigint, bases string"


def read_row(sample, contig, start, cigar, seq=None, flag=0, name=None):
    return (sample, "rg", name or f"{sample}-{contig}-{start}", flag, contig, start, 60, cigar,
            None, None, 0, seq, None)


def reads_df(spark, rows):
    return spark.createDataFrame(rows, READS_SCHEMA)


def loci_df(spark, lines, list_name="capture_000"):
    return spark.createDataFrame([(list_name, i + 1, v) for i, v in enumerate(lines)], LOCI_SCHEMA)


def vcf_df(spark, lines, file_name="test.vcf"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(lines)], VCF_SCHEMA)

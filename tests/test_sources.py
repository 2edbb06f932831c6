"""Sources for raw text files and inline loci, and dictionaries derived from reads."""

from __future__ import annotations

import os

from builders import read_row, reads_df, vcf_df
from locusdepth.plans.preprocess import build_loci_file
from locusdepth.sources.alignments import contigs_from_reads
from locusdepth.sources.loci import loci_from_text, read_loci_files
from locusdepth.sources.text import read_vcf_files


def test_numbered_lines_across_splits(spark, scratch):
    lines = [f"line {i}" for i in range(1, 301)]
    for name in ("a.vcf", "b.vcf"):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 4
        df = read_vcf_files(spark, scratch)
        got = sorted((r.file_name, r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((n, i, v) for n in ("a.vcf", "b.vcf") for i, v in enumerate(lines, 1))


def test_inline_and_file_loci(spark, scratch):
    got = sorted((r.contig, r.start_pos, r.end_pos)
                 for r in loci_from_text(spark, "1:100-110, 1:300-300,\t1:110-200,").collect())
    assert got == [("1", 100, 110), ("1", 110, 200), ("1", 300, 300)]
    with open(os.path.join(scratch, "loci.txt"), "w") as fh:
        fh.write("chr1:5-9,\n\n  chr2:1-3\n")
    rows = sorted(tuple(r) for r in read_loci_files(spark, scratch).collect())
    assert rows == [("loci.txt", 1, "chr1:5-9,"), ("loci.txt", 2, ""), ("loci.txt", 3, "  chr2:1-3")]


def test_contigs_from_reads(spark):
    reads = reads_df(spark, [read_row("s", "chr1", 10, "5M"), read_row("s", "chr1", 40, "2M3D"),
                             read_row("s", "chr2", 7, "1M", flag=4)])
    assert sorted(tuple(r) for r in contigs_from_reads(reads).collect()) == [("chr1", 45)]


def test_loci_file_by_flag(spark, scratch):
    lines = ["1\t5\t.\tA\tG\t.\t.\tGENEINFO=HINT3", "1\t9\t.\tA\tG\t.\t.\tINT"]
    out = build_loci_file(spark, vcf_df(spark, lines), scratch, match="flag")
    with open([os.path.join(out.loci_file, f) for f in os.listdir(out.loci_file)
               if f.startswith("part-")][0]) as fh:
        assert fh.read().splitlines() == ["1:4-5,"]

"""Written outputs: text layout and order, fail-if-exists, reuse on rerun."""

from __future__ import annotations

import os

import pytest

from builders import loci_df, read_row, reads_df, vcf_df
from locusdepth.plans.preprocess import build_loci_file, preprocess


def _lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p)) as fh:
            out.extend(fh.read().splitlines())
    return out


def _pair(spark):
    rows = [read_row("t", "chr2", 5, "3M"), read_row("t", "chr10", 7, "2M"),
            read_row("n", "chr10", 7, "1M"), read_row("t", "chrX", 1, "1M"),
            read_row("n", "chr1", 3, "2M")]
    return reads_df(spark, rows), loci_df(spark, ["chr1:0-10,chr2:0-10", "chr10:0-10,chrX:0-5"])


def test_loci_file_written_once_and_reused(spark, scratch):
    lines = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "1\t10177\t.\tA\tC,G\t.\t.\tRS=1",
             "2\t5\t.\tAC\tA\t.\t.\tRS=2;INT", "3\t9\t.\tA"]
    vcf = vcf_df(spark, lines)
    first = build_loci_file(spark, vcf, scratch)
    assert not first.reused
    assert _lines(first.loci_file) == ["1:10176-10177,", "1:10176-10177,"]
    assert spark.read.parquet(first.quarantine).count() == 1
    second = build_loci_file(spark, vcf, scratch)
    assert second.reused
    third = build_loci_file(spark, vcf, scratch, refresh=True)
    assert not third.reused and _lines(third.loci_file) == _lines(first.loci_file)


def test_preprocess_end_to_end(spark, scratch):
    lines = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "1\t11\t.\tAC\tA\t.\t.\tRS=1",
             "7\t3\t.\tA\tG\t.\t.\tRS=2"]
    reads = reads_df(spark, [read_row("t", "chr1", 9, "4M"), read_row("n", "chr1", 10, "1M"),
                             read_row("t", "chr7", 1, "5M")])
    contigs = spark.createDataFrame([("chr1", 1000, 0)], "contig string, contig_length bigint, "
                                    "contig_index int")
    res = preprocess(spark, vcf_df(spark, lines), reads, contigs, scratch, "t", "n")
    assert res.rows == 2
    assert _lines(res.output) == ["chr1:10\t0.0\t1.0\t1.0", "chr1:11\tNA\t1.0\t0.0"]

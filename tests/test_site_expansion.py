"""Single sites appear after the last grouping with reads, so no task holds the sites of many targets."""

from __future__ import annotations

import pytest
from builders import CHUNKS_SCHEMA, loci_df, read_row, reads_df, vcf_df
from locusdepth.plans import gc, log_ratios as lr

JOBS = {
    "depth_tracks": lambda reads, loci, vcf, chunks: lr.depth_tracks(reads, loci, "t", "n"),
    "filtered_log_ratios": lambda reads, loci, vcf, chunks: lr.tumor_log_ratios(reads, loci, "t", "n", primary_only=True),
    "gc_corrected_log_ratios": lambda reads, loci, vcf, chunks: gc.gc_corrected_log_ratios(reads, loci, chunks, "t", "n"),
    "known_site_log_ratios": lambda reads, loci, vcf, chunks: lr.known_site_log_ratios(reads, loci, vcf, "t", "n"),
    "log_ratio_lines": lambda reads, loci, vcf, chunks: lr.log_ratio_lines(reads, loci, "t", "n"),
    "log_ratios_as_shipped": lambda reads, loci, vcf, chunks: lr.log_ratios_as_shipped(reads, loci, "t"),
    "log_ratios_integer_ratio": lambda reads, loci, vcf, chunks: lr.tumor_log_ratios(reads, loci, "t", "n", integer_ratio=True),
    "masked_depth": lambda reads, loci, vcf, chunks: lr.masked_depth(reads, loci, vcf, "t"),
    "normal_log_ratios": lambda reads, loci, vcf, chunks: lr.normal_log_ratios(reads, loci, "t", "n"),
    "tumor_log_ratios": lambda reads, loci, vcf, chunks: lr.tumor_log_ratios(reads, loci, "t", "n"),
}


@pytest.mark.parametrize("job", JOBS)
def test_sites_are_not_mixed_with_read_events(spark, capsys, job):
    reads = reads_df(spark, [read_row("t", "1", 5, "10M"), read_row("n", "1", 8, "10M")])
    chunks = spark.createDataFrame([("1", 0, "ACGT" * 10)], CHUNKS_SCHEMA)
    rows = JOBS[job](reads, loci_df(spark, ["1:0-12"]), vcf_df(spark, ["1\t9\t.\tA\tC\t.\t.\t."]), chunks)
    rows.explain()
    assert " AS site#" not in capsys.readouterr().out
    assert rows.count() == (21 if job == "depth_tracks" else 7)
